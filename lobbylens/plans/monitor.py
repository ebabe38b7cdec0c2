"""The monitor job: classify every poll, then write the log, the outbox and the quota ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators import quota
from lobbylens.operators.messages import build_alert_messages, poll_lines
from lobbylens.operators.polls import (
    POLL_ORDER,
    check_responses,
    summarise_polls,
    filter_valid_polls,
)
from lobbylens.plans.intake import Quarantine, dedupe_responses
from lobbylens.plans.job import Job
from lobbylens.rules import DEFAULT_RULE, DEFAULT_WORDING, AlertRule, Wording
from lobbylens.session import run_concurrently
from lobbylens.sources.landing import scan_responses
from lobbylens.sources.stores import IdempotentAppendTable, Journal, Snapshot
from lobbylens.sources.tables import resolve_feeds
from lobbylens.sources.text_log import append_log

_DECISIONS_SCHEMA = (
    "poll_id bigint, feed string, poll_ts timestamp_ntz, top_server string, top_players bigint, "
    "decision string, sent_after bigint, day date"
)
_LEDGER_SCHEMA = "feed string, day date, sent bigint, last_ts timestamp_ntz"
_MESSAGES_SCHEMA = (
    "poll_id bigint, recipient_pos int, feed string, poll_ts timestamp_ntz, recipient string, "
    "subject string, day date"
)


class Outbox:
    """Stores deduplicated alert messages in ``<output_dir>/outbox`` for a mailer to send."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = IdempotentAppendTable(
            spark,
            f"{output_dir}/outbox",
            _MESSAGES_SCHEMA,
            "day",
            key=["poll_id", "recipient_pos"],
        )

    def add(
        self, alerts: DataFrame, feeds: DataFrame, wording: Wording = DEFAULT_WORDING
    ) -> None:
        """Append one message per alert for each of its feed's recipients."""
        messages = build_alert_messages(alerts, feeds, wording)
        self._table.add(messages.withColumn("day", clock.day("poll_ts")))

    def read(self) -> DataFrame:
        """Return all messages."""
        return self._table.read().drop("day")


def write_log(
    decisions: DataFrame,
    log_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    wording: Wording = DEFAULT_WORDING,
) -> None:
    """Append the decisions' lines in poll order. A line break within a name starts a new line."""
    # Concatenate each poll's lines into one row so they are written to the same file.
    text = F.regexp_replace(
        F.array_join(poll_lines(rule, wording), "\n"), r"\r\n?", "\n"
    )
    append_log(decisions, log_dir, POLL_ORDER, text)


class Monitor(Job):
    """A monitor that persists its state in ``output_dir`` between runs.

    Each run first commits its decisions as one batch. The log, the outbox and finally the ledger
    are derived from committed decisions, and the next run completes any interrupted writes. This
    ensures that no poll is classified or counted against the quota twice. An interruption can only
    duplicate log lines, which does not affect the reports.

    If ``feeds`` is a path, it is reloaded on every run so that recipient changes take effect in a
    running stream. Omit ``feeds`` to skip the outbox, or ``log_dir`` to skip the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        feeds: DataFrame | str | None = None,
        log_dir: str | None = None,
        rule: AlertRule = DEFAULT_RULE,
        wording: Wording = DEFAULT_WORDING,
    ) -> None:
        self.spark = spark
        self.feeds = feeds
        self.log_dir = log_dir
        self.rule = rule
        self.wording = wording
        self.quarantine = Quarantine(spark, output_dir)
        self.outbox = Outbox(spark, output_dir)
        self.ledger = Snapshot(spark, f"{output_dir}/ledger", _LEDGER_SCHEMA, "day")
        self.decisions = Journal(
            spark, f"{output_dir}/decisions", _DECISIONS_SCHEMA, "day", key=["poll_id"]
        )

    def start_from(self, quota_files: DataFrame) -> None:
        """Initialize the ledger from the pollers' saved counters, unless already initialized."""
        counters = quota.build_ledger_from_counters(quota_files)
        self.ledger.start_from(
            counters.withColumn("last_ts", F.lit(None).cast("timestamp_ntz"))
        )

    def merge(self, responses: DataFrame) -> None:
        """Process one batch of ``responses``, skipping polls classified by earlier runs."""
        validated = summarise_polls(check_responses(responses))
        deduped = dedupe_responses(
            validated.drop("names", "players", "entries", "active")
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(deduped),
            lambda: self._run(filter_valid_polls(deduped)),
        )

    def decide(self, summaries: DataFrame) -> DataFrame:
        """Classify new polls in event-time order against each day's remaining quota."""
        return quota.classify_polls(
            summaries, self.rule, self.ledger.read(dates_of=summaries)
        )

    def read(self) -> DataFrame:
        """Return the decisions from all runs."""
        return self.decisions.read().drop("day")

    def _run(self, summaries: DataFrame) -> None:
        self.ledger.catch_up(self.decisions, self._publish)
        self.decisions.append(self.decide(self.decisions.unseen(summaries)))
        self.ledger.catch_up(self.decisions, self._publish)

    def _publish(self, decisions: DataFrame) -> DataFrame:
        """Write the log and outbox for committed decisions; return ledger rows for their days."""
        writes = []
        if self.log_dir is not None:
            writes.append(
                lambda: write_log(decisions, self.log_dir, self.rule, self.wording)
            )
        if self.feeds is not None:
            alerts = decisions.filter(F.col("decision") == "alert")
            feeds = resolve_feeds(self.spark, self.feeds)
            writes.append(lambda: self.outbox.add(alerts, feeds, self.wording))
        run_concurrently(self.spark, *writes)
        return quota.build_quota_ledger(decisions, self.ledger.read(dates_of=decisions))


def run_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: int = DEFAULT_RULE.threshold,
    daily_limit: int = DEFAULT_RULE.daily_limit,
    *,
    feeds: DataFrame | str | None = None,
    quota_files: DataFrame | None = None,
    log_dir: str | None = None,
    wording: Wording = DEFAULT_WORDING,
) -> DataFrame:
    """Run the monitor on the responses in ``input_dir`` and return all decisions made so far.

    The log is written to ``log_dir``, which defaults to ``<output_dir>/log``.
    """
    rule = AlertRule(threshold, daily_limit)
    monitor = Monitor(
        spark, output_dir, feeds, log_dir or f"{output_dir}/log", rule, wording
    )
    if quota_files is not None:
        monitor.start_from(quota_files)
    monitor.merge(scan_responses(spark, input_dir))
    return monitor.read()
