"""The daily alert quota: saved counters, decisions and the ledger.

These transformations take *summaries*: one row per poll with ``poll_id, feed, poll_ts, top_players``.
A *ledger* has ``feed, day, sent``, the number of alerts sent by previous runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.functions.log_line import DATE_PATTERN
from lobbylens.operators.groups import top_n_per_group
from lobbylens.operators.polls import ARRIVAL_ORDER, POLL_ORDER, filter_over_threshold
from lobbylens.operators.timeline import Timeline
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize

# Poller counter file format: the alert count on the first line and its date on the second.
_COUNTER_PATTERN = rf"^(\d{{1,9}})\r?\n({DATE_PATTERN})(?:\r?\n)?\z"


def read_quota_state(quota_files: DataFrame) -> DataFrame:
    """Return each feed's latest valid counter and its number of malformed counter files."""
    valid_content = F.when(F.col("content").rlike(_COUNTER_PATTERN), F.col("content"))
    parsed = quota_files.withColumns(
        {
            "sent": F.regexp_extract(valid_content, _COUNTER_PATTERN, 1).cast("long"),
            "day": F.regexp_extract(valid_content, _COUNTER_PATTERN, 2).try_cast(
                "date"
            ),
        }
    )
    is_valid = F.col("day").isNotNull()
    per_feed = parsed.groupBy("feed").agg(
        F.max(F.when(is_valid, F.struct("saved_ts", "file_id", "sent", "day"))).alias(
            "latest"
        ),
        F.count_if(~is_valid).alias("unreadable_files"),
    )
    sent = F.coalesce("latest.sent", F.lit(0)).alias("sent")
    return per_feed.select(
        "feed", "latest.file_id", sent, "latest.day", "unreadable_files"
    )


def build_ledger_from_counters(quota_files: DataFrame) -> DataFrame:
    """Build a ledger from each feed's latest valid counter file."""
    state = read_quota_state(quota_files)
    return state.filter(F.col("day").isNotNull()).select("feed", "day", "sent")


def attach_quota(summaries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``carried``: the ledger's count for the poll's feed and date, defaulting to 0."""
    saved_counts = ledger.select("feed", "day", F.col("sent").alias("carried"))
    with_day = summaries.withColumn("day", clock.day("poll_ts"))
    return with_day.join(saved_counts, ["feed", "day"], "left").fillna({"carried": 0})


def apply_daily_quota(
    summaries: DataFrame,
    is_eligible: Column,
    order_by: Sequence[str],
    limit: int,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Admit eligible polls, sorted by ``order_by``, up to ``limit`` alerts per feed and day.

    Adds ``admitted`` and ``sent_after``. An alert counts whether or not its email is delivered, so a
    running count of eligible polls is sufficient. A saved count above the limit is preserved.
    """
    initial_state = None
    if ledger is not None:
        sent = F.col("sent")
        initial_state = ledger.select(
            "feed", "day", sent.alias("asked"), sent.alias("saved")
        )
    increment = is_eligible.cast("long")
    with_counts = Timeline(summaries, ["feed", "day"], order_by).with_earlier(
        initial_state, asked=(F.sum, increment), saved=(F.max, F.lit(None).cast("long"))
    )
    running_count = F.coalesce("asked", F.lit(0)) + increment
    return with_counts.withColumns(
        {
            "admitted": is_eligible & (running_count <= limit),
            "sent_after": F.greatest("saved", F.least(running_count, F.lit(limit))),
        }
    ).drop("asked", "saved")


def _decision_expr(rule: AlertRule) -> Column:
    return (
        F.when(F.col("top_players") == 0, "idle")
        .when(~rule.busy(), "below_threshold")
        .when(F.col("admitted"), "alert")
        .otherwise("quota_exhausted")
    )


def classify_polls(
    summaries: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Add ``day``, ``decision`` and ``sent_after``, processing polls in event-time order."""
    with_day = summaries.withColumn("day", clock.day("poll_ts"))
    with_quota = apply_daily_quota(
        with_day, rule.busy(), POLL_ORDER, rule.daily_limit, ledger
    )
    return with_quota.withColumn("decision", _decision_expr(rule)).drop("admitted")


def flag_late(summaries: DataFrame, watermarks: DataFrame | None = None) -> DataFrame:
    """Add ``late`` and ``newest_ts``, the maximum ``poll_ts`` among the feed's earlier arrivals.

    A poll is late if ``poll_ts <= newest_ts``. ``watermarks`` has ``feed, newest_ts`` of prior runs.
    """
    arrivals = Timeline(summaries, ["feed"], ARRIVAL_ORDER)
    with_watermark = arrivals.with_earlier(
        watermarks, newest_ts=(F.max, F.col("poll_ts"))
    )
    return with_watermark.withColumn(
        "late", (F.col("poll_ts") <= F.col("newest_ts")).eqNullSafe(True)
    )


def classify_arrivals(
    summaries: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Classify polls in arrival order, as a live monitor must.

    Alerts cannot be retracted, so an out-of-order poll is marked ``late`` and does not affect the
    quota; its ``sent_after`` is that of the feed's current day. The ledger must also include
    ``last_ts``.
    """
    watermarks = None
    if ledger is not None:
        watermarks = ledger.groupBy("feed").agg(F.max("last_ts").alias("newest_ts"))
    current_day = clock.day(F.greatest("newest_ts", "poll_ts"))
    flagged = flag_late(summaries, watermarks)
    with_day = materialize(flagged.withColumn("day", current_day).drop("newest_ts"))
    is_late = F.col("late")
    with_quota = apply_daily_quota(
        with_day, rule.busy() & ~is_late, ARRIVAL_ORDER, rule.daily_limit, ledger
    )
    return with_quota.withColumns(
        {
            "day": clock.day("poll_ts"),
            "decision": F.when(is_late, "late").otherwise(_decision_expr(rule)),
        }
    ).drop("admitted", "late")


def select_due_alerts(
    summaries: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the polls that :func:`classify_polls` would alert on, with ``day`` and ``alert_no``."""
    eligible = filter_over_threshold(summaries, rule).withColumn(
        "day", clock.day("poll_ts")
    )
    return top_n_per_group(
        eligible, ["feed", "day"], POLL_ORDER, rule.daily_limit, "alert_no"
    )


def select_within_quota(
    candidates: Column, limit: int, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Greedily select up to ``limit`` elements from a day's ordered array of candidates.

    Supports rules where each selection depends on the previous one: ``predicate(candidate, last)``
    receives the last selected candidate, or null if there is none yet.
    """

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        is_eligible = (F.size(acc) < limit) & predicate(
            candidate, F.get(acc, F.size(acc) - 1)
        )
        return F.when(is_eligible, F.array_append(acc, candidate)).otherwise(acc)

    return F.aggregate(candidates, F.slice(candidates, 1, 0), append_if_eligible)


def build_quota_ledger(
    decisions: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``sent`` and ``last_ts`` per feed and day, merged with the ``previous`` ledger."""
    counts = decisions.filter(F.col("decision") != "late").select(
        "feed",
        "day",
        F.col("sent_after").alias("sent"),
        F.col("poll_ts").alias("last_ts"),
    )
    if previous is not None:
        counts = counts.unionByName(previous, allowMissingColumns=True)
    return counts.groupBy("feed", "day").agg(
        F.max("sent").alias("sent"), F.max("last_ts").alias("last_ts")
    )


def mark_current(ledger: DataFrame) -> DataFrame:
    """Flag each feed's latest day: the row that its poller's counter file would hold."""
    is_current = F.col("day") == F.max("day").over(Window.partitionBy("feed"))
    return ledger.select("feed", "day", "sent", is_current.alias("is_current"))


def format_counter_files(ledger: DataFrame) -> DataFrame:
    """Return ``feed, content``: the counter file from which a poller can resume each feed.

    The file uses the day of the feed's last poll. A saved counter can be future-dated, which would
    make the poller reset the daily quota, so such a counter is used only for a feed without
    polls.
    """
    latest = F.max(F.struct("last_ts", "day", "sent"))
    content = F.concat_ws("\n", latest["sent"], latest["day"])
    return ledger.groupBy("feed").agg(content.alias("content"))
