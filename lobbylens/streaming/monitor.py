"""Streaming jobs for the live monitor, poll summaries and feed status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators import quota
from lobbylens.operators.polls import (
    POLL_ORDER,
    decode_polls,
    poll_activity,
    summarise_polls,
)
from lobbylens.plans.job import Job
from lobbylens.plans.monitor import Monitor
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import IdempotentAppendTable, Snapshot
from lobbylens.sources.tables import resolve_feeds

_SUMMARIES_SCHEMA = (
    "poll_id bigint, feed string, poll_ts timestamp_ntz, active boolean, top_server string, "
    "top_players bigint, day date"
)
_STATUS_SCHEMA = (
    "feed string, app_id bigint, map_name string, poll_id bigint, poll_ts timestamp_ntz, "
    "top_server string, top_players bigint, last_busy_ts timestamp_ntz"
)


class LiveMonitor(Monitor):
    """A monitor that classifies polls in arrival order and never alerts on a late-arriving poll."""

    def decide(self, summaries: DataFrame) -> DataFrame:
        """Classify new polls, skipping ledger days before the batch as they cannot make a poll late."""
        min_day = summaries.agg(F.min("day").cast("string")).first()[0]
        ledger = self.ledger.read().filter(F.col("day") >= F.lit(min_day).cast("date"))
        return quota.classify_arrivals(summaries, self.rule, ledger)


class PollSummaries(Job):
    """Maintains ``<output_dir>/poll_summaries``: each poll's activity flag and busiest server."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = IdempotentAppendTable(
            spark,
            f"{output_dir}/poll_summaries",
            _SUMMARIES_SCHEMA,
            "day",
            key=["poll_id"],
        )

    def merge(self, responses: DataFrame) -> None:
        """Append summaries for polls that are not already stored."""
        summaries = poll_activity(decode_polls(responses))
        self._table.add(materialize(summaries.withColumn("day", clock.day("poll_ts"))))

    def read(self) -> DataFrame:
        """Return one row per poll."""
        return self._table.read().drop("day")


class FeedStatus(Job):
    """Maintains ``<output_dir>/feed_status``: each feed's latest poll and when it was last busy."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        feeds: DataFrame | str,
        rule: AlertRule = DEFAULT_RULE,
    ) -> None:
        self._table = Snapshot(spark, f"{output_dir}/feed_status", _STATUS_SCHEMA)
        self._feeds = feeds
        self._rule = rule

    def merge(self, responses: DataFrame) -> None:
        """Upsert each feed's latest poll. A late-arriving poll can still update ``last_busy_ts``."""
        latest_cols = [*POLL_ORDER, "top_server", "top_players"]
        busy_ts = F.when(self._rule.busy(), F.col("poll_ts")).alias("last_busy_ts")
        polls = summarise_polls(decode_polls(responses)).select(
            "feed", *latest_cols, busy_ts
        )
        status = (
            polls.unionByName(self.read().select(*polls.columns))
            .groupBy("feed")
            .agg(
                F.max(F.struct(*latest_cols)).alias("latest"),
                F.max("last_busy_ts").alias("last_busy_ts"),
            )
        )
        feeds = resolve_feeds(self._table.spark, self._feeds).select(
            "feed", "app_id", "map_name"
        )
        self._table.replace(status.select("*", "latest.*").join(feeds, "feed", "left"))

    def read(self) -> DataFrame:
        """Return one row per feed that has at least one poll."""
        return self._table.read()
