"""History tables: hourly rollups of old polls, and every daily version of the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators.activity import read_activity
from lobbylens.operators.editions import report_versions
from lobbylens.operators.polls import (
    METRICS_SCHEMA,
    decode_polls,
    aggregate_metrics,
    add_poll_metrics,
)
from lobbylens.plans.job import Job
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import Snapshot

_POLL_HISTORY_SCHEMA = f"feed string, grain string, start_ts timestamp_ntz, poll_id bigint, {METRICS_SCHEMA}, day date"
_REPORT_HISTORY_SCHEMA = "feed string, report string, label string, valid_from date, valid_to date, peak bigint"


class PollHistory(Job):
    """Stores recent polls and older per-feed hourly rollups in ``<output_dir>/poll_history``.

    Only the ID of a compacted poll is retained, to deduplicate redeliveries. A day's rollups and
    IDs are replaced in a single write, so an interruption cannot leave them inconsistent.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rule: AlertRule = DEFAULT_RULE
    ) -> None:
        self._table = Snapshot(
            spark, f"{output_dir}/poll_history", _POLL_HISTORY_SCHEMA, "day"
        )
        self._rule = rule

    def merge(self, responses: DataFrame) -> None:
        """Insert new polls. Late arrivals stay at poll grain until the next :meth:`compact`."""
        poll_ts = F.col("poll_ts")
        incoming = materialize(
            add_poll_metrics(decode_polls(responses), self._rule)
            .withColumns(
                {"grain": F.lit("poll"), "start_ts": poll_ts, "day": clock.day(poll_ts)}
            )
            .select(*self._table.columns)
            .distinct()
        )
        existing = self._table.read(dates_of=incoming)
        self._table.replace(
            existing.unionByName(incoming.join(existing, "poll_id", "left_anti"))
        )

    def compact(self, cutoff: date) -> None:
        """Roll up polls before ``cutoff`` by hour, rewriting only the affected day partitions."""
        grain = F.col("grain")
        to_compact = self._table.read().filter(
            (grain == "poll") & (F.col("day") < cutoff)
        )
        existing = self._table.read(dates_of=to_compact)
        hour = clock.slot_start(
            clock.slot("start_ts", clock.HOUR_SECONDS), clock.HOUR_SECONDS
        )
        hourly = aggregate_metrics(
            existing.filter(grain != "id"), "feed", "day", hour.alias("start_ts")
        )
        poll_ids = existing.filter(grain != "hour").select(
            "poll_id", "day", F.lit("id").alias("grain")
        )
        compacted = hourly.withColumn("grain", F.lit("hour")).unionByName(
            poll_ids, allowMissingColumns=True
        )
        self._table.replace(compacted)

    def read(self) -> DataFrame:
        """Return hourly rollups and uncompacted polls. Each poll is counted in exactly one row."""
        return self._table.read().filter(F.col("grain") != "id").drop("day")


class ReportHistory:
    """Stores report values with validity dates (SCD Type 2) in ``<output_dir>/report_history``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._table = Snapshot(
            spark, f"{output_dir}/report_history", _REPORT_HISTORY_SCHEMA
        )

    def refresh(self, lines: DataFrame) -> None:
        """Recompute versions from a full log of ``feed, line`` rows; write only if any changed."""
        versions = report_versions(read_activity(lines))
        if self._table.version:
            versions = materialize(versions)
            row_counts = versions.union(self.read()).groupBy(*versions.columns).count()
            if row_counts.filter(F.col("count") == 1).isEmpty():
                return
        self._table.replace(versions)

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is exclusive, and null for current versions."""
        return self._table.read()

    def as_of(self, day: date) -> DataFrame:
        """Return ``feed, report, label, peak`` for the log up to and including ``day``."""
        is_expired = (F.col("valid_to") <= day).eqNullSafe(True)
        return (
            self.read()
            .filter((F.col("valid_from") <= day) & ~is_expired)
            .drop("valid_from", "valid_to")
        )
