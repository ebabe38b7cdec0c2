"""Streaming jobs over log lines: live reports and alert email delivery outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.analytics.log_audit import (
    FAILURE_SECONDS,
    delivery_events,
    delivery_outcomes,
)
from lobbylens.functions import clock
from lobbylens.operators.reports import build_reports, label_reports
from lobbylens.plans.job import Job
from lobbylens.plans.report import StoredPeaks, read_reports, write_reports
from lobbylens.rules import DEFAULT_WORDING, Wording
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import IdempotentAppendTable, Snapshot

_EVENTS_SCHEMA = "log_id bigint, line_no bigint, feed string, ts timestamp_ntz, error string, week date"
_OUTCOMES_SCHEMA = (
    "log_id bigint, line_no bigint, feed string, sent_ts timestamp_ntz, failed_ts timestamp_ntz, "
    "error string, week date"
)


class LiveReports(Job):
    """Overwrites the three report tables in ``output_dir`` whenever log lines arrive."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._peaks = StoredPeaks(spark, output_dir)

    def merge(self, lines: DataFrame) -> None:
        """Merge the new lines into the stored peaks and rebuild the reports from those peaks."""
        self._peaks.merge(lines)
        write_reports(build_reports(self._peaks.read()), self._output_dir)

    def read(self) -> DataFrame:
        """Return the three report tables as ``feed, report, label, peak`` rows."""
        return label_reports(read_reports(self._spark, self._output_dir))


class DeliveryOutcomes(Job):
    """Maintains ``<output_dir>/delivery_outcomes``: every logged alert and its delivery error, if any.

    An alert and its error may arrive in either order and far apart, so both are stored and each
    batch recomputes the affected weeks. These events are rare, so weekly partitions stay small.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, wording: Wording = DEFAULT_WORDING
    ) -> None:
        self._wording = wording
        self._outcomes = Snapshot(
            spark, f"{output_dir}/delivery_outcomes", _OUTCOMES_SCHEMA, "week"
        )
        self._events = IdempotentAppendTable(
            spark,
            f"{output_dir}/delivery_events",
            _EVENTS_SCHEMA,
            "week",
            key=["log_id", "line_no"],
        )

    def merge(self, log: DataFrame) -> None:
        """Update the delivery outcomes from a batch of ``log_id, line_no, feed, line`` rows."""
        events = delivery_events(log, self._wording).withColumn(
            "week", clock.week_start("ts")
        )
        events = materialize(events)
        self._events.add(events)

        # A new error can match an alert in the previous week, and a new alert an error in the next.
        week = F.col("week")
        earliest_week = clock.week_start(
            F.col("ts") - clock.interval_seconds(FAILURE_SECONDS)
        )
        affected_weeks = events.select(
            F.explode(F.array(earliest_week, week)).alias("week")
        )
        weeks_to_read = affected_weeks.select(
            F.explode(F.array(week, F.date_add(week, 7))).alias("week")
        )
        outcomes = delivery_outcomes(self._events.read(dates_of=weeks_to_read))
        outcomes_with_week = outcomes.withColumn("week", clock.week_start("sent_ts"))
        self._outcomes.replace(
            outcomes_with_week.join(affected_weeks.distinct(), "week", "left_semi")
        )

    def read(self) -> DataFrame:
        """Return one row per alert."""
        return self._outcomes.read().drop("week")
