"""Alarms for feeds whose responses stop arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators import intervals
from lobbylens.plans.job import Job
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import IdempotentAppendTable, Snapshot

_HEARTBEATS_SCHEMA = "feed string, last_landed_ts timestamp_ntz, silent boolean"
_CLOSED_ALARMS_SCHEMA = (
    "feed string, last_landed_ts timestamp_ntz, resumed_ts timestamp_ntz, day date"
)


class SilentFeedDetector(Job):
    """Raises an alarm after ``timeout_seconds`` without a response and closes it when the feed resumes.

    ``<output_dir>/feed_pulses`` stores each feed's last heartbeat and whether its alarm is open, and
    ``<output_dir>/closed_alarms`` stores resolved alarms. The current time is taken from the latest
    response across all feeds, so a replay raises the same alarms as the live run.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, timeout_seconds: int = 1800
    ) -> None:
        self._patience = timeout_seconds
        self._pulses = Snapshot(spark, f"{output_dir}/feed_pulses", _HEARTBEATS_SCHEMA)
        self._closed = IdempotentAppendTable(
            spark,
            f"{output_dir}/closed_alarms",
            _CLOSED_ALARMS_SCHEMA,
            "day",
            key=["feed", "last_landed_ts"],
        )

    def merge(self, responses: DataFrame) -> None:
        """Process the next batch of responses in arrival order. Any response counts as a heartbeat."""
        valid_responses = responses.dropna(subset=["feed", "landed_ts"])
        previous_heartbeats = self._pulses.read().select(
            "feed", F.col("last_landed_ts").alias("end_ts")
        )
        active_spans = intervals.spans(
            valid_responses, ["feed"], "landed_ts", self._patience
        )
        active_spans = materialize(
            active_spans.unionByName(previous_heartbeats, allowMissingColumns=True)
        )

        closed_alarms = intervals.gaps(active_spans, ["feed"], self._patience)
        closed_alarms = closed_alarms.toDF("feed", "last_landed_ts", "resumed_ts")
        self._closed.add(closed_alarms.withColumn("day", clock.day("resumed_ts")))

        now = active_spans.agg(F.max("end_ts")).scalar()
        heartbeats = active_spans.groupBy("feed").agg(
            F.max("end_ts").alias("last_landed_ts")
        )
        is_silent = now - F.col("last_landed_ts") > clock.interval_seconds(
            self._patience
        )
        self._pulses.replace(heartbeats.withColumn("silent", is_silent))

    def read(self) -> DataFrame:
        """Return all alarms. Open alarms have a null ``resumed_ts``."""
        open_alarms = self._pulses.read().filter("silent")
        alarm_ts = (
            F.col("last_landed_ts") + clock.interval_seconds(self._patience)
        ).alias("alarm_ts")
        alarms = self._closed.read().unionByName(open_alarms, allowMissingColumns=True)
        return alarms.select("feed", "last_landed_ts", alarm_ts, "resumed_ts")
