"""Per-feed activity metrics over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators.polls import (
    METRICS_SCHEMA,
    aggregate_metrics,
    add_poll_metrics,
)
from lobbylens.plans.rollup import PollRollup
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.stores import Snapshot


class SlidingPeaks(PollRollup):
    """Maintains ``<output_dir>/sliding_peaks``: metrics per feed and time slot of ``slide_seconds``.

    A window aggregates ``slots_per_window`` consecutive slots. Late-arriving polls are always
    counted, and a micro-batch rewrites only the day partitions for which it has new polls.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: AlertRule = DEFAULT_RULE,
        slide_seconds: int = 900,
        slots_per_window: int = 4,
    ) -> None:
        schema = f"feed string, slot bigint, {METRICS_SCHEMA}, day date"
        table = Snapshot(spark, f"{output_dir}/sliding_peaks", schema, "day")
        super().__init__(spark, f"{output_dir}/sliding_polls", table)
        self._rule = rule
        self._slide_seconds = slide_seconds
        self._slots = slots_per_window

    def fold(self, polls: DataFrame) -> DataFrame:
        """Merge new polls into the per-slot metrics of the affected days."""
        stored = self.table.read(dates_of=polls)
        slot = clock.slot("poll_ts", self._slide_seconds)
        new_metrics = (
            add_poll_metrics(polls, self._rule)
            .withColumn("slot", slot)
            .select(*stored.columns)
        )
        return aggregate_metrics(new_metrics.union(stored), "feed", "slot", "day")

    def read(self) -> DataFrame:
        """Return one row per feed and non-empty window, including open windows."""
        start_slots = F.explode(F.sequence(F.col("slot") - self._slots + 1, "slot"))
        windows = aggregate_metrics(
            self.table.read().withColumn("first", start_slots), "feed", "first"
        )
        return windows.select(
            "feed",
            clock.slot_start("first", self._slide_seconds).alias("window_start"),
            "polls",
            "busy_polls",
            "peak",
            (F.col("sum_top") / F.col("polls")).alias("mean_top"),
        )
