"""Sessionization (gaps and islands): intervals of continuous activity and the gaps between them.

Events are pre-aggregated to one *span* per time bucket of ``max_gap`` seconds. A longer gap cannot
fall inside a bucket, so none is lost, and the window size is bounded by the time range rather than
by the number of events per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock


def spans(
    events: DataFrame, keys: Sequence[str], ts_col: str, max_gap: int, *aggs: Column
) -> DataFrame:
    """Aggregate events to ``start_ts``, ``end_ts`` and ``aggs`` per key and time bucket."""
    grouped = events.groupBy(*keys, clock.slot(ts_col, max_gap).alias("slot"))
    bounds = [F.min(ts_col).alias("start_ts"), F.max(ts_col).alias("end_ts")]
    return grouped.agg(*bounds, *aggs).drop("slot")


def _with_running_max_end(
    df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``reached``, the latest end of preceding spans, and ``apart``, true after a gap."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_gap = F.col("start_ts") - F.col("reached") > clock.interval_seconds(max_gap)
    return df.withColumn("reached", previous_max_end).withColumn("apart", has_gap)


def gaps(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Return gaps of more than ``max_gap`` seconds between spans, as ``last_seen`` and ``resumed``.

    A span with a null ``start_ts`` covers all time up to its end.
    """
    after_gap = _with_running_max_end(df, keys, max_gap).filter("apart")
    return after_gap.select(
        *keys, F.col("reached").alias("last_seen"), F.col("start_ts").alias("resumed")
    )


def merge_spans(
    df: DataFrame, keys: Sequence[str], max_gap: int, *aggs: Column
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` seconds apart."""
    session_id = F.count_if("apart").over(Window.partitionBy(*keys).orderBy("start_ts"))
    sessionized = _with_running_max_end(df, keys, max_gap).withColumn(
        "stretch", session_id
    )
    bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    return sessionized.groupBy(*keys, "stretch").agg(*bounds, *aggs).drop("stretch")
