"""Time-based train/test split by day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock


def mark_holdout(df: DataFrame, time_col: str, fraction: float = 0.25) -> DataFrame:
    """Add ``held_out``, true for the latest ``fraction`` of each feed's dates, in whole days.

    Pre-aggregate ``df`` to at most a few rows per feed and hour: each feed is one window partition.
    """
    window = Window.partitionBy("feed")
    ranked = df.withColumn(
        "age", F.dense_rank().over(window.orderBy(clock.day(time_col).desc()))
    )
    return ranked.withColumn(
        "held_out", F.col("age") <= F.max("age").over(window) * fraction
    ).drop("age")
