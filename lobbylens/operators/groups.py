"""Top-N rows, totals, shares and ranks within groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE cannot coalesce compute-heavy work."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def task_count(df: DataFrame) -> int:
    """Return a task count that uses every core and targets :data:`ROWS_PER_TASK` rows per task.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that log data needs. This
    counts ``df``, so pass the untransformed source table. A stream gets one task per core.
    """
    min_tasks = 0 if df.isStreaming else math.ceil(df.count() / ROWS_PER_TASK)
    return max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    AQE splits a skewed key across tasks, but only if both sides were shuffled specifically for the
    join. A plain join with an aggregate on the same keys reuses the aggregate's shuffle, so it never
    qualifies. A null-safe join always does, because it partitions by its own key expressions.
    """
    key_aliases = {key: unused_name(df, f"_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_totals(df: DataFrame, *keys: str, **aggs: Column) -> DataFrame:
    """Add the named group aggregates to every row, as a window over ``keys`` would.

    Unlike a window, this does not force a group into a single task. ``df`` is read twice.
    """
    totals = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return join_lookup(df, totals, *keys, how="inner")


def with_share(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Add each row's ``value_col`` as a fraction of its group's total."""
    totalled = with_totals(materialize(df), key, group_total=F.sum(value_col))
    return totalled.withColumn(
        output_col, F.col(value_col) / F.col("group_total")
    ).drop("group_total")


def with_rank(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a larger integer ``value_col``.

    Only distinct values are sorted, and their count grows with the square root of the group's total.
    """
    df = materialize(df)
    window = Window.partitionBy(key).orderBy(F.desc(value_col))
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks = (
        df.groupBy(key, value_col)
        .count()
        .select(key, value_col, rank.cast("int").alias("rank"))
    )
    return df.join(ranks, [key, value_col]).select(*df.columns, "rank")
