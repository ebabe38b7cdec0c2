"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.session import using

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small enough. Assumes only a few numbers per row."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as soon as each action ends.

    Intended for a chain of materialized steps, which never reuse those files. Without it, they
    accumulate on the executors' disks until garbage collection triggers their cleanup.
    """
    return using(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def lot(parts: Column, *columns: Column | str) -> Column:
    """Hash the columns into a bucket from 0 to ``parts - 1`` that is stable across retries."""
    return F.pmod(F.xxhash64(*columns), parts)


def replicate_to_tiles(
    df: DataFrame, columns: Sequence[str], part: Column, partners: Column
) -> DataFrame:
    """Replicate each row to the tiles pairing its ``part`` of a group with each of ``partners``.

    ``partners`` is an array column. Returns ``columns``, ``part`` and the tile key ``low, high``.
    """
    paired = df.select(
        *columns, part.alias("part"), F.explode(partners).alias("partner")
    )
    low = F.least("part", "partner")
    high = F.greatest("part", "partner")
    return paired.select(*columns, "part", low.alias("low"), high.alias("high"))
