"""Strict log parsing, used by the audits, trends and models.

Log blocks are sometimes delivered twice, and parsing does not deduplicate them. Duplicates do not
affect a maximum; use :func:`count_distinct_lines_partial` to count each line once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import clock, log_line
from lobbylens.rules import DEFAULT_WORDING, Wording


def parse_log_records(log: DataFrame) -> DataFrame:
    """Parse well-formed lines into a timestamp ``ts`` and an ``info`` or ``error`` message."""
    line = F.col("line")
    return log.filter(log_line.is_record(line)).select(
        "log_id",
        "line_no",
        "feed",
        log_line.time(line).alias("ts"),
        log_line.message(line, "INFO").alias("info"),
        log_line.message(line, "ERROR").alias("error"),
    )


def parse_readings(log: DataFrame, wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """Extract each poll's player count as ``log_id, line_no, feed, ts, players``."""
    line, info = F.col("line"), F.col("info")
    candidates = log.filter(
        line.endswith(wording.idle) | line.contains(log_line.COUNT_SEPARATOR)
    )
    players = F.when(info == wording.idle, 0).otherwise(log_line.message_players(info))
    # Exploding a single-element array lets the filter reuse the count instead of parsing it again.
    readings = parse_log_records(candidates).select(
        "log_id", "line_no", "feed", "ts", F.explode(F.array(players)).alias("players")
    )
    return readings.filter(F.col("players").isNotNull())


def line_block_id() -> Column:
    """Return the ID of the block of 64 consecutive lines that contains ``line_no``."""
    return F.shiftright("line_no", 6)


def line_bitmask(condition: Column) -> Column:
    """Aggregate one :func:`line_block_id` group into a bitmask of lines matching ``condition``."""
    return F.bit_or(
        F.when(condition, F.expr("shiftleft(1L, int(line_no & 63))")).otherwise(0)
    )


def count_distinct_lines_partial(
    lines: DataFrame,
    keys: Sequence[Column | str],
    *extra_aggs: Column,
    **conditions: Column
) -> DataFrame:
    """Return partial counts of distinct lines per ``keys``, for the caller to sum.

    The ``lines`` column counts all lines, and each named condition adds a count of matching lines.
    ``extra_aggs`` must be insensitive to duplicates. A line and its duplicates set the same bit in
    their block's bitmask, so only one row per block is shuffled, whereas ``distinct`` would shuffle
    every line.
    """
    counts = [
        F.bit_count(line_bitmask(condition)).cast("long").alias(name)
        for name, condition in {"lines": F.lit(True), **conditions}.items()
    ]
    by_block = lines.groupBy(*keys, "log_id", line_block_id().alias("block"))
    return by_block.agg(*counts, *extra_aggs).drop("log_id", "block")


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Return ``feed, day, peak`` for each date with readings."""
    by_day = readings.groupBy("feed", clock.day("ts").alias("day"))
    return by_day.agg(F.max("players").alias("peak"))


def hourly_peaks(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``feed, hour_start, peak`` and ``extra_aggs`` for each clock hour with readings."""
    by_hour = readings.groupBy(
        "feed", clock.slot("ts", clock.HOUR_SECONDS).alias("hour_start")
    )
    peaks = by_hour.agg(F.max("players").alias("peak"), *extra_aggs)
    return peaks.withColumn(
        "hour_start", clock.slot_start("hour_start", clock.HOUR_SECONDS)
    )
