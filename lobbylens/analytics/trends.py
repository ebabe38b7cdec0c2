"""Feed activity patterns and trends, computed from log readings.

Readings are aggregated to one row per feed and hour, day, week or month before any window is
applied, so every window's size is bounded by the number of calendar periods.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.functions.kernels import find_segment_starts
from lobbylens.operators.groups import top_n_per_group
from lobbylens.operators.records import (
    daily_peaks,
    hourly_peaks,
    count_distinct_lines_partial,
)
from lobbylens.operators.timeline import Timeline
from lobbylens.rules import CONTINUITY_SECONDS, DEFAULT_RULE, AlertRule


def best_times_to_play(
    readings: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    count: int = 5,
    min_readings: int = 6,
) -> DataFrame:
    """Return each feed's top ``count`` hours of the week by share of busy readings."""
    group_keys = [
        "feed",
        clock.weekday("ts").alias("weekday"),
        F.hour("ts").alias("hour"),
    ]
    hourly_stats = (
        count_distinct_lines_partial(readings, group_keys, busy=rule.busy("players"))
        .groupBy("feed", "weekday", "hour")
        .agg(F.sum("lines").alias("readings"), F.sum("busy").alias("busy_readings"))
        .where((F.col("readings") >= min_readings) & (F.col("busy_readings") > 0))
        .withColumn("busy_share", F.col("busy_readings") / F.col("readings"))
    )
    order = [F.desc("busy_share"), F.desc("readings"), "weekday", "hour"]
    return top_n_per_group(hourly_stats, ["feed"], order, count)


def monthly_averages(readings: DataFrame) -> DataFrame:
    """Compute monthly mean, median and peak per feed, plus the means a month and a year earlier."""
    histogram = (
        count_distinct_lines_partial(
            readings, ["feed", clock.month_start("ts").alias("month_start"), "players"]
        )
        .groupBy("feed", "month_start", "players")
        .agg(F.sum("lines").alias("lines"))
    )
    monthly_stats = histogram.groupBy("feed", "month_start").agg(
        F.sum("lines").alias("readings"),
        (F.sum(F.col("players") * F.col("lines")) / F.sum("lines")).alias(
            "mean_players"
        ),
        F.percentile("players", 0.5, F.col("lines")).alias("median_players"),
        F.max("players").alias("peak"),
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    by_month = Window.partitionBy("feed").orderBy(month_number)
    return monthly_stats.withColumns(
        {
            "previous_month_mean": F.max("mean_players").over(
                by_month.rangeBetween(-1, -1)
            ),
            "previous_year_mean": F.max("mean_players").over(
                by_month.rangeBetween(-12, -12)
            ),
        }
    )


def busy_spells(readings: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Find continuous runs above the threshold. A non-busy reading or an outage ends a run."""
    samples = (
        readings.groupBy("feed", "ts")
        .agg(F.max("players").alias("players"))
        .withColumn("busy", rule.busy("players"))
    )
    runs = Timeline(samples, ["feed"], ["ts"]).runs(
        "busy",
        CONTINUITY_SECONDS,
        moments=(F.sum, F.lit(1)),
        peak=(F.max, F.col("players")),
    )
    seconds = clock.seconds_between("start_ts", "end_ts").alias("seconds")
    return runs.where("busy").select(
        "feed", "start_ts", "end_ts", seconds, "moments", "peak"
    )


def daily_peak_trend(readings: DataFrame) -> DataFrame:
    """Return daily peaks on a date spine, with rolling seven-day stats and the running maximum."""
    by_day = Window.partitionBy("feed").orderBy("day")
    day, peak = F.col("day"), F.col("peak")
    fill_until = F.coalesce(F.date_sub(F.lead(day).over(by_day), 1), day)
    date_spine = (
        daily_peaks(readings)
        .withColumn("until", fill_until)
        .select(
            "feed", F.posexplode(F.sequence(day, "until")).alias("pos", "day"), peak
        )
        .select("feed", day, F.when(F.col("pos") == 0, peak).alias("peak"))
    )
    rolling_week = by_day.rowsBetween(-6, 0)
    previous_max = F.max(peak).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return date_spine.withColumns(
        {
            "peak_7d": F.max(peak).over(rolling_week),
            "mean_peak_7d": F.avg(peak).over(rolling_week),
            "record_peak": F.greatest(peak, previous_max),
            "new_record": (peak > F.coalesce(previous_max, F.lit(0))).eqNullSafe(True),
        }
    )


def trending_feeds(
    readings: DataFrame, count: int = 10, min_readings: int = 12
) -> DataFrame:
    """Return each week's top ``count`` feeds by week-over-week increase in peak players.

    A feed needs at least ``min_readings`` readings in both weeks.
    """
    group_keys = ["feed", clock.week_start("ts").alias("week_start")]
    weekly_stats = (
        count_distinct_lines_partial(
            readings, group_keys, F.max("players").alias("peak")
        )
        .groupBy("feed", "week_start")
        .agg(F.sum("lines").alias("readings"), F.max("peak").alias("peak"))
        .where(F.col("readings") >= min_readings)
    )
    previous_week = (
        Window.partitionBy("feed")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_gains = (
        weekly_stats.select("week_start", "feed", "peak")
        .withColumn("previous_peak", F.max("peak").over(previous_week))
        .withColumn("gain", F.col("peak") - F.col("previous_peak"))
        .where(F.col("gain") > 0)
    )
    return top_n_per_group(
        weekly_gains, ["week_start"], [F.desc("gain"), F.desc("peak"), "feed"], count
    )


def peak_rollup(
    readings: DataFrame, feeds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Roll up reading counts and peaks per feed, per game and overall, both monthly and all-time.

    Feeds missing from ``feeds`` are grouped as one game with a null ``app_id``.
    """
    month_keys = ["feed", clock.month_start("ts").alias("month_start")]
    partial_counts = count_distinct_lines_partial(
        readings,
        month_keys,
        F.max("players").alias("peak"),
        busy_readings=rule.busy("players"),
    ).withColumnRenamed("lines", "readings")
    aggregates = [
        F.sum("readings").alias("readings"),
        F.sum("busy_readings").alias("busy_readings"),
        F.max("peak").alias("peak"),
    ]
    period_sets = [["feed", "month_start"], ["feed"]]
    per_feed = partial_counts.groupingSets(period_sets, "feed", "month_start").agg(
        *aggregates
    )

    keys = ["app_id", "feed", "month_start"]
    level_sets = [keys, ["app_id", "month_start"], ["month_start"]]
    level = F.when(F.grouping("app_id") == 1, "all").when(
        F.grouping("feed") == 1, "game"
    )
    return (
        per_feed.join(feeds.select("feed", "app_id"), "feed", "left")
        .groupingSets(level_sets, *keys)
        .agg(
            level.otherwise("feed").alias("level"),
            *aggregates,
            F.count_if(F.col("peak") > 0).alias("active_feeds"),
        )
        .select("level", *keys, "readings", "busy_readings", "peak", "active_feeds")
    )


def unusual_hours(
    readings: DataFrame, lookback_days: int = 28, min_history: int = 3, margin: int = 10
) -> DataFrame:
    """Find hourly peaks over twice or under half the baseline and more than ``margin`` from it.

    The baseline is the median peak for that hour of day over the previous ``lookback_days`` days.
    """
    same_hour = Window.partitionBy("feed", F.hour("hour_start"))
    lookback = same_hour.orderBy(F.unix_date(clock.day("hour_start"))).rangeBetween(
        -lookback_days, -1
    )
    history = F.col("history")
    peak = F.col("peak")
    baseline = F.col("usual_peak")
    size = F.size(history)
    middle_sum = F.get(history, F.shiftright(size - 1, 1)) + F.get(
        history, F.shiftright(size, 1)
    )
    direction = F.when(peak > baseline * 2, "surge").when(peak < baseline / 2, "slump")
    return (
        hourly_peaks(readings)
        .withColumn("history", F.sort_array(F.collect_list(peak).over(lookback)))
        .where(size >= min_history)
        .withColumns({"history_days": size.cast("long"), "usual_peak": middle_sum / 2})
        .withColumn("direction", direction)
        .where((F.abs(peak - baseline) > margin) & direction.isNotNull())
        .drop("history")
    )


def activity_level_shifts(
    readings: DataFrame, min_days: int = 3, min_gain: int = 200
) -> DataFrame:
    """Split each feed's daily peaks into periods with a stable mean, using binary segmentation."""

    @F.pandas_udf("array<int>")
    def find_starts(series: pd.Series) -> pd.Series:
        return series.map(lambda peaks: find_segment_starts(peaks, min_days, min_gain))

    histories = (
        daily_peaks(readings)
        .groupBy("feed")
        .agg(F.sort_array(F.collect_list(F.struct("day", "peak"))).alias("days"))
        .withColumn("starts", find_starts("days.peak"))
    )
    period = F.size(F.filter("starts", lambda start: start <= F.col("pos")))
    return (
        histories.select("feed", "starts", F.posexplode("days").alias("pos", "value"))
        .groupBy("feed", period.alias("period"))
        .agg(
            F.min("value.day").alias("start_day"),
            F.max("value.day").alias("end_day"),
            F.count("*").alias("days"),
            F.avg("value.peak").alias("mean_peak"),
        )
        .drop("period")
    )
