"""Queries on feed activity patterns and trends."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.analytics import similarity, trends
from lobbylens.queries import inputs


def best_times_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the week in which each feed is most consistently busy."""
    return trends.best_times_to_play(inputs.readings(spark, data_dir))


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true monthly averages alongside the prior-month and prior-year values."""
    return trends.monthly_averages(inputs.readings(spark, data_dir))


def busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period above the alert threshold, with its duration and peak."""
    return trends.busy_spells(inputs.readings(spark, data_dir))


def daily_peak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peaks with seven-day rolling statistics and all-time highs."""
    return trends.daily_peak_trend(inputs.readings(spark, data_dir))


def trending_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten feeds by growth in peak player count."""
    return trends.trending_feeds(inputs.readings(spark, data_dir))


def peak_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity per feed, per game and overall, by month and for all time."""
    return trends.peak_rollup(
        inputs.readings(spark, data_dir), inputs.feeds(spark, data_dir)
    )


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a feed's activity was anomalously high or low."""
    return trends.unusual_hours(inputs.readings(spark, data_dir))


def similar_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed, find the three maps of the same game with the most similar weekly heatmaps."""
    return similarity.similar_feeds(
        inputs.readings(spark, data_dir), inputs.feeds(spark, data_dir)
    )


def activity_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each feed's history into periods of stable activity."""
    return trends.activity_level_shifts(inputs.readings(spark, data_dir))
