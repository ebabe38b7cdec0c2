"""Queries that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.models import alert_timing, busy_hours, clusters, inflation, rhythms
from lobbylens.queries import inputs
from lobbylens.sources.scratch import materialize


def forecast_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly peaks for each feed's most recent days."""
    return rhythms.forecast_hourly_peaks(inputs.readings(spark, data_dir))


def fill_heatmap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every heatmap cell, including those in which a feed was never polled."""
    return rhythms.fill_heatmap_gaps(inputs.readings(spark, data_dir))


def predict_busy_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability, as of the end of each hour, that the next hour is busy."""
    return busy_hours.predict_busy_next_hour(inputs.readings(spark, data_dir))


def cluster_feed_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feeds into four clusters by their time-of-day activity profile."""
    return clusters.cluster_feed_rhythms(inputs.readings(spark, data_dir))


def learn_alert_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the alert timing policy that best captures each feed's daily peak."""
    candidates = alert_timing.alert_candidates(inputs.polls(spark, data_dir))
    return alert_timing.learn_alert_timing(candidates)


def timed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that would have been sent under each feed's learned timing policy."""
    candidates = alert_timing.alert_candidates(inputs.polls(spark, data_dir))
    return alert_timing.timed_alerts(
        candidates, alert_timing.learn_alert_timing(candidates)
    )


def inflated_server_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each server by how likely it is to inflate its player count."""
    return inflation.inflated_server_scores(
        inputs.polls(spark, data_dir, "capacities", "bots")
    )


def trusted_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts due after excluding servers that likely inflate their player counts."""
    polls = materialize(inputs.polls(spark, data_dir, "capacities", "bots"))
    return inflation.trusted_alerts(polls, inflation.inflated_server_scores(polls))
