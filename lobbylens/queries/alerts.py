"""Queries on the alert rule and its quota."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.analytics import alerts
from lobbylens.operators import quota
from lobbylens.queries import inputs


def read_quota_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's saved alert count and its date."""
    return quota.read_quota_state(inputs.quota_files(spark, data_dir))


def alert_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative thresholds and daily limits would have triggered."""
    return alerts.alert_rule_sweep(inputs.polls(spark, data_dir))


def alerts_with_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that would fire with a one-hour cooldown."""
    return alerts.alerts_with_cooldown(inputs.polls(spark, data_dir))


def quota_exhaustion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each daily quota was exhausted and the alerts suppressed afterwards."""
    return alerts.quota_exhaustion_days(inputs.polls(spark, data_dir))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the server named in each alert was still busy 30 minutes later."""
    return alerts.alert_follow_through(inputs.polls(spark, data_dir))


def recipient_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts from all feeds into one row per recipient and day."""
    feeds = inputs.feeds(spark, data_dir)
    return alerts.recipient_daily_digest(inputs.polls(spark, data_dir), feeds)


def reconcile_late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return differences between live alerts and alerts recomputed with late-arriving polls."""
    return alerts.reconcile_late_polls(inputs.polls(spark, data_dir))
