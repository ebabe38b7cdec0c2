"""Queries on the activity log: the three reports and the audits."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.analytics import log_audit
from lobbylens.operators import activity, reports
from lobbylens.queries import inputs


def parse_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into its date, chart labels, player count and server."""
    return activity.parse_activity(inputs.log(spark, data_dir))


def peak_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's peak player count by hour and weekday, in chart order."""
    return reports.peak_heatmap(inputs.activity(spark, data_dir))


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per heatmap cell, with its chart mask and label."""
    return reports.heatmap_cells(peak_heatmap(spark, data_dir))


def peak_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak player count of every logged server, not just the chart's top ten."""
    return reports.peak_by_server(inputs.activity(spark, data_dir))


def top_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten servers by peak player count, in chart order."""
    return reports.top_servers(inputs.activity(spark, data_dir))


def peak_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's peak player count by month name, in chart order."""
    return reports.peak_by_month(inputs.activity(spark, data_dir))


def rebuild_polls_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct one structured row for each poll that exists only as log text."""
    return log_audit.rebuild_polls_from_log(inputs.log(spark, data_dir))


def log_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the reports parse error codes as player counts, or truncate or drop a name."""
    return log_audit.log_misreads(inputs.log(spark, data_dir))


def log_quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each poller's daily count of sent alerts with the count expected from its log."""
    return log_audit.log_quota_audit(inputs.log(spark, data_dir))


def delivery_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed alert emails by month and cause."""
    return log_audit.delivery_failure_causes(inputs.log(spark, data_dir))
