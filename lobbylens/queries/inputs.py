"""Input readers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.operators.activity import read_activity
from lobbylens.operators.polls import decode_polls
from lobbylens.operators.records import parse_readings
from lobbylens.sources.tables import read_table


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw response archive."""
    return read_table(spark, data_dir, "poll_responses")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pollers' log lines."""
    return read_table(spark, data_dir, "activity_log")


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monitored feeds and their recipients."""
    return read_table(spark, data_dir, "feeds")


def quota_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived copies of the pollers' counter files."""
    return read_table(spark, data_dir, "quota_files")


def polls(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Read and decode polls, including any extra array columns named in ``details``."""
    return decode_polls(responses(spark, data_dir), details=details)


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log into the activity records used by the reports."""
    return read_activity(log(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player count of each logged poll."""
    return parse_readings(log(spark, data_dir))
