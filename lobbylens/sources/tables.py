"""Schemas and readers for the four input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESPONSES_SCHEMA = "poll_id bigint, feed string, poll_ts timestamp_ntz, landed_ts timestamp_ntz, body string"
ACTIVITY_LOG_SCHEMA = "log_id bigint, line_no bigint, feed string, line string"
QUOTA_FILES_SCHEMA = (
    "file_id bigint, feed string, saved_ts timestamp_ntz, content string"
)
FEEDS_SCHEMA = "feed string, app_id bigint, map_name string, recipients string"

SCHEMAS = {
    "poll_responses": RESPONSES_SCHEMA,
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "quota_files": QUOTA_FILES_SCHEMA,
    "feeds": FEEDS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    fields = StructType.fromDDL(schema)
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)


def resolve_feeds(spark: SparkSession, feeds: DataFrame | str) -> DataFrame:
    """Return ``feeds`` as a DataFrame. A path is reread each time, as the table may be replaced."""
    return (
        spark.read.schema(FEEDS_SCHEMA).parquet(feeds)
        if isinstance(feeds, str)
        else feeds
    )
