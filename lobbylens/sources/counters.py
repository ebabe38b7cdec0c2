"""Read and write poller counter files: one two-line text file per ``feed=<name>`` folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.sources import files
from lobbylens.sources.tables import QUOTA_FILES_SCHEMA, empty_table


def write_counter_files(counters: DataFrame, folder: str) -> None:
    """Write each row's ``content`` and a trailing newline to a new folder, partitioned by feed."""
    # File creation dominates the cost. Repartition, as Spark would use one task for so little data.
    num_partitions = 2 * counters.sparkSession.sparkContext.defaultParallelism
    repartitioned = counters.select("feed", "content").repartition(
        num_partitions, F.xxhash64("feed")
    )
    repartitioned.write.partitionBy("feed").text(folder)


def scan_counter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counter files as a ``quota_files`` table."""
    if not files.exists(spark, f"{folder}/feed=*"):
        return empty_table(spark, QUOTA_FILES_SCHEMA)
    with files.batched_file_listing(spark):
        raw_df = spark.read.schema("value string, feed string").text(
            folder, wholetext=True
        )
    return raw_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.coalesce("feed", F.lit("")).alias("feed"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("saved_ts"),
        F.col("value").alias("content"),
    )
