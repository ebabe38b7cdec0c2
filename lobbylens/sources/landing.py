"""Read and write the landing folder, which holds poll responses as plain or gzipped JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.sources.files import ManagedFolder, gzip_options
from lobbylens.sources.tables import RESPONSES_SCHEMA

_RAW_LINE = "raw_line"
_LANDING_SCHEMA = f"{RESPONSES_SCHEMA}, {_RAW_LINE} string"
_READ_OPTIONS = {"columnNameOfCorruptRecord": _RAW_LINE, "recursiveFileLookup": True}
_RESPONSES_PER_FILE = 20_000


def _preserve_corrupt_records(landed: DataFrame) -> DataFrame:
    """Copy the raw text of corrupt records into ``body`` so that it is retained in quarantine."""
    return landed.withColumn("body", F.coalesce(_RAW_LINE, "body")).drop(_RAW_LINE)


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses under ``folder`` recursively."""
    return _preserve_corrupt_records(
        spark.read.schema(_LANDING_SCHEMA).json(folder, **_READ_OPTIONS)
    )


def stream_responses(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream responses from a landing folder, oldest file first."""
    reader = spark.readStream.schema(_LANDING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _preserve_corrupt_records(reader.json(folder, **_READ_OPTIONS))


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder as gzipped JSON with microsecond timestamps."""
    writer = responses.write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.options(**gzip_options(_RESPONSES_PER_FILE)).mode("append").json(folder)


def land_responses_atomically(responses: DataFrame, folder: str) -> None:
    """Append responses atomically, so a stream reading the folder never sees a partial write."""
    staging_folder = ManagedFolder(responses.sparkSession, f"{folder}/_delivery")
    land_responses(responses, staging_folder.path)
    staging_folder.reveal()
