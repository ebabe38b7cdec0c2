"""Read and write the text log: UTF-8 files partitioned into ``feed=<name>`` folders."""

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.sources import files
from lobbylens.sources.scratch import materialize

_SCHEMA = "value string, feed string"
_ROWS_PER_COMPRESSED_FILE = 500_000


def _scan(spark: SparkSession, path: str, line_sep: str | None) -> DataFrame:
    if files.exists(spark, f"{path}/feed=*"):
        with files.batched_file_listing(spark):
            return spark.read.schema(_SCHEMA).text(path, lineSep=line_sep)
    raw_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return raw_df.withColumn("feed", F.lit(PurePosixPath(path).name))


def _select_line_columns(text: DataFrame, *extra_cols: Column) -> DataFrame:
    # Spark writes empty strings to the null partition. A feed is never null, so convert them back.
    return text.select(
        F.coalesce("feed", F.lit("")).alias("feed"),
        F.col("_metadata.file_name").alias("file"),
        F.col("value").alias("line"),
        *extra_cols,
    )


def scan_log(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read the log as ``feed, file, line``. Lines are read whole, so commas are not delimiters.

    A single file or unpartitioned folder is treated as one poller's log, with its name as the feed.
    Lines are split on ``line_sep`` if given, otherwise on any line break.
    """
    return _select_line_columns(_scan(spark, path, line_sep))


def _file_mtime() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _file_fingerprint() -> Column:
    """Hash the path, size and modification time to identify a specific version of a file."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", _file_mtime()
    ).alias("stamp")


def find_earliest_unseen_mtime(
    spark: SparkSession, path: str, seen: DataFrame
) -> int | None:
    """Return the earliest modification time of files whose ``stamp`` is not in ``seen``, or None.

    The time is in epoch microseconds. Files are only listed, never opened.
    """
    with files.batched_file_listing(spark):
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    listed_files = files_df.select(
        _file_fingerprint(), _file_mtime().alias("modified"), F.lit(False).alias("seen")
    )
    seen_files = seen.select(
        "stamp", F.lit(None).alias("modified"), F.lit(True).alias("seen")
    )
    # Coalesce because Spark sizes tasks by file size, but each file yields only one row here.
    all_files = listed_files.union(seen_files).coalesce(
        spark.sparkContext.defaultParallelism
    )
    fingerprints = all_files.groupBy("stamp").agg(
        F.min("modified").alias("time"), F.max("seen").alias("seen")
    )
    return fingerprints.filter(~F.col("seen")).agg(F.min("time")).first()[0]


def scan_numbered_log(
    spark: SparkSession,
    path: str,
    after: DataFrame | None = None,
    min_mtime: int | None = None,
    on_progress: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Read the complete lines of a log as ``feed, file, line_no, log_id, line``.

    Lines end in LF, CRLF or a lone CR. An unterminated final line is deferred to a later scan.
    ``log_id`` is a hash of the feed and the file's relative path, so it and ``line_no`` are stable
    as the file grows. Files must be uncompressed. If ``after`` has a ``log_id, line_no`` offset
    for a file, only the lines past that offset are returned.

    Files last modified before ``min_mtime`` (see :func:`find_earliest_unseen_mtime`) are not
    opened. ``on_progress`` receives ``log_id, line_no, stamp`` for each split's last complete line.

    Large files are read in multiple splits. Lines are numbered within each split and offset using
    per-split counts, so the lines themselves are never shuffled.
    """
    root_depth = len(
        [
            part
            for root in files.glob_paths(spark, path)
            for part in root.split("/")
            if part
        ]
    )
    path_parts = F.array_remove(F.split("_metadata.file_path", "/"), "")
    raw_df = _scan(spark, path, "\n")
    records = _select_line_columns(
        raw_df if min_mtime is None else raw_df.filter(_file_mtime() >= min_mtime),
        F.xxhash64(
            "feed", F.slice(path_parts, root_depth + 1, F.size(path_parts))
        ).alias("log_id"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        _file_fingerprint(),
    ).withColumnRenamed("line", "record")
    split_cols = ["log_id", "split", "size", "stamp", "feed", "file"]
    record_lines = F.split(F.regexp_replace("record", r"\r\z", ""), "\r")
    # A single task reads each split sequentially, so its lines get consecutive IDs.
    lines = materialize(
        records.select("*", F.posexplode(record_lines).alias("pos", "line")).select(
            *split_cols,
            "line",
            F.when(F.col("pos") == 0, F.octet_length("record") + 1).alias("bytes"),
            F.col("record").endswith("\r").alias("ended"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    split_stats = lines.groupBy(*split_cols).agg(
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.max("place").alias("last"),
        F.max_by("ended", "place").alias("ended"),
    )
    if after is None:
        split_stats = split_stats.withColumn("known", F.lit(0))
    else:
        resume_offsets = after.select("log_id", F.col("line_no").alias("known"))
        split_stats = split_stats.join(resume_offsets, "log_id", "left").fillna(
            {"known": 0}
        )

    file_window = Window.partitionBy("log_id")
    # The reader strips a byte order mark and returns the final record even if it is unterminated.
    size_diff = F.max("size").over(file_window) - F.sum("bytes").over(file_window)
    missing_final_lf = ~size_diff.isin(0, len(BOM_UTF8)) & (
        F.col("split") == F.max("split").over(file_window)
    )
    cumulative_lines = F.sum("lines").over(file_window.orderBy("split"))
    split_offsets = split_stats.select(
        "log_id",
        "split",
        "known",
        "stamp",
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file"),
        (cumulative_lines - F.col("last")).alias("shift"),
        (cumulative_lines - (missing_final_lf & ~F.col("ended")).cast("long")).alias(
            "finished"
        ),
    )
    split_offsets = materialize(split_offsets)
    if on_progress is not None:
        on_progress(
            split_offsets.select("log_id", F.col("finished").alias("line_no"), "stamp")
        )
    # Safe to broadcast: one row per split, no larger than the split list Spark built for the scan.
    lines_with_offsets = lines.drop("file").join(
        F.broadcast(split_offsets), ["log_id", "split"]
    )
    return (
        lines_with_offsets.withColumn("line_no", F.col("place") + F.col("shift"))
        .filter(F.col("line_no").between(F.col("known") + 1, F.col("finished")))
        .select("feed", "file", "line_no", "log_id", "line")
    )


def stream_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``feed, file, line`` from the feed partitions. Lines must arrive in new files."""
    return _select_line_columns(spark.readStream.schema(_SCHEMA).text(folder))


def append_log(
    df: DataFrame,
    folder: str,
    sort_cols: Sequence[str],
    text: Column | str = "line",
    compress: bool = False,
) -> None:
    """Append each row's ``text`` to its ``feed`` partition, in new files sorted by ``sort_cols``.

    Range partitioning writes a small feed to one file and spreads a large one across tasks. With
    ``compress`` the files are gzipped, like rotated logs; :func:`scan_log` reads both formats.
    """
    sorted_df = df.repartitionByRange("feed", *sort_cols).sortWithinPartitions(
        "feed", *sort_cols
    )
    options = files.gzip_options(_ROWS_PER_COMPRESSED_FILE) if compress else {}
    writer = sorted_df.select("feed", text).write.options(**options)
    writer.mode("append").partitionBy("feed").text(folder)
