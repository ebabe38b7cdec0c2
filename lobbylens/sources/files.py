"""Folder operations on the session's configured Hadoop file system."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from lobbylens.session import using


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern has a match. Unlike :func:`glob_paths`, fetches no paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing for new readers at a few tasks per core, not one per folder."""
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    return using(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def gzip_options(rows_per_file: int) -> dict[str, str | int]:
    """Return writer options for gzipped text. Gzip is not splittable, so files are kept small."""
    return {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": rows_per_file,
    }


class ManagedFolder:
    """A uniquely named folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.path = f"{prefix}_{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def reveal(self) -> None:
        """Atomically rename the folder to drop the leading underscore that hides it from Spark."""
        parent, _, name = self.path.rpartition("/")
        visible_path = f"{parent}/{name.removeprefix('_')}"
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        if not fs.rename(
            hadoop_path, _resolve_hadoop_path(self._spark, visible_path)[1]
        ):
            raise OSError(f"could not rename {self.path}")
        self.path = visible_path
