"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lobbylens.sources.files import ManagedFolder


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lobbylens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return ManagedFolder(spark, f"{shared_folder(spark)}/{prefix}").path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path in the shared folder and delete it on exit."""
    folder = ManagedFolder(spark, f"{shared_folder(spark)}/{prefix}")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that plans can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
