"""Helpers for configuring a SparkSession and running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply defaults for three partition-size settings without overriding existing values.

    Responses and logs compress about 25x and are expensive to parse. Spark sizes tasks by bytes,
    so by default a modest delivery would leave most cores idle. Large inputs are unaffected.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.minPartitionNum": 3 * spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a tuned session. Master and resources come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a call site for every column slows the planning of each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("lobbylens").config(
        map=defaults | (settings or {})
    )
    return tune_session(builder.getOrCreate())


@contextmanager
def using(spark: SparkSession, settings: dict[str, str | int | bool]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. Once all finish, raise the first error if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
