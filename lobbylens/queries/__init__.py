"""Every job and analysis as a function of ``(spark, data_dir)``, with default settings.

``data_dir`` contains the four Parquet tables of :mod:`lobbylens.sources.tables`. The ``sql``
directory contains equivalent DuckDB queries, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lobbylens.queries import (
    alerts,
    jobs,
    logs,
    models,
    polls,
    servers,
    streams,
    trends,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (jobs, streams, polls, alerts, logs, trends, servers, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
