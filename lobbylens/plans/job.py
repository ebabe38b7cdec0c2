"""The common interface for incremental jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class Job(ABC):
    """A job that incrementally updates stored tables from scheduled runs or a stream."""

    @abstractmethod
    def merge(self, batch: DataFrame, /) -> None:
        """Merge one batch into the stored tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches merged so far."""
