"""Base class for tables that count or sum polls and therefore need exactly-once processing."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from lobbylens.functions import clock
from lobbylens.operators.polls import decode_polls, build_snapshots
from lobbylens.plans.job import Job
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import Journal, Snapshot

_SNAPSHOTS_SCHEMA = (
    "poll_id bigint, feed string, poll_ts timestamp_ntz, names array<string>, "
    "players array<bigint>, day date"
)


class PollRollup(Job):
    """Journals each batch's new polls in ``journal_dir`` and aggregates them into ``table``."""

    def __init__(self, spark: SparkSession, journal_dir: str, table: Snapshot) -> None:
        self.table = table
        self.journal = Journal(
            spark, journal_dir, _SNAPSHOTS_SCHEMA, "day", key=["poll_id"]
        )

    def merge(self, responses: DataFrame) -> None:
        """Ingest one batch, skipping polls seen in earlier batches."""
        polls = build_snapshots(decode_polls(responses)).withColumn(
            "day", clock.day("poll_ts")
        )
        incoming = materialize(polls.drop("landed_ts").distinct())
        self.journal.append(self.journal.unseen(incoming))
        self.table.catch_up(self.journal, self.fold)

    @abstractmethod
    def fold(self, polls: DataFrame) -> DataFrame:
        """Merge new polls with the existing rows in ``table`` and return the rows to write."""
