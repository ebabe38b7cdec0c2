"""Response ingestion: validation, quarantine and the typed poll archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.operators.polls import check_responses, filter_valid_polls
from lobbylens.plans.job import Job
from lobbylens.session import run_concurrently
from lobbylens.sources.landing import scan_responses
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import IdempotentAppendTable
from lobbylens.sources.tables import RESPONSES_SCHEMA

_REJECTED_SCHEMA = f"{RESPONSES_SCHEMA}, reason string, day date"
_POLLS_SCHEMA = (
    "poll_id bigint, feed string, poll_ts timestamp_ntz, landed_ts timestamp_ntz, day date, "
    "names array<string>, players array<bigint>"
)


def dedupe_responses(validated: DataFrame) -> DataFrame:
    """Deduplicate validated responses, adding ``day`` and the occurrence count ``copies``.

    The result is materialized so that bodies are parsed once, even when writing to several tables.
    """
    deduped = validated.groupBy(*validated.columns).agg(F.count("*").alias("copies"))
    return materialize(deduped.withColumn("day", clock.day("poll_ts")))


class Quarantine:
    """Stores invalid responses, with body and reason, in ``<output_dir>/rejected_responses``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        # The key includes the body to identify malformed records that have no poll ID.
        self._table = IdempotentAppendTable(
            spark,
            f"{output_dir}/rejected_responses",
            _REJECTED_SCHEMA,
            "day",
            key=["poll_id", "body"],
        )

    def add(self, responses: DataFrame) -> None:
        """Store the rejected rows from the output of :func:`dedupe_responses`."""
        self._table.add(responses.filter(F.col("reason").isNotNull()))

    def read(self) -> DataFrame:
        """Return all rejected responses."""
        return self._table.read()


def validate_responses(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return a validation result for every landed response and quarantine the rejected ones."""
    validated = check_responses(scan_responses(spark, input_dir))
    results = dedupe_responses(validated.drop("names", "players"))
    Quarantine(spark, output_dir).add(results)
    is_valid = F.col("reason").isNull().alias("valid")
    return results.select(
        "poll_id", "feed", "poll_ts", "copies", is_valid, "entries", "reason"
    )


class PollArchive(Job):
    """Stores decoded polls by date in ``<output_dir>/polls`` so later jobs need not parse JSON."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.quarantine = Quarantine(spark, output_dir)
        self._table = IdempotentAppendTable(
            spark, f"{output_dir}/polls", _POLLS_SCHEMA, "day", key=["poll_id"]
        )

    def merge(self, responses: DataFrame) -> None:
        """Ingest one batch, skipping known polls. Late polls go to their poll date's partition."""
        deduped = dedupe_responses(check_responses(responses))
        run_concurrently(
            responses.sparkSession,
            lambda: self.quarantine.add(deduped),
            lambda: self._table.add(filter_valid_polls(deduped)),
        )

    def read(self) -> DataFrame:
        """Return all archived polls."""
        return self._table.read()
