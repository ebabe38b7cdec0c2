"""The directory of every server that each feed has ever listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.operators.polls import entries
from lobbylens.plans.rollup import PollRollup
from lobbylens.sources.stores import Snapshot

_SERVERS_SCHEMA = (
    "feed string, name string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "sightings bigint, peak bigint, last_players bigint, last_poll_id bigint"
)


class ServerDirectory(PollRollup):
    """Tracks when and how often servers appear, with player counts, in ``<output_dir>/servers``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        table = Snapshot(spark, f"{output_dir}/servers", _SERVERS_SCHEMA)
        super().__init__(spark, f"{output_dir}/directory_polls", table)

    def fold(self, polls: DataFrame) -> DataFrame:
        """Upsert servers, taking ``last_players`` from the latest poll by event time."""
        updates = entries(polls).select(
            "feed",
            "name",
            F.col("poll_ts").alias("first_seen"),
            F.col("poll_ts").alias("last_seen"),
            F.lit(1).cast("long").alias("sightings"),
            F.col("players").alias("peak"),
            F.col("players").alias("last_players"),
            F.col("poll_id").alias("last_poll_id"),
        )
        by_server = updates.unionByName(self.table.read()).groupBy("feed", "name")
        merged = by_server.agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
            F.max("peak").alias("peak"),
            F.max(F.struct("last_seen", "last_poll_id", "last_players")).alias(
                "latest"
            ),
        )
        return merged.select("*", "latest.*")

    def read(self) -> DataFrame:
        """Return one row per feed and server name."""
        return self.table.read().drop("last_poll_id")
