"""Incremental sessionization of each server's player activity from streaming polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.operators import intervals
from lobbylens.operators.polls import entries
from lobbylens.plans.rollup import PollRollup
from lobbylens.rules import CONTINUITY_SECONDS
from lobbylens.sources.stores import Snapshot

_SESSIONS_SCHEMA = (
    "feed string, name string, start_ts timestamp_ntz, end_ts timestamp_ntz, sightings bigint, "
    "peak bigint, day date"
)


def _session_aggregates() -> list[Column]:
    return [F.sum("sightings").alias("sightings"), F.max("peak").alias("peak")]


class ServerSessions(PollRollup):
    """Maintains ``<output_dir>/sessions``: the intervals during which a server had players.

    A streaming ``session_window`` would emit a session only once no late poll could extend it, days
    after it ended. Sessions are instead stored in a table and split at midnight, so a late poll
    rewrites only its own day partition, even when it closes the gap between two sessions.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_gap: int = CONTINUITY_SECONDS
    ) -> None:
        table = Snapshot(spark, f"{output_dir}/sessions", _SESSIONS_SCHEMA, "day")
        super().__init__(spark, f"{output_dir}/session_polls", table)
        self._max_gap = max_gap

    def fold(self, polls: DataFrame) -> DataFrame:
        """Create, extend and merge sessions for the days covered by the new polls."""
        keys = ["feed", "name", "day"]
        new_spans = intervals.spans(
            entries(polls).filter(F.col("players") > 0),
            keys,
            "poll_ts",
            self._max_gap,
            F.count("*").alias("sightings"),
            F.max("players").alias("peak"),
        )
        all_spans = new_spans.unionByName(self.table.read(dates_of=polls))
        return intervals.merge_spans(
            all_spans, keys, self._max_gap, *_session_aggregates()
        )

    def read(self) -> DataFrame:
        """Return one row per session, merged across midnight and including open sessions."""
        stored = self.table.read()
        return intervals.merge_spans(
            stored, ["feed", "name"], self._max_gap, *_session_aggregates()
        )
