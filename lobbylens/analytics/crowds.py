"""Player totals across all servers. The monitor itself only tracks the busiest server."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import clock, server_list
from lobbylens.operators.polls import POLL_ORDER, dedupe_polls, build_snapshots
from lobbylens.rules import CONTINUITY_SECONDS, POLL_SECONDS


def total_players_heatmap(polls: DataFrame) -> DataFrame:
    """Compute peak and mean player totals and peak occupied servers by feed, weekday and hour."""
    players = F.col("players")
    totals = dedupe_polls(
        build_snapshots(polls),
        "feed",
        clock.weekday("poll_ts").alias("weekday"),
        F.hour("poll_ts").alias("hour"),
        server_list.total(players).alias("total"),
        F.size(F.filter(players, lambda count: count > 0))
        .cast("long")
        .alias("occupied"),
    )
    return totals.groupBy("feed", "weekday", "hour").agg(
        F.count("*").alias("polls"),
        F.max("total").alias("peak_total"),
        F.avg("total").alias("mean_total"),
        F.max("occupied").alias("peak_occupied_servers"),
    )


def game_concurrency(
    polls: DataFrame,
    feeds: DataFrame,
    step: int = POLL_SECONDS,
    max_age: int = CONTINUITY_SECONDS,
) -> DataFrame:
    """Compute each game's concurrent players across its feeds, resampled every ``step`` seconds.

    At each sample time, a feed contributes its latest poll that is less than ``max_age`` seconds
    old. The last poll in each interval is forward-filled by exploding it to the few sample times
    it can cover, which avoids joining to a time grid.
    """
    slot = clock.slot("poll_ts", step)
    first_sample_slot = slot + (F.col("poll_ts") > clock.slot_start(slot, step)).cast(
        "int"
    )
    poll = F.struct(*POLL_ORDER, server_list.total(F.col("players")).alias("total"))
    age = F.col("mark_ts") - F.col("poll_ts")
    candidates = (
        build_snapshots(polls)
        .groupBy("feed", first_sample_slot)
        .agg(F.max(poll).alias("last"))
        .select("feed", "last.*")
        .withColumn(
            "mark", F.explode(F.sequence(slot, slot + (max_age + step - 1) // step))
        )
        .withColumn("mark_ts", clock.slot_start("mark", step))
        .filter(
            (age >= clock.interval_seconds(0)) & (age < clock.interval_seconds(max_age))
        )
    )
    return (
        candidates.groupBy("feed", "mark_ts")
        .agg(F.max_by("total", F.struct(*POLL_ORDER)).alias("total"))
        .join(feeds.select("feed", "app_id"), "feed")
        .groupBy("app_id", "mark_ts")
        .agg(F.count("*").alias("reporting_feeds"), F.sum("total").alias("players"))
    )
