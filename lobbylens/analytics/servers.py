"""Per-feed server analytics. Servers are identified by name, as in the monitor."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock, server_list
from lobbylens.operators.edit_join import close_pairs
from lobbylens.operators.groups import with_rank, with_share
from lobbylens.operators.polls import (
    POLL_ORDER,
    entries,
    dedupe_polls,
    build_snapshots,
    summarise_polls,
)
from lobbylens.operators.timeline import Timeline
from lobbylens.rules import CONTINUITY_SECONDS, DEFAULT_RULE, POLL_SECONDS, AlertRule
from lobbylens.sources.scratch import materialize


def _unique_snapshots(polls: DataFrame) -> DataFrame:
    return dedupe_polls(build_snapshots(polls), "feed", "poll_ts", "names", "players")


def server_player_time(polls: DataFrame) -> DataFrame:
    """Rank each feed's servers by player-seconds.

    Each poll is weighted by the time until the feed's next poll, capped at one poll interval.
    """
    snapshots = Timeline(_unique_snapshots(polls), ["feed"], POLL_ORDER).with_next(
        "poll_ts"
    )
    duration = F.least(
        clock.seconds_between("poll_ts", "next.poll_ts"), F.lit(POLL_SECONDS)
    )
    server_stats = (
        entries(snapshots.withColumn("seconds", duration))
        .groupBy("feed", "name")
        .agg(
            F.sum("seconds").alias("listed_seconds"),
            F.sum(F.col("seconds") * F.col("players")).alias("player_seconds"),
        )
    )
    return with_rank(server_stats, "feed", "player_seconds")


def server_lead_share(polls: DataFrame) -> DataFrame:
    """Compute how often each occupied server was the busiest and how often it took the lead."""
    occupied = F.filter("names", lambda _, pos: F.get("players", pos) > 0).alias(
        "occupied"
    )
    leaders = dedupe_polls(
        summarise_polls(polls), "feed", "poll_ts", "top_server", occupied
    )
    is_leader = F.col("name") == F.col("top_server")
    server_stats = (
        Timeline(leaders, ["feed"], POLL_ORDER)
        .with_previous("top_server")
        .withColumn("name", F.explode("occupied"))
        .groupBy("feed", "name")
        .agg(
            F.count("*").alias("occupied_polls"),
            F.count_if(is_leader).alias("led_polls"),
            F.count_if(
                is_leader & (F.col("previous.top_server") != F.col("name"))
            ).alias("takeovers"),
        )
    )
    return with_share(server_stats, "feed", "led_polls", "lead_share").select(
        "feed", "name", "occupied_polls", "led_polls", "lead_share", "takeovers"
    )


def server_list_changes(polls: DataFrame) -> DataFrame:
    """Return the servers added or removed between consecutive polls of a feed."""
    timeline = Timeline(_unique_snapshots(polls), ["feed"], POLL_ORDER)
    name = F.col("name")
    current_names = F.col("names")
    previous_names = F.coalesce("previous.names", F.array())
    changed_names = F.concat(
        F.array_except(current_names, previous_names),
        F.array_except(previous_names, current_names),
    )
    change_type = F.when(F.array_contains(current_names, name), "appeared").otherwise(
        "vanished"
    )
    players = F.coalesce(
        server_list.get_player_count(current_names, F.col("players"), name),
        server_list.get_player_count(previous_names, F.col("previous.players"), name),
    )
    return (
        timeline.with_previous("names", "players", where=F.size(changed_names) > 0)
        .withColumn("name", F.explode(changed_names))
        .withColumns({"change": change_type, "players": players})
        .select("poll_id", "name", "feed", "poll_ts", "change", "players")
    )


def server_name_variants(
    polls: DataFrame, max_edits: int = 2, min_length: int = 5
) -> DataFrame:
    """Find pairs of server names in a feed with an edit distance of at most ``max_edits``.

    ASCII case and leading or trailing spaces are ignored.
    """
    names = polls.select(
        F.col("feed").alias("scope"), F.explode("names").alias("item")
    ).distinct()
    normalised_name = F.translate(F.trim("item"), ascii_uppercase, ascii_lowercase)
    candidates = (
        materialize(names)
        .withColumn("text", normalised_name)
        .filter(F.length("text") >= min_length)
    )
    return close_pairs(candidates, max_edits).toDF(
        "feed", "name_a", "name_b", "distance"
    )


def server_retention(polls: DataFrame) -> DataFrame:
    """Compute weekly retention of server names by first-seen cohort, omitting unpolled weeks."""
    week, cohort = F.col("week"), F.col("cohort_week")
    # An empty list yields a null name, which belongs to no cohort but marks its week as polled.
    weekly_names = polls.select(
        "feed",
        clock.week_start("poll_ts").alias("week"),
        F.explode_outer("names").alias("name"),
    ).distinct()
    first_week = F.min(week).over(Window.partitionBy("feed", "name"))
    cohorts = (
        weekly_names.withColumn(
            "cohort_week", F.when(F.col("name").isNotNull(), first_week)
        )
        .groupBy("feed", cohort, week)
        .count()
        .withColumn("polled", F.collect_set(week).over(Window.partitionBy("feed")))
        .groupBy("feed", cohort, "polled")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week, "count"))).alias("counts")
        )
    )
    cohort_size = F.element_at("counts", cohort)
    retained = F.coalesce(F.try_element_at("counts", week), F.lit(0))
    return (
        cohorts.withColumn("week", F.explode("polled"))
        .filter(week >= cohort)
        .select(
            "feed",
            cohort,
            (F.datediff(week, cohort) / 7).cast("int").alias("weeks_later"),
            cohort_size.alias("cohort_size"),
            retained.alias("retained"),
            (retained / cohort_size).alias("retention"),
        )
    )


def frozen_counters(
    polls: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    min_seconds: int = clock.HOUR_SECONDS,
) -> DataFrame:
    """Find runs of at least ``min_seconds`` with a constant player count above the threshold."""
    # Zero out counts at or below the threshold so they form a few long runs, not many short ones.
    players = F.when(rule.busy("players"), F.col("players")).otherwise(0)
    observations = entries(_unique_snapshots(polls)).withColumn("players", players)
    runs = Timeline(observations, ["feed", "name"], POLL_ORDER).runs(
        "players", CONTINUITY_SECONDS, sightings=(F.sum, F.lit(1))
    )
    meets_min_duration = F.col("end_ts") - F.col("start_ts") >= clock.interval_seconds(
        min_seconds
    )
    return runs.filter(rule.busy("players") & meets_min_duration).select(
        "feed", "name", "start_ts", "end_ts", "players", "sightings"
    )
