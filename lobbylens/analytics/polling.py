"""Data quality metrics for polling: coverage, outages and undercounted players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import clock, log_line, server_list
from lobbylens.operators import intervals
from lobbylens.operators.polls import (
    limit_servers,
    check_responses,
    decode_polls,
    dedupe_polls,
    summarise_polls,
)
from lobbylens.rules import CONTINUITY_SECONDS, DEFAULT_RULE, POLL_SECONDS, AlertRule


def hidden_players(responses: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Count players missed due to duplicate server names or the request limit, per feed and day.

    ``missed_polls`` counts polls with a server above the alert threshold in the full list, but
    none among the servers that the monitor retains.
    """
    players = F.col("players")
    full_polls = decode_polls(responses, limit=None).withColumns(
        {
            "listed": server_list.total(players),
            "listed_top": server_list.top_players(players),
        }
    )
    summaries = summarise_polls(
        limit_servers(full_polls).withColumn("requested", server_list.total(players))
    )
    per_poll = dedupe_polls(
        summaries,
        "feed",
        clock.day("poll_ts").alias("day"),
        "listed",
        "requested",
        server_list.total(players).alias("counted"),
        (rule.busy("listed_top") & ~rule.busy()).alias("missed"),
    )
    return per_poll.groupBy("feed", "day").agg(
        F.sum("counted").alias("counted_players"),
        (F.sum("requested") - F.sum("counted")).alias("lost_to_names"),
        (F.sum("listed") - F.sum("requested")).alias("lost_to_cap"),
        F.count_if("missed").alias("missed_polls"),
    )


def feed_daily_health(responses: DataFrame) -> DataFrame:
    """Count distinct, duplicate, rejected and late responses per feed and day.

    ``coverage`` is the fraction of the day's poll slots with a valid response.
    """
    delay = F.col("landed_ts") - F.col("poll_ts")
    slot = F.when(F.col("reason").isNull(), clock.slot("poll_ts", POLL_SECONDS))
    distinct_responses = (
        check_responses(responses)
        .groupBy("poll_id", "feed", "poll_ts", "landed_ts", slot.alias("slot"))
        .count()
    )
    return distinct_responses.groupBy("feed", clock.day("poll_ts").alias("day")).agg(
        F.count("*").alias("responses"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(F.col("slot").isNull()).alias("rejected"),
        (F.count_distinct("slot") / (clock.DAY_SECONDS // POLL_SECONDS)).alias(
            "coverage"
        ),
        F.count_if(delay > clock.interval_seconds(POLL_SECONDS)).alias("late"),
        F.floor(F.max(delay).cast("decimal(19, 6)"))
        .cast("long")
        .alias("max_delay_seconds"),
    )


def poll_outages(log: DataFrame, max_gap: int = CONTINUITY_SECONDS) -> DataFrame:
    """Find gaps longer than ``max_gap`` seconds with no lines in any of a feed's logs."""
    line = F.col("line")
    timestamps = log.filter(log_line.has_timestamp(line)).select(
        "feed", log_line.time(line).alias("ts")
    )
    outages = intervals.gaps(
        intervals.spans(timestamps, ["feed"], "ts", max_gap), ["feed"], max_gap
    )
    gap_seconds = clock.seconds_between("last_seen", "resumed")
    return outages.withColumns(
        {
            "gap_seconds": gap_seconds,
            "missed_polls": F.floor(gap_seconds / POLL_SECONDS + 0.5) - 1,
        }
    )
