"""Approximate aggregations over the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.functions import clock, log_line
from lobbylens.operators.polls import dedupe_polls, build_snapshots
from lobbylens.operators.records import parse_log_records, count_distinct_lines_partial
from lobbylens.sources.scratch import materialize


def approx_distinct_servers(
    polls: DataFrame, feeds: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate each game's distinct server name count per day, per week and overall.

    One HyperLogLog sketch is built per game and day, then merged for the longer periods. The
    default ``precision`` gives a standard error of 0.8% and uses at most 8 KB per sketch.
    """
    day = F.col("day")
    # Hash the names because sketches ignore empty strings. Polls repeat the same few names all
    # day, so map-side deduplication leaves little data to shuffle.
    daily_sketches = (
        polls.withColumn("name", F.explode("names"))
        .select(
            "feed", clock.day("poll_ts").alias("day"), F.xxhash64("name").alias("name")
        )
        .distinct()
        .join(feeds.select("feed", "app_id"), "feed")
        .groupBy("app_id", day)
        .agg(F.hll_sketch_agg("name", precision).alias("sketch"))
    )
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        clock.week_start(day),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("app_id", "grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("servers"),
        )
        .drop("period")
    )


def approx_player_quantiles(polls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 player counts on each feed's occupied servers.

    Each quantile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    occupied = F.filter("players", lambda count: count > 0).alias("occupied")
    player_counts = dedupe_polls(build_snapshots(polls), "feed", occupied).withColumn(
        "players", F.explode("occupied")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("players", list(probabilities.values()), accuracy)
    return player_counts.groupBy("feed").agg(
        F.count("*").alias("samples"),
        *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
    )


def approx_frequent_leaders(log: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find server names that ranked first in at least ``min_share`` of logged polls, across feeds.

    Redelivered log lines must be deduplicated anyway. After that, exact counts cost no more than
    a sketch would, so the result is exact.
    """
    info = F.col("info")
    records = parse_log_records(
        log.filter(F.col("line").contains(log_line.COUNT_SEPARATOR))
    )
    leader_records = records.filter(log_line.message_players(info).isNotNull())
    lead_counts = materialize(
        count_distinct_lines_partial(
            leader_records, [log_line.message_server(info).alias("name")]
        )
        .groupBy("name")
        .agg(F.sum("lines").alias("leads"))
    )
    counts_with_total = lead_counts.withColumn(
        "total_leads", lead_counts.agg(F.sum("leads")).scalar()
    )
    return counts_with_total.filter(F.col("leads") >= F.col("total_leads") * min_share)
