"""Queries on individual polls and polling quality."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.analytics import crowds, polling
from lobbylens.operators import polls
from lobbylens.queries import inputs


def filter_feed(
    spark: SparkSession,
    data_dir: str,
    app_id: int = 91000000,
    map_name: str = "kite_derby_v3",
) -> DataFrame:
    """Return the deduplicated raw responses for one game and map, including invalid ones."""
    responses = inputs.responses(spark, data_dir)
    feeds = inputs.feeds(spark, data_dir)
    feed_responses = polls.filter_feed(responses, feeds, app_id, map_name)
    return polls.dedupe_polls(feed_responses, "feed", "poll_ts", "body")


def unnest_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll and listed server, up to the request limit."""
    return polls.unnest_servers(inputs.polls(spark, data_dir))


def dedupe_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each poll's servers to one player count per server name."""
    return polls.dedupe_servers(inputs.polls(spark, data_dir))


def busiest_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's busiest server and whether it exceeds the alert threshold."""
    return polls.busiest_server(inputs.polls(spark, data_dir))


def hidden_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players the monitor misses due to duplicate server names and the request limit."""
    return polling.hidden_players(inputs.responses(spark, data_dir))


def feed_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily polling completeness, validity and timeliness metrics for each feed."""
    return polling.feed_daily_health(inputs.responses(spark, data_dir))


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a feed was not polled, as opposed to having no players."""
    return polling.poll_outages(inputs.log(spark, data_dir))


def total_players_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekday-by-hour heatmap of total players across each feed's servers."""
    return crowds.total_players_heatmap(inputs.polls(spark, data_dir))


def game_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent players across each game's monitored maps at five-minute intervals."""
    return crowds.game_concurrency(
        inputs.polls(spark, data_dir), inputs.feeds(spark, data_dir)
    )
