"""Queries on servers, by name and by address."""

from pyspark.sql import DataFrame, SparkSession

from lobbylens.analytics import addresses, estimates, servers
from lobbylens.queries import inputs


def server_player_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servers by total player time."""
    return servers.server_player_time(inputs.polls(spark, data_dir))


def server_lead_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each occupied server was the busiest, including those that never were."""
    return servers.server_lead_share(inputs.polls(spark, data_dir))


def server_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of servers added to and removed from each feed's server list."""
    return servers.server_list_changes(inputs.polls(spark, data_dir))


def server_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names, which split one server across several bars of a chart."""
    return servers.server_name_variants(inputs.polls(spark, data_dir))


def server_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of newly listed servers."""
    return servers.server_retention(inputs.polls(spark, data_dir))


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers that reported the same above-threshold player count for at least an hour."""
    return servers.frozen_counters(inputs.polls(spark, data_dir))


def server_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's server names and when they were in use."""
    return addresses.server_name_history(inputs.polls(spark, data_dir, "addrs"))


def map_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize server transitions between monitored maps."""
    return addresses.map_transitions(inputs.polls(spark, data_dir, "addrs"))


def map_rotation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score maps by their centrality in the graph of server map rotations."""
    return addresses.map_rotation_rank(inputs.polls(spark, data_dir, "addrs"))


def server_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve addresses to stable server identities across renames and address changes."""
    return addresses.server_identities(inputs.polls(spark, data_dir, "addrs"))


def approx_distinct_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's number of distinct server names per day, per week and overall."""
    feeds = inputs.feeds(spark, data_dir)
    return estimates.approx_distinct_servers(inputs.polls(spark, data_dir), feeds)


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player count quantiles for each feed's servers, to help choose thresholds."""
    return estimates.approx_player_quantiles(inputs.polls(spark, data_dir))


def approx_frequent_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which server names were most often the busiest across all feeds."""
    return estimates.approx_frequent_leaders(inputs.log(spark, data_dir))
