"""Track servers by address across renames and map changes.

These functions take polls decoded with ``details=["addrs"]``. An *observation* (counted in the
``sightings`` column) is a server list entry with a non-null address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.operators.graphs import connected_components, page_rank
from lobbylens.operators.groups import with_share, with_totals
from lobbylens.operators.polls import POLL_ORDER, entries, dedupe_polls
from lobbylens.operators.timeline import Timeline
from lobbylens.sources.scratch import materialize


def _address_observations(polls: DataFrame, *array_cols: str) -> Timeline:
    """Build a timeline of observations per address, across all feeds."""
    server_entries = entries(
        dedupe_polls(polls, "feed", "poll_ts", "addrs", *array_cols)
    )
    return Timeline(
        server_entries.filter(F.col("addr").isNotNull()), ["addr"], [*POLL_ORDER, "pos"]
    )


def _feed_transitions(observations: Timeline, *columns: str) -> DataFrame:
    """Return observations whose feed differs from that of the ``previous`` observation."""
    transitions = observations.with_previous(
        "feed", *columns, where=F.col("previous.feed") != F.col("feed")
    )
    return transitions.withColumns(
        {"from_feed": F.col("previous.feed"), "to_feed": F.col("feed")}
    )


def server_name_history(polls: DataFrame) -> DataFrame:
    """Build each address's name history (SCD Type 2) with version numbers and validity periods."""
    runs = materialize(
        _address_observations(polls, "names").runs("name", sightings=(F.sum, F.lit(1)))
    )
    order_cols = ["start_ts", "place"]
    numbered = Timeline(runs, ["addr"], order_cols).with_earlier(
        earlier=(F.sum, F.lit(1))
    )
    versions = Timeline(numbered, ["addr"], order_cols).with_next("start_ts")
    return versions.select(
        "addr",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("version"),
        "name",
        F.col("start_ts").alias("valid_from"),
        F.col("next.start_ts").alias("valid_to"),
        "sightings",
    )


def map_transitions(polls: DataFrame) -> DataFrame:
    """Count server transitions between feeds, with mean player counts before and after."""
    transition_stats = (
        _feed_transitions(_address_observations(polls, "players"), "players")
        .groupBy("from_feed", "to_feed")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("addr").alias("servers"),
            F.avg("previous.players").alias("mean_players_before"),
            F.avg("players").alias("mean_players_after"),
        )
    )
    mean_cols = ["mean_players_before", "mean_players_after"]
    stats_with_share = with_share(transition_stats, "from_feed", "moves", "share")
    return stats_with_share.select(
        "from_feed", "to_feed", "moves", "servers", "share", *mean_cols
    )


def map_rotation_rank(polls: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each polled feed's PageRank in the transition graph, with its moves in and out."""
    polls = materialize(polls.select("poll_id", "feed", "poll_ts", "addrs"))
    nodes = materialize(polls.select(F.col("feed").alias("node")).distinct())
    transition_counts = (
        _feed_transitions(_address_observations(polls))
        .groupBy("from_feed", "to_feed")
        .count()
    )
    edges = with_share(
        transition_counts.toDF("source", "target", "moves"), "source", "moves", "share"
    )
    edges = materialize(edges)

    ranked = page_rank(nodes, edges, damping).withColumnRenamed("node", "feed")
    for endpoint_col, output_col in (("target", "moves_in"), ("source", "moves_out")):
        move_counts = edges.groupBy(F.col(endpoint_col).alias("feed")).agg(
            F.sum("moves").alias(output_col)
        )
        ranked = ranked.join(move_counts, "feed", "left").fillna({output_col: 0})
    return ranked


def _ambiguous_names() -> Column:
    """Return the names that appear at more than one address within a poll."""
    names = F.col("names")

    def has_multiple_addresses(name: Column) -> Column:
        addresses = F.filter("addrs", lambda _, pos: F.get(names, pos) == name)
        return F.array_min(addresses) != F.array_max(addresses)

    distinct_names = F.array_distinct(names)
    return F.when(
        F.size(distinct_names) < F.size(names),
        F.filter(distinct_names, has_multiple_addresses),
    )


def server_identities(polls: DataFrame) -> DataFrame:
    """Group addresses into connected components by shared name, with each one's peak player count.

    A name creates no edges if it is empty or ever appeared at multiple addresses in one poll, as
    default names do. Each address is linked to the name's smallest address rather than pairwise.
    """
    name = F.col("name")
    is_ambiguous = (name == "") | F.array_contains("in_doubt", name).eqNullSafe(True)
    address_names = materialize(
        entries(polls.withColumn("in_doubt", _ambiguous_names()))
        .filter(F.col("addr").isNotNull())
        .groupBy("addr", "name")
        .agg(F.max("players").alias("peak"), F.bool_or(is_ambiguous).alias("ambiguous"))
    )
    candidate_edges = with_totals(
        address_names, "name", anchor=F.min("addr"), excluded=F.max("ambiguous")
    )
    components = connected_components(
        candidate_edges.filter(~F.col("excluded")).select("addr", "anchor")
    )
    members = materialize(
        address_names.groupBy("addr")
        .agg(F.max("peak").alias("own_peak"))
        .join(components.withColumnRenamed("node", "addr"), "addr", "left")
        .withColumn("identity", F.coalesce("root", "addr"))
    )
    identities = with_totals(
        members, "identity", addresses=F.count("*"), peak=F.max("own_peak")
    )
    return identities.select("addr", "identity", "addresses", "peak")
