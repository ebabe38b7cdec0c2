"""Connected components and PageRank over edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.operators.groups import repartition_by_keys, with_totals
from lobbylens.session import using
from lobbylens.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge table; root is the component's smallest node.

    Roots and isolated nodes are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten long paths
    geometrically. A step needs only a minimum per node, so a high-degree node can span tasks.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("root"),
    ]
    links = materialize(
        edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    directions = [(node, root), (root, node)]
    pairs = [
        F.struct(src.alias("centre"), dst.alias("other")) for src, dst in directions
    ]
    return edges.select(F.inline(F.array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_totals(
        _symmetrize_edges(edges), "centre", root=F.min(F.least("centre", "other"))
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("centre"))
    return larger_neighbours.select(F.col("other").alias("node"), "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_totals(edges, "node", lowest=F.min("root"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return smaller_neighbours.select(
        child.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_unconverged = F.bool_or(F.col("other") < F.col("centre")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as ``node, score`` from a ``node`` table and ``source, target, share`` edges.

    A node's outgoing shares sum to 1; dangling nodes distribute their score uniformly. The scores
    are the normalised solution of ``x = 1 + damping * (share-weighted sum of incoming x)``, with an
    L1 error of at most about ``tolerance``.

    Edges are partitioned by source once. Each iteration runs a co-partitioned join with the masses
    and shuffles only partial sums, so nodes with a high in-degree do not cause skew.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    weighted = edges.select(
        "source", "target", (F.col("share") * damping).alias("weight")
    )
    # Zero-weight self-loops keep nodes without incoming edges in every aggregation.
    self_loops = nodes.select("node", "node", F.lit(0.0))

    # All iterations are the same size, so let AQE size partitions once instead of replanning each.
    spark = nodes.sparkSession
    rebalanced = materialize(weighted.union(self_loops).hint("rebalance"))
    num_partitions = max(
        rebalanced.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with using(spark, settings):
        matrix = materialize(repartition_by_keys(rebalanced, "source"))
        # A closed component starts at its final total mass, so only the distribution must converge.
        masses = nodes.select("node", F.lit(1 / (1 - damping)).alias("mass"))
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                masses = _propagate_mass(matrix, masses)
            masses = materialize(masses)
            total, delta = masses.agg(F.sum("mass"), F.sum("change")).first()
            # Each delta is at most ``damping`` times the previous one, bounding the remaining error.
            if total is None or delta * damping / (1 - damping) <= tolerance * total:
                return masses.select(
                    "node", (F.col("mass") / F.lit(total)).alias("score")
                )


def _propagate_mass(matrix: DataFrame, masses: DataFrame) -> DataFrame:
    """Compute each node's next ``mass`` and ``change``, reading the old mass from its self-loop."""
    sources = masses.select(F.col("node").alias("source"), "mass").hint("shuffle_hash")
    new_mass = 1 + F.sum(F.col("weight") * F.col("mass"))
    old_mass = F.max(F.when(F.col("source") == F.col("target"), F.col("mass")))
    return (
        matrix.join(sources, "source")
        .groupBy(F.col("target").alias("node"))
        .agg(new_mass.alias("mass"), F.abs(new_mass - old_mass).alias("change"))
    )
