"""Approximate nearest-neighbour graph via NN-descent (Dong et al., 2011), with a recall audit.

A *point* is a row ``node, scope, vector, radius``: a cap of that angular radius on the unit sphere.
The ``gap`` between two points is their angle minus both radii. They are *linked* if they share a
scope and their gap is at most ``max_gap``.

Points are only compared within candidate groups (the ``meeting`` column), from three sources:

- random-hyperplane LSH buckets, which seed the graph;
- a point's forward and reverse nearest neighbours, so that neighbours of neighbours are compared;
- the full neighbour lists of a few hubs, chosen by the points whose lists have been expanded.
"""

import math
import warnings
from dataclasses import dataclass
from functools import reduce
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.frames import (
    broadcast_if_small,
    shuffle_cleanup,
    replicate_to_tiles,
    lot,
)
from lobbylens.llm.texts import sliced_arrow_udf, slices
from lobbylens.operators.groups import (
    join_lookup,
    repartition_by_keys,
    top_n_per_group,
    with_totals,
)
from lobbylens.sources.scratch import materialize

_MEMBERSHIP_KEYS = ["meeting", "node"]
# Target probability that a pair at the maximum gap shares no bucket; sets the LSH table count.
_SEED_MISS_PROBABILITY = 1e-4
_POINTS_PER_BATCH = 256
_AUDIT_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class DescentConfig:
    """Tuning parameters for the NN-descent search.

    A neighbour list has an initial capacity of ``neighbours`` and doubles whenever links fill it.
    Unlinked neighbours need a cosine of at least ``horizon``, as more distant ones do not help the
    search. Seed buckets hold about ``bucket_size`` points. Each scope gets enough LSH tables that
    two points at an angle of ``max_gap`` share no bucket with probability 1e-4, at most ``tables``
    per round. Each table shuffles the points once, and larger buckets need fewer tables. A hub's
    neighbours are compared in tiles of about ``tile_size`` points per side.

    The audit sample starts at about ``audit_points`` points and grows until ``audit_linked`` of
    them have a link or no points remain. The search converges when all tables are processed, a
    round adds at most the fraction ``settled`` of the links, and mean recall over the sample
    reaches ``recall``. Otherwise it stops with a warning after ``max_rounds``.
    """

    neighbours: int = 8
    horizon: float = 0.5
    bucket_size: int = 2048
    tables: int = 16
    tile_size: int = 768
    settled: float = 1e-4
    audit_points: int = 1000
    recall: float = 0.99
    max_rounds: int = 30
    audit_linked: int = 300


def hyperplane_signs(
    vectors: Column | str, tables: int, bits: int, seed: int
) -> Column:
    """Return one LSH code per table; each bit is the vector's side of a random hyperplane."""

    def compute_codes(column: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(column).to_numpy()
        codes = np.zeros((len(column), tables), np.int64)
        for dimension in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == dimension)
            planes = np.random.default_rng(seed).standard_normal(
                (dimension, tables * bits)
            )
            sign_bits = _unit_vectors(column.take(rows)) @ planes > 0
            codes[rows] = sign_bits.reshape(len(rows), tables, bits) @ (
                1 << np.arange(bits)
            )
        return ragged.as_lists(codes.ravel(), np.arange(0, codes.size + 1, tables))

    return sliced_arrow_udf(compute_codes, "array<long>")(vectors)


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _close_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, limit: float
) -> dict[str, np.ndarray]:
    """Return ``node, other, angle, gap`` for pairs of distinct points with ``gap <= limit``."""
    radii = left["radius"].to_numpy(), right["radius"].to_numpy()
    max_angle = limit + radii[0].max() + radii[1].max()
    cosines = _unit_vectors(left["vector"]) @ _unit_vectors(right["vector"]).T
    candidates = np.flatnonzero(cosines >= math.cos(min(max_angle, math.pi)) - 1e-9)
    rows, columns = np.divmod(candidates, len(right))
    angles = np.arccos(cosines[rows, columns].clip(-1, 1))
    gaps = angles - (radii[0][rows] + radii[1][columns])
    nodes = left["node"].to_numpy()[rows]
    others = right["node"].to_numpy()[columns]
    is_close = (gaps <= limit) & (nodes != others)
    return {
        "node": nodes[is_close],
        "other": others[is_close],
        "angle": angles[is_close],
        "gap": gaps[is_close],
    }


def _candidate_neighbours(
    left: pa.RecordBatch, right: pa.RecordBatch, max_gap: float, descent: DescentConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each left point's links and nearest neighbours in ``right``, in batches."""
    limit = max(max_gap, math.acos(descent.horizon))
    for start in range(0, len(left), _POINTS_PER_BATCH):
        pairs = pa.record_batch(
            _close_pairs(left.slice(start, _POINTS_PER_BATCH), right, limit)
        )
        pairs = pairs.sort_by(
            [(name, "ascending") for name in ("node", "gap", "other")]
        )
        bounds = np.append(
            np.flatnonzero(ragged.change_mask(pairs["node"].to_numpy())), len(pairs)
        )
        in_top_k = ragged.positions_in_sequence(bounds) < descent.neighbours
        yield pairs.filter((pairs["gap"].to_numpy() <= max_gap) | in_top_k)


def _count_links(sample: pa.Table, points: DataFrame, max_gap: float) -> dict[int, int]:
    """Count each sampled point's links in ``points``, omitting those that have none."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slices(batch["vector"])
        ):
            for scope in np.intersect1d(chunk["scope"], sample["scope"]):
                left, right = (
                    side.filter(pc.equal(side["scope"], scope))
                    for side in (sample, chunk)
                )
                for start in range(0, len(left), _POINTS_PER_BATCH):
                    pairs = _close_pairs(
                        left.slice(start, _POINTS_PER_BATCH), right, max_gap
                    )
                    nodes, link_counts = np.unique(pairs["node"], return_counts=True)
                    yield pa.record_batch({"node": nodes, "links": link_counts})

    counts = points.mapInArrow(count_links, "node long, links long")
    return dict(counts.groupBy("node").sum("links").collect())


def _assign_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Split each candidate group into parts and pair them, so any two members share a tile."""
    sized = with_totals(
        materialize(members), "meeting", parts=F.ceil(F.count("*") / part_size)
    )
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    return replicate_to_tiles(
        sized, _MEMBERSHIP_KEYS, lot(F.col("parts"), "node"), all_parts
    )


def _seed_plans(points: DataFrame, max_gap: float, descent: DescentConfig) -> DataFrame:
    """Return the LSH parameters for each scope as ``scope, size, bits, tables``."""
    bits = F.greatest(F.ceil(F.log2(F.count("*") / descent.bucket_size)), F.lit(0))
    p_miss = 1 - F.pow(F.lit(1 - max_gap / math.pi), bits)
    tables = F.when(
        bits > 0, F.ceil(math.log(_SEED_MISS_PROBABILITY) / F.log(p_miss))
    ).otherwise(1)
    return points.groupBy("scope").agg(
        F.count("*").alias("size"),
        bits.cast("int").alias("bits"),
        tables.cast("int").alias("tables"),
    )


class _GraphSearch:
    """The steps of one search. A graph has one ``node, other, angle, gap, round`` row per edge."""

    def __init__(
        self, points: DataFrame, max_gap: float, descent: DescentConfig
    ) -> None:
        self.points = points
        self.reach = max_gap
        self.descent = descent
        self.linked = F.col("gap") <= max_gap
        plans = materialize(_seed_plans(points, max_gap, descent))
        num_scopes, bits, tables = plans.agg(
            F.count("*"), F.max("bits"), F.max("tables")
        ).first()
        self.plans = broadcast_if_small(plans, num_scopes)
        self.bits, self.tables = bits or 0, tables or 1

    def tables_left(self, num_rounds: int) -> int:
        """Return how many planned LSH tables remain for the largest scope after ``num_rounds``."""
        return max(0, self.tables - num_rounds * self.descent.tables)

    def seed_meetings(self, round_: int, beyond_plan: bool = False) -> DataFrame:
        """Build candidate groups from LSH buckets. Oversized ones are tiled and compared in full.

        A scope that has used all its planned tables only gets more if ``beyond_plan`` is set.
        """
        tables_used = 0 if beyond_plan else round_ * self.descent.tables
        tables = min(self.tables - tables_used, self.descent.tables)
        codes = hyperplane_signs("vector", tables, self.bits, seed=round_ + 1)
        scope_codes = F.slice(
            "signs", 1, F.greatest(F.col("tables") - tables_used, F.lit(0))
        )
        bucket = F.expr("code % shiftleft(1L, bits)")
        group_id = F.xxhash64(F.lit("bucket"), "scope", "table", bucket)
        members = (
            self.points.select("node", "scope", codes.alias("signs"))
            .join(self.plans, "scope")
            .select("*", F.posexplode(scope_codes).alias("table", "code"))
            .select(group_id.alias("meeting"), "node")
        )
        return _assign_tiles(members, 2 * self.descent.bucket_size)

    def neighbour_meetings(self, graph: DataFrame, round_: int) -> DataFrame:
        """Group each point's nearest forward and reverse neighbours, if any of them is new."""
        reverse = graph.withColumnsRenamed({"node": "guest", "other": "host"})
        forward = graph.withColumnsRenamed({"node": "host", "other": "guest"})
        nearest = top_n_per_group(
            forward.unionByName(reverse),
            ["host"],
            ["gap", "guest"],
            2 * self.descent.neighbours,
        )
        groups = nearest.groupBy("host").agg(
            F.collect_set("guest").alias("guests"), F.max("round").alias("round")
        )
        members = groups.filter(
            (F.size("guests") > 1) & (F.col("round") == round_ - 1)
        ).select(
            F.xxhash64(F.lit("host"), "host").alias("meeting"),
            F.explode("guests").alias("node"),
        )
        return replicate_to_tiles(
            members, _MEMBERSHIP_KEYS, F.lit(0), F.array(F.lit(0))
        )

    def hub_meetings(self, graph: DataFrame, round_: int) -> DataFrame:
        """Group each hub's links. Points with expanded lists pick a hub by per-round min-hash.

        All points in a clique pick the same hub, so it is compared once rather than once per point.
        """

        def hub_priority(node: str) -> Column:
            return F.struct(
                F.xxhash64(node, F.lit(round_)).alias("lot"), F.col(node).alias("node")
            )

        links = graph.filter(self.linked)
        best_hub = F.min(F.least(hub_priority("node"), hub_priority("other")))
        hub_choices = links.groupBy("node").agg(
            best_hub.alias("hub"), F.count("*").alias("links")
        )
        is_expanded = F.col("links") >= self.descent.neighbours
        hubs = hub_choices.filter(is_expanded).select("hub.node").distinct()
        members = links.join(hubs, "node").select(
            F.xxhash64(F.lit("hub"), "node").alias("meeting"),
            F.col("other").alias("node"),
        )
        return _assign_tiles(members, self.descent.tile_size)

    def compare(self, tiles: DataFrame, round_: int) -> DataFrame:
        """Return each tile's candidate edges: all links, plus each point's nearest neighbours."""
        max_gap, descent = self.reach, self.descent

        def compare_tile(
            key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _, low, high = key
            tile = pa.concat_batches(list(batches))
            sides = [tile.filter(pc.equal(tile["part"], part)) for part in (low, high)]
            pairings = (
                [sides, sides[::-1]] if low != high and all(sides) else [[tile, tile]]
            )
            for left, right in pairings:
                yield from _candidate_neighbours(left, right, max_gap, descent)

        tile_keys = ["meeting", "low", "high"]
        return (
            repartition_by_keys(
                join_lookup(tiles, self.points.drop("scope"), "node", how="inner"),
                *tile_keys,
            )
            .groupBy(*tile_keys)
            .applyInArrow(
                compare_tile, "node long, other long, angle double, gap double"
            )
            .withColumn("round", F.lit(round_))
        )

    def keep_nearest(self, entries: DataFrame) -> DataFrame:
        """Deduplicate edges and truncate each neighbour list to its capacity.

        The capacity doubles until it exceeds the node's link count.
        """
        grouped_edges = entries.repartition("node").groupBy("node", "other")
        node_window = Window.partitionBy("node")
        load_factor = (
            F.count_if(self.linked).over(node_window) / self.descent.neighbours
        )
        doublings = F.when(
            load_factor >= 1, F.floor(F.log2(load_factor)) + 1
        ).otherwise(0)
        rank = F.row_number().over(node_window.orderBy("gap", "other"))
        return (
            grouped_edges.agg(
                *[F.min(name).alias(name) for name in ("angle", "gap", "round")]
            )
            .withColumn(
                "fits", rank <= self.descent.neighbours * F.pow(F.lit(2), doublings)
            )
            .filter("fits")
            .drop("fits")
        )

    def true_link_counts(self) -> dict[int, int]:
        """Compute ground-truth link counts by brute force for the sampled points that have links.

        Single-bucket scopes never miss a link and would inflate the recall estimate, so they are
        excluded unless there are no other scopes.
        """
        plans = self.plans.filter(F.col("bits") >= min(self.bits, 1))
        points = self.points.join(plans, "scope", "semi")
        total = plans.agg(F.sum("size")).first()[0] or 0
        counts = {}
        start = 0
        batch_size = max(1, self.descent.audit_points)
        while start < total and len(counts) < self.descent.audit_linked:
            sample = points.filter(
                lot(F.lit(total), "node").between(start, start + batch_size - 1)
            )
            counts |= _count_links(sample.toArrow(), points, self.reach)
            start = start + batch_size
            batch_size = min(4 * batch_size, _AUDIT_BATCH_SIZE)
        return counts

    def audit(
        self, graph: DataFrame, true_counts: dict[int, int]
    ) -> tuple[int, float | None]:
        """Return the graph's link count and the audit sample's mean recall (None if empty)."""
        audited_node = F.when(F.col("node").isin(list(true_counts)), F.col("node"))
        found_counts = dict(
            graph.filter(self.linked).groupBy(audited_node).count().collect()
        )
        recalls = [
            min(1, found_counts.get(node, 0) / count)
            for node, count in true_counts.items()
        ]
        return sum(found_counts.values()), float(np.mean(recalls)) if recalls else None


def _run_descent(
    search: _GraphSearch, descent: DescentConfig
) -> tuple[DataFrame, float | None]:
    """Iterate until convergence or ``max_rounds``; return the graph and its estimated recall."""

    def below_target(recall: float | None) -> bool:
        return recall is not None and recall < descent.recall

    true_counts = search.true_link_counts()
    graph = materialize(search.keep_nearest(search.compare(search.seed_meetings(0), 0)))
    link_count, recall = search.audit(graph, true_counts)
    for round_ in range(1, descent.max_rounds + 1):
        groups = [
            search.neighbour_meetings(graph, round_),
            search.hub_meetings(graph, round_),
        ]
        if below_target(recall) or search.tables_left(round_):
            groups.append(
                search.seed_meetings(round_, beyond_plan=below_target(recall))
            )
        candidates = search.compare(reduce(DataFrame.union, groups), round_)
        graph = materialize(search.keep_nearest(graph.union(candidates)))
        prev_count = link_count
        link_count, recall = search.audit(graph, true_counts)
        converged = link_count - prev_count <= descent.settled * link_count
        if (
            converged
            and not below_target(recall)
            and not search.tables_left(round_ + 1)
        ):
            break
    else:
        recall_text = "unknown" if recall is None else f"{recall:.3f}"
        warnings.warn(
            f"the neighbour graph has not settled; its recall is {recall_text}, and "
            f"{search.tables_left(descent.max_rounds + 1)} planned seed tables were not drawn",
            stacklevel=3,
        )
    return graph, recall


def find_links(
    points: DataFrame, max_gap: float, descent: DescentConfig
) -> tuple[DataFrame, float | None]:
    """Return links in both directions as ``node, other, angle, gap``, and the estimated recall.

    The recall is None if the audited scopes contain no links. ``points`` is read many times, so
    it should be materialized.
    """
    with shuffle_cleanup(points.sparkSession):
        search = _GraphSearch(points, max_gap, descent)
        graph, recall = _run_descent(search, descent)
    return graph.filter(search.linked).drop("round"), recall
