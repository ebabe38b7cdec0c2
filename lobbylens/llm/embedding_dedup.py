"""Detect near-duplicate embeddings with NN-descent.

In a large group of duplicates, every member would need a neighbour list as long as the group. To
avoid this, very close vectors are first clustered into *balls*, small enough that all members of a
ball are linked, and NN-descent runs on the balls. By the triangle inequality, most pairs of balls
have either all or none of their member pairs linked, so only ambiguous pairs are compared member
by member.

Clustering and NN-descent use int8-quantized vectors. The angular quantization error is added to
the radii, so it does not affect any link. Full-precision vectors are reloaded only for members of
the ambiguous pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.frames import broadcast_if_small, shuffle_cleanup
from lobbylens.llm.nn_descent import DescentConfig, find_links, hyperplane_signs
from lobbylens.llm.texts import as_struct, sliced_arrow_udf
from lobbylens.operators.graphs import connected_components
from lobbylens.operators.groups import join_lookup, with_totals
from lobbylens.sources.scratch import materialize

_CELL_BITS = 32
# Maximum ball radius as a fraction of the threshold angle. Below 0.5, all members of a ball are
# linked, as are those of two balls whose centres are within the remaining 20% of the threshold.
_BALL_RADIUS_FRACTION = 0.4
# Error allowed in a computed angle, in radians. Borderline pairs fall back to the exact cosine.
_ROUNDING_TOLERANCE = 1e-6
# Join keys that distinguish an id's representative row from other rows with the same id.
_ROW_KEYS = ["vec_id", "scope", "digest"]


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _with_norm(vector: str) -> Column:
    return F.struct(
        F.col(vector).alias("vector"), F.sqrt(_dot(vector, vector)).alias("norm")
    )


def _cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two struct columns built by :func:`_with_norm`."""
    norm_product = F.col(f"{left}.norm") * F.col(f"{right}.norm")
    return F.try_divide(_dot(f"{left}.vector", f"{right}.vector"), norm_product)


def round_to_bytes(vectors: pa.Array) -> pa.StructArray:
    """Quantize each vector to int8, returning the ``vector`` and its ``error`` in radians."""
    lengths = pc.list_value_length(vectors).to_numpy()
    bounds = ragged.bounds_of(lengths)

    def compute_norms(values: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(values**2, bounds[:-1]))

    exact = pc.list_flatten(vectors).to_numpy().astype(float)
    exact *= np.repeat(127 / np.maximum.reduceat(np.abs(exact), bounds[:-1]), lengths)
    quantized = np.rint(exact)
    unit_exact, unit_quantized = (
        values / np.repeat(compute_norms(values), lengths)
        for values in (exact, quantized)
    )
    return as_struct(
        vector=pa.ListArray.from_arrays(
            bounds.astype(np.int32), quantized.astype(np.int8)
        ),
        error=2 * np.arcsin(compute_norms(unit_exact - unit_quantized) / 2),
    )


def _quantize(vector: Column | str) -> Column:
    return sliced_arrow_udf(round_to_bytes, "vector array<tinyint>, error double")(
        vector
    )


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, scope, digest, own`` for rows with an id, a label and a usable norm."""
    vector_with_norm = _with_norm("embedding")
    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    return (
        vectors.dropna(subset=["vec_id", "label"])
        .filter(vector_with_norm["norm"].between(1e-150, 1e150))
        .select(
            "vec_id",
            scope,
            F.xxhash64("embedding").alias("digest"),
            vector_with_norm.alias("own"),
        )
    )


def _assign_cells(valid_vectors: DataFrame) -> DataFrame:
    """Quantize vectors, deduplicate by id and assign each a narrow hyperplane LSH ``cell``."""
    return (
        valid_vectors.withColumn("coarse", _quantize("own.vector"))
        .groupBy("vec_id")
        .agg(
            F.min(F.struct("scope", "digest", "coarse.vector", "coarse.error")).alias(
                "least"
            )
        )
        .select("vec_id", "least.*")
        .withColumn("cell", hyperplane_signs("vector", 1, _CELL_BITS, seed=0)[0])
    )


def _cell_centroids(cells: DataFrame) -> DataFrame:
    """Return the quantized centroid (``middle``) of each ``scope, cell`` with multiple vectors."""
    shared_cells = (
        cells.groupBy("scope", "cell").count().filter(F.col("count") > 1).drop("count")
    )
    weight = 1 / _with_norm("vector")["norm"]
    mean = Summarizer.mean(
        array_to_vector(F.col("vector").cast("array<double>")), weightCol=weight
    )
    return (
        join_lookup(cells, shared_cells, "scope", "cell", how="semi")
        .groupBy("scope", "cell")
        .agg(vector_to_array(mean).alias("mean"))
        .withColumn("mean", _quantize("mean")["vector"])
        .select("scope", "cell", _with_norm("mean").alias("middle"))
    )


def _assign_balls(cells: DataFrame, max_radius: float) -> DataFrame:
    """Assign each vector a ``ball`` (smallest member id), ``centre`` and angular ``offset`` bound.

    Vectors close to their cell's centroid use it as their centre, and a large group of near
    duplicates will dominate that centroid. Any other vector is centred on its quantized form. If
    the quantization error itself exceeds ``max_radius``, only exact duplicates share its ball.
    """
    cosine = F.coalesce(_cosine("own", "middle"), F.lit(0.0))
    centroid_angle = F.acos(F.least(cosine, F.lit(1.0))) + F.col("error")
    is_close = F.col("to_middle") <= max_radius
    with_centres = (
        join_lookup(cells, _cell_centroids(cells), "scope", "cell")
        .withColumn("own", _with_norm("vector"))
        .withColumn("to_middle", centroid_angle)
        .select(
            *_ROW_KEYS,
            F.when(is_close, F.col("middle.vector"))
            .otherwise(F.col("vector"))
            .alias("centre"),
            F.when(is_close, F.col("to_middle"))
            .otherwise(F.col("error"))
            .alias("offset"),
            F.when(F.col("error") > max_radius, F.col("digest")).alias("apart"),
        )
    )
    return with_totals(
        materialize(with_centres), "scope", "centre", "apart", ball=F.min("vec_id")
    )


def _balls_to_points(members: DataFrame) -> DataFrame:
    """Aggregate each ball into one NN-descent point, with its member count as ``size``."""
    return members.groupBy(F.col("ball").alias("node"), "scope").agg(
        F.first("centre").alias("vector"),
        (F.max("offset") + _ROUNDING_TOLERANCE).alias("radius"),
        F.count("*").alias("size"),
    )


def _full_vectors(
    valid_vectors: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Return full-precision ``ball, vec_id, own`` rows for members of the balls in ``links``."""
    endpoints = links.select(
        F.explode(F.array("node", "other")).alias("ball")
    ).distinct()
    member_keys = materialize(
        join_lookup(members.select("ball", *_ROW_KEYS), endpoints, "ball", how="semi")
    )
    return (
        valid_vectors.join(
            broadcast_if_small(member_keys, member_keys.count()), _ROW_KEYS
        )
        .select("ball", "vec_id", "own")
        .dropDuplicates(["vec_id"])
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    descent: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least ``threshold``.

    For each ``vec_id, embedding, label`` row, returns ``vec_id``, ``n_links`` (the number of other
    vectors linked to it), ``component_id`` (the smallest id in its connected component), ``kept``
    (whether it has that id) and ``audit_recall`` (link recall measured on a sample, or null if the
    audited labels have no links between balls). Every link meets the threshold in double precision.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Neither are rows with a null label, or vectors of different lengths. Rows with a null id are
    kept with a null ``component_id``. Rows with the same id are deduplicated to an arbitrary one
    and share its result. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    max_angle = math.acos(threshold)
    valid_vectors = _valid_vectors(vectors)
    with shuffle_cleanup(vectors.sparkSession):
        cells = materialize(_assign_cells(valid_vectors))
        members = materialize(_assign_balls(cells, max_angle * _BALL_RADIUS_FRACTION))
        balls = materialize(_balls_to_points(members))
    links, recall = find_links(balls, max_angle, descent)

    is_fully_linked = 2 * F.col("angle") - F.col("gap") <= max_angle
    definite_links = links.filter(is_fully_linked).select("node", "other")
    ambiguous_links = links.filter(~is_fully_linked).select("node", "other")
    candidate_vectors = materialize(
        _full_vectors(valid_vectors, members, ambiguous_links)
    )
    verified_links = materialize(
        ambiguous_links.join(candidate_vectors.toDF("node", "vec_id", "own"), "node")
        .join(candidate_vectors.toDF("other", "other_id", "partner"), "other")
        .filter(_cosine("own", "partner") >= threshold)
        .groupBy("node", "other", "vec_id")
        .count()
    )
    roots = connected_components(
        definite_links.union(verified_links.select("node", "other"))
    )

    ball_sizes = balls.select(F.col("node").alias("other"), "size")
    neighbour_sizes = definite_links.join(ball_sizes, "other").select("node", "size")
    ball_stats = (
        neighbour_sizes.union(ball_sizes)
        .groupBy("node")
        .agg((F.sum("size") - 1).alias("shared_links"))
    )
    ball_stats = ball_stats.join(roots, "node", "left").withColumnRenamed(
        "node", "ball"
    )
    vector_stats = join_lookup(
        members.select("vec_id", "ball"), ball_stats, "ball"
    ).join(
        verified_links.groupBy("vec_id").agg(F.sum("count").alias("own_links")),
        "vec_id",
        "left",
    )
    component_id = F.coalesce("root", "ball", "vec_id")
    return (
        join_lookup(vectors.select("vec_id"), vector_stats, "vec_id")
        .fillna(0, ["shared_links", "own_links"])
        .select(
            "vec_id",
            (F.col("shared_links") + F.col("own_links")).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audit_recall"),
        )
    )
