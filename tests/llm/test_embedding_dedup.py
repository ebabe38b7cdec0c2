"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import embedding_dedup, nn_descent, queries
from lobbylens.llm.embedding_dedup import near_duplicate_vectors, round_to_bytes
from lobbylens.llm.nn_descent import DescentConfig, find_links
from lobbylens.sources.scratch import materialize
from tests.llm.support import connected_components, table
from tests.support import assert_same, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def clustered_vectors() -> np.ndarray:
    """Generate random vectors, near-threshold pairs, clusters of increasing spread, and a chain."""
    rng = np.random.default_rng(1)
    random_vectors = rng.standard_normal((700, 32))
    groups = [
        random_vectors,
        random_vectors[:200] + 0.38 * rng.standard_normal((200, 32)),
    ]
    for size, spread in ((150, 0), (150, 0.03), (120, 0.17), (120, 0.28)):
        groups.append(
            rng.standard_normal(32) + spread * rng.standard_normal((size, 32))
        )
    angles = 0.3 * np.arange(15)[:, None]
    groups.append(np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1])
    return rng.permutation(np.concatenate(groups)).astype(np.float32)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return the embeddings DataFrame and the expected rows from a brute-force comparison."""
    vectors = clustered_vectors()
    ids = np.arange(len(vectors))
    labels = (ids % 9 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    comparable = (labels[:, None] == labels) & (ids[:, None] != ids)
    adjacency = comparable & (unit_vectors @ unit_vectors.T >= 0.93)
    roots = connected_components(ids.tolist(), zip(*np.nonzero(adjacency)))
    expected = [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]
    return (
        table(
            spark, zip(ids, vectors, labels), EMBEDDINGS_SCHEMA, "ball", "scope", "kept"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "descent", [DescentConfig(), DescentConfig(bucket_size=50, tile_size=100)]
)
def test_links_and_components_match_brute_force(spark, clustered, descent):
    vectors, expected = clustered
    original_conf = spark.conf.getAll
    assert_same(
        rows(near_duplicate_vectors(vectors, descent=descent), *RESULT_COLUMNS),
        expected,
    )
    assert spark.conf.getAll == original_conf


def test_descent_and_audit_recover_recall_from_poor_initial_candidates(clustered):
    vectors, expected = clustered

    def measure_recall(descent: DescentConfig) -> float:
        result = rows(near_duplicate_vectors(vectors, descent=descent))
        assert all(
            actual_row[1] <= expected_row[1]
            for actual_row, expected_row in zip(result, expected)
        )
        return result[0][-1]

    with pytest.warns(UserWarning, match="not settled"):
        assert (
            measure_recall(DescentConfig(bucket_size=48, tables=2, max_rounds=0)) < 0.85
        )
    assert (
        measure_recall(DescentConfig(bucket_size=48, tables=2, recall=0.95, settled=1))
        >= 0.95
    )


def test_large_near_duplicate_cluster_is_not_expanded_into_pairs(spark, monkeypatch):
    rng, search_sizes = np.random.default_rng(2), []
    vectors = (
        rng.standard_normal(64) + 0.1 * rng.standard_normal((20_000, 64))
    ).astype("f")

    def spy_find_links(points, *args):
        search_sizes.append(points.count())
        return find_links(points, *args)

    monkeypatch.setattr(embedding_dedup, "find_links", spy_find_links)
    result = near_duplicate_vectors(
        table(spark, [(n, v, 1) for n, v in enumerate(vectors)], EMBEDDINGS_SCHEMA)
    )
    assert rows(result, *RESULT_COLUMNS) == [
        (n, 19_999, 0, n == 0) for n in range(20_000)
    ]
    assert search_sizes[0] < 1000


def test_quantization_reports_angular_error():
    rng = np.random.default_rng(4)
    vectors = [
        scale * rng.standard_normal(n)
        for n in (1, 3, 900)
        for scale in (1e-99, 1, 1e99)
    ]
    for exact, quantized in zip(vectors, round_to_bytes(pa.array(vectors)).to_pylist()):
        cosine = (
            exact
            @ quantized["vector"]
            / np.linalg.norm(exact)
            / np.linalg.norm(quantized["vector"])
        )
        assert quantized["error"] == pytest.approx(np.arccos(min(cosine, 1)), abs=1e-7)


def test_quantization_does_not_change_links(spark):
    def make_unit_vector(angle: float) -> list[float]:
        return [float(np.cos(angle)), float(np.sin(angle))]

    # The vectors on either side of the threshold quantize to the same bytes, as do those
    # dominated by a single component.
    max_angle = np.arccos(0.93)
    inside = make_unit_vector(max_angle - 1e-5)
    outside = make_unit_vector(max_angle + 1e-5)
    positive_tail, negative_tail = (
        [1.0] + [tail_value] * 20_000 for tail_value in (0.003, -0.003)
    )
    records = [
        (1, make_unit_vector(0), 1),
        (2, inside, 1),
        (3, make_unit_vector(0), 2),
        (4, outside, 2),
    ]
    records += [
        (5, positive_tail, 3),
        (6, positive_tail, 3),
        (7, negative_tail, 3),
        records[1],
    ]
    result = near_duplicate_vectors(table(spark, records, EMBEDDINGS_SCHEMA))
    expected = [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    assert rows(result, *RESULT_COLUMNS[:3]) == [
        *expected,
        (5, 1, 5),
        (6, 1, 5),
        (7, 0, 7),
    ]


def test_edge_case_vectors(spark):
    base = [1.0, 2.0]
    nan = float("nan")
    inf = float("inf")
    high_dim = [1.0] * 50_000
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 2.0]]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid * 2, start=10)]
    singletons += [
        (30, base, None),
        (31, base, None),
        (32, base, 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    linked = [
        (1, base, 1),
        (1, base, 1),
        (2, [1e30, 2e30], 1),
        (3, high_dim, 1),
        (4, high_dim, 1),
    ]
    result = near_duplicate_vectors(
        table(spark, [*singletons, *linked, (None, base, 1)], EMBEDDINGS_SCHEMA)
    )
    expected = [(n, 0, n, True) for n, *_ in singletons] + [(None, 0, None, True)]
    expected += [(1, 1, 1, True)] * 2 + [
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert_same(rows(result, *RESULT_COLUMNS), expected)


def test_empty_table(spark):
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_query_returns_every_vector(spark, sample_dir):
    result = queries.embedding_duplicates(spark, sample_dir)
    assert result.dtypes[:4] == list(
        zip(RESULT_COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert rows(result, "vec_id") == rows(
        queries.read_corpus(spark, sample_dir, "embeddings"), "vec_id"
    )


def add_similar_pairs(vectors: np.ndarray, num_pairs: int, cosine: float) -> np.ndarray:
    """Normalize vectors and append a neighbour at similarity ``cosine`` for each of the first ``num_pairs``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(0).standard_normal(
        unit_vectors[:num_pairs].shape
    )
    orthogonal -= (orthogonal * unit_vectors[:num_pairs]).sum(
        axis=1, keepdims=True
    ) * unit_vectors[:num_pairs]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.concatenate(
        [
            unit_vectors,
            cosine * unit_vectors[:num_pairs] + np.sqrt(1 - cosine**2) * orthogonal,
        ]
    )


def run_similarity_search(
    spark, vectors: np.ndarray, descent: DescentConfig
) -> tuple[int, float | None]:
    """Return the number of pairs found at a cosine threshold of 0.93 and the audited recall."""
    records = [(n, 0, vector, 0.0) for n, vector in enumerate(vectors)]
    points = table(
        spark, records, "node long, scope long, vector array<double>, radius double"
    )
    links, recall = find_links(materialize(points), float(np.arccos(0.93)), descent)
    return links.count() // 2, recall


def test_compares_all_pairs_in_oversized_bucket(spark, monkeypatch):
    def hash_to_single_bucket(vectors, tables, bits, seed):
        return F.array_repeat(F.lit(0).cast("long"), tables)

    monkeypatch.setattr(nn_descent, "hyperplane_signs", hash_to_single_bucket)
    vectors = add_similar_pairs(
        np.random.default_rng(5).standard_normal((100, 64)), 100, 0.945
    )
    with pytest.warns(UserWarning, match="not settled"):
        assert run_similarity_search(
            spark, vectors, DescentConfig(bucket_size=20, tables=1, max_rounds=0)
        ) == (100, 1)


def test_uses_all_planned_hash_tables_even_when_recall_target_is_met(spark):
    vectors = add_similar_pairs(
        np.random.default_rng(6).standard_normal((200, 64)), 200, 0.931
    )
    descent = DescentConfig(bucket_size=50, tables=2, recall=0, settled=1)
    assert run_similarity_search(spark, vectors, descent) == (200, 1)


def test_audit_sample_grows_until_it_includes_rare_links(spark):
    vectors = add_similar_pairs(
        np.random.default_rng(7).standard_normal((2000, 64)), 20, 0.931
    )
    descent = DescentConfig(bucket_size=64, tables=1, audit_points=5, max_rounds=0)
    with pytest.warns(UserWarning, match="not settled"):
        num_pairs, recall = run_similarity_search(spark, vectors, descent)
    assert num_pairs < 20 and recall == pytest.approx(num_pairs / 20)


def test_recall_is_null_without_links_to_audit(spark):
    result = near_duplicate_vectors(
        table(spark, [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], EMBEDDINGS_SCHEMA)
    )
    assert rows(result, "vec_id", "audit_recall") == [(1, None), (2, None)]
    assert dict(result.dtypes)["audit_recall"] == "double"
