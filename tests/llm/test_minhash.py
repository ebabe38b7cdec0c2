"""Compare near-duplicate detection with an all-pairs search on synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from lobbylens.llm import minhash, queries, sql
from lobbylens.llm.hashing import mix
from lobbylens.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    signatures,
)
from tests.llm.support import (
    connected_components,
    documents,
    random_text,
    select,
    words,
)
from tests.support import assert_same, rows


def brute_force_dedup(docs: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        tokens = (text or "").encode().lower().split()
        starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else []
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in connected_components(shingles, edges).items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = original.copy()
    for i in rng.sample(range(len(original)), n_edits):
        edited[i] = random_text(rng, 1)
    return edited


def generate_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate a near-threshold cluster with outlying pairs, an edit chain and a shared passage."""
    base = words(rng, 150)
    passage = words(rng, 60)
    chain = [words(rng, 120)]
    cluster = [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(120)]
    cluster += [apply_random_edits(rng, member, 1) for member in cluster[:40]]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    overlapping = [passage + words(rng, rng.randrange(2, 30)) for _ in range(50)]
    edge_cases = [
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "b a",
        "b a " * 9,
    ]
    at_threshold = ["p q r s t u", "p q r s t", "1 2 3 4 5", "1 2 3 4"]
    return (
        [" ".join(tokens) for tokens in cluster + chain + overlapping]
        + edge_cases
        + at_threshold
    )


@pytest.mark.parametrize("width, part_documents", [(2, 16), (5, 1024)])
def test_groups_match_brute_force(spark, monkeypatch, width, part_documents):
    monkeypatch.setattr(minhash, "_PART_DOCUMENTS", part_documents)
    monkeypatch.setattr(minhash, "_COLUMNS_AT_ONCE", 100)
    rng = random.Random(width)
    texts = generate_near_duplicate_texts(rng)
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = near_duplicate_groups(
        documents(spark, docs, "kept", "bucket"), MinHashConfig(width)
    )
    assert_same(rows(result_df), brute_force_dedup(docs, width))


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same(rows(result_df), select(sample_dir, sql.NEAR_DUPLICATE_DOCUMENTS))


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for trial in range(30):
        union = mix(np.arange(size) + trial * size)
        hash_sets = np.sort(union[: size * 2 // 3]), np.sort(union[size // 3 :])
        left, right = signatures(
            np.concatenate(hash_sets), np.arange(3) * len(hash_sets[0]), 128
        )
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.03)


def test_dedup_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = random_text(random.Random(1), 300_000)
    docs = [
        (1, long_text),
        (2, f"{long_text} end"),
        (3, "same row"),
        (3, "same row"),
        (4, "Same  row"),
    ]
    docs += [
        (None, "same row"),
        (None, None),
        (5, None),
        (6, ""),
        (7, "one"),
        (7, "other"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, docs, "kept", "place", "_doc_id", "count")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "place", "_doc_id", "count"]
    assert_same(
        rows(deduped_df, "doc_id", "text"), [docs[n] for n in (0, 2, 5, 6, 7, 8, 10)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
