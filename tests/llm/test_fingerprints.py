"""Tests for locally consistent parsing and for fingerprints against exact overlaps. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbylens.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    parse,
    phrases,
)
from lobbylens.llm.texts import Texts
from tests.llm.support import documents, random_text, table
from tests.support import rows


def names(texts: list[str], row: int = 0) -> list[list[int]]:
    """Parse ``texts`` as one batch and return the phrase hashes at each level for ``texts[row]``."""
    return [
        level.names[level.bounds[index] : level.bounds[index + 1]].tolist()
        for level in parse(Texts(pa.array(texts, pa.string())))
        for index in np.flatnonzero(level.rows == row)
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab é", max_size=80), min_size=1, max_size=4))
def test_parse_halves_each_level_and_is_independent_of_other_rows(texts):
    for row, text in enumerate(texts):
        levels = names([text])
        assert names(texts, row) == levels
        sizes = [len(text.encode()), *map(len, levels)]
        assert all(
            next_size <= max(1, size // 2) for size, next_size in zip(sizes, sizes[1:])
        )
        assert sizes[-1] == bool(text)


def test_interior_phrase_hashes_are_shift_invariant():
    rng = random.Random(1)
    passage = random_text(rng, 2000)
    base_levels = names([passage])
    for offset in range(1, 40):
        padded_levels = names(
            [random_text(rng, 40)[:offset] + passage + random_text(rng, offset)]
        )
        assert all(
            len(set(base) - set(padded)) <= 8
            for base, padded in zip(base_levels, padded_levels)
        )
        assert len(set(base_levels[4]) & set(padded_levels[4])) > 50


def test_fingerprint_similarity_estimates_phrase_jaccard(spark):
    rng = random.Random(2)
    text = random_text(rng, 1500)
    other = random_text(rng, 1500)
    pairs = [
        (offset, text, other[:offset] + text[offset:])
        for offset in range(0, len(text) + 1000, 1000)
    ]
    pairs_df = table(spark, pairs, "cut int, a string, b string")
    fingerprints_df = pairs_df.select(
        "cut", fingerprint("a", 512).alias("a"), fingerprint("b", 512).alias("b")
    )
    similarities = dict(
        rows(fingerprints_df.select("cut", fingerprint_similarity("a", "b", 512)))
    )
    assert similarities[0] == 1
    for offset, *texts in pairs:
        left, right = (set().union(*names([doc])[1:]) for doc in texts)
        assert similarities[offset] == pytest.approx(
            len(left & right) / len(left | right), abs=0.07
        )


def test_phrases_reconstruct_text_and_equal_hashes_imply_equal_bytes(spark):
    rng = random.Random(3)
    shared_suffix = random_text(rng, 100, "abcé")
    docs = {n: random_text(rng, n) + shared_suffix for n in range(6)} | {
        6: None,
        7: "",
        8: "a",
    }
    bytes_by_hash = {}
    reconstructed = dict.fromkeys(range(6), b"")
    result = rows(phrases(documents(spark, docs.items(), "name"), level=3))
    for doc_id, start, end, phrase_hash in result:
        reconstructed[doc_id] += bytes_by_hash.setdefault(
            phrase_hash, docs[doc_id].encode()[start:end]
        )
    assert (
        reconstructed == {n: docs[n].encode() for n in range(6)}
        and len(bytes_by_hash) < len(result) / 3
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(random.Random(4), 300_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "a" * 10**6),
        (5, "a" * 999_999),
    ]
    docs += [(6, long_text), (7, long_text), (8, long_text + ".")]
    result = rows(fingerprint_documents(documents(spark, docs, "fingerprint")))
    groups = {
        tuple(n for n, other in result if other == doc_fingerprint)
        for _, doc_fingerprint in result
    }
    assert groups == {(1, 2), (None, 3, 3), (4,), (5,), (6, 7), (8,)}


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
