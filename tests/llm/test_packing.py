"""Check sequence packing of synthetic texts against the tokenizer, brute force and known optima."""

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from lobbylens.llm import queries
from lobbylens.llm.cutting_stock import best_pattern, plan_sequences
from lobbylens.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from tests.llm.support import documents, random_text, select, table
from tests.support import assert_same, rows


def reference_pieces(docs, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def count_valid_sequences(packed_df, capacity: int) -> int:
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, key=lambda piece: piece[0]):
        end = 0
        for _, offset, length in pieces:
            assert offset == end
            end += length
        assert end <= capacity
    return len({piece[0] for piece in placements})


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 64, 700])
def test_knapsack_matches_reference_recurrence(capacity):
    rng = np.random.default_rng(capacity)
    for density in (1, 0.2, 0.02):
        prices = np.arange(capacity + 1) * rng.uniform(0.8, 1, capacity + 1)
        prices *= rng.random(capacity + 1) < density
        best_values = np.zeros(capacity + 1)
        for size in range(1, capacity + 1):
            best_values[size] = (prices[size:0:-1] + best_values[:size]).max()
        pattern = list(best_pattern(prices))
        assert sum(pattern) <= capacity and prices[pattern].sum() == pytest.approx(
            best_values[-1]
        )


def test_plan_beats_best_fit_on_its_worst_case():
    # Best-fit packing uses 11/9 of the optimal number of sequences on this input.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    plan = plan_sequences(demand)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= 100
        for length in pattern:
            packed_counts[length] += count
    assert [packed_counts[length] for length in range(101)] == demand.tolist()
    assert plan.total() <= 1.005 * 9 * 10**9


def test_plan_is_near_optimal_without_short_pieces():
    lengths = np.random.default_rng(7).integers(300, 1200, 100_000)
    plan = plan_sequences(np.bincount(lengths, minlength=2049))
    assert plan.total() <= 1.0005 * lengths.sum() / 2048


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, vocabulary):
    texts = [
        None,
        "",
        " \n",
        "It'S  a\u00a0b\x1cc \u0301e\u0301 ΟΔΟΣ 12,5 夜🪁",
        "x<|endoftext|>y .",
    ]
    texts += ["a " * 31, "a " * 32, random_text(random.Random(1), 30_000)]
    docs = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    tokenizer_path = queries.vocabulary_file(vocabulary)
    pieces_df = tokenize_into_pieces(
        documents(spark, docs, "piece", "ids"), tokenizer_path, capacity=32
    )
    packed_df = pack(pieces_df, capacity=32).cache()
    expected = reference_pieces(docs, tokenizer_path, 32)
    assert_same(rows(packed_df, *pieces_df.columns), expected)
    count_valid_sequences(packed_df, 32)
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            sequence.ids[4 * piece.offset :][: 4 * piece.length],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    ]
    assert_same(
        unpacked,
        [(doc_id, piece_index, ids) for doc_id, piece_index, *_, ids in expected],
    )


def test_skewed_lengths_and_column_name_collisions(spark):
    pieces = [(n, 0, 3 if n % 4 else 1) for n in range(4000)]
    extra_columns = ["lane", "number", "slot", "count", "first", "offset"]
    packed_df = pack(
        table(spark, pieces, "doc_id long, piece int, length long", *extra_columns),
        capacity=10,
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *extra_columns[:-1],
        "sequence_id",
        "offset",
    ]
    assert count_valid_sequences(packed_df, 10) <= 1002


def test_accepts_empty_table_and_rejects_invalid_lengths(spark):
    tokenizer_path = queries.vocabulary_file(queries.PACKING_VOCABULARY)
    assert pack(tokenize_into_pieces(documents(spark, []), tokenizer_path)).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            table(
                spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_query_sequence_count_is_near_lower_bound(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir).cache()
    docs = select(sample_dir, "SELECT doc_id, text FROM documents")
    pieces = reference_pieces(
        docs, queries.vocabulary_file(queries.PACKING_VOCABULARY), 2048
    )
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    assert_same(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert (
        count_valid_sequences(packed_df, 2048)
        <= 1.007 * sum(piece[3] for piece in pieces) / 2048
    )
