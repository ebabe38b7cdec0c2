"""Check unigram encoding against a brute-force search, SentencePiece and lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lobbylens.llm import queries
from lobbylens.llm.trie import DoubleArrayTrie
from lobbylens.llm.unigram import UnigramModel, decode_documents, encode_documents
from tests.llm.support import collect_by_id, documents, random_text, select
from tests.support import assert_same, rows


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_file(queries.vocabulary_file(queries.PIECE_VOCABULARY))


def byte_strings(alphabet: bytes, **size_limits):
    return st.lists(st.sampled_from(alphabet), **size_limits).map(bytes)


@given(
    st.sets(byte_strings(b"\x00ab\xff", min_size=1, max_size=4)),
    byte_strings(b"\x00abc\xff"),
)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key: i for i, key in enumerate(keys)}
    data = np.frombuffer(text, np.uint8)
    matches = DoubleArrayTrie(entries).matches(data, np.full(len(text), len(text)))
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    expected = [
        (start, end, entries[text[start:end]])
        for start, end in spans
        if text[start:end] in keys
    ]
    assert sorted(zip(*matches)) == sorted(expected)


def test_encoding_prefers_best_path_over_greedy_match():
    pieces = [("▁", -1.0), ("▁ab", -1.0), ("c", -9.0), ("▁a", -2.0), ("bc", -2.0)]
    small_model = UnigramModel(dict(enumerate(pieces, start=256)), range(256))
    assert small_model.encode(pa.array(["abc", "ab é"])).to_pylist() == [
        [259, 260],
        [257, 256, 0xC3, 0xA9],
    ]


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text(" ▁\nab<s>\x00🪁"), max_size=5))
def test_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_decodes_control_unknown_and_invalid_ids(model):
    ids = [
        [1, *model.encode(pa.array(["hi"]))[0].as_py(), 2],
        [-5, 0, None, 10**6],
        [3 + 0xC3],
    ]
    decoded = model.decode(pa.array(ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == ["hi", "⁇  ⁇  ⁇  ⁇ ", "\ufffd"]


def test_query_matches_sentencepiece_unigram_scores(spark, sample_dir, model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    original = SentencePieceProcessor(
        model_file=queries.vocabulary_file(queries.PIECE_VOCABULARY)
    )
    proto = model_pb2.ModelProto.FromString(original.serialized_model_proto())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())

    results = collect_by_id(queries.sentencepiece_ids(spark, sample_dir))
    for doc_id, text in select(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = results[doc_id].ids
        reference_ids = reference.encode(text)
        assert results[doc_id].lossless and original.decode(ids) == text
        # SentencePiece sums scores in single precision, so its path can be slightly suboptimal.
        assert (
            -1e-6
            < model.scores[ids].sum() - model.scores[reference_ids].sum()
            < 1e-4 * len(ids)
        )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    long_text = random_text(random.Random(1), 200_000) + "-" * 20_000
    docs = [
        (1, None),
        (2, ""),
        (3, " a  b\n"),
        (3, " a  b\n"),
        (None, "▁𐍈"),
        (4, long_text),
    ]
    encoded_df = encode_documents(
        documents(spark, docs, "ids", "encoded"), model
    ).cache()
    assert_same(rows(decode_documents(encoded_df, model)), docs)
    expected = [
        (None, 7, True),
        (1, None, None),
        (2, 0, True),
        *[(3, 1, True)] * 2,
        (4, 0, True),
    ]
    assert rows(encoded_df, "doc_id", "n_byte_tokens", "lossless") == expected


def test_empty_table(spark, model):
    assert encode_documents(documents(spark, []), model).isEmpty()
