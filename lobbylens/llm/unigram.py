"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. A double-array trie finds the
pieces that start at each byte, and the Viterbi algorithm picks the best path through that lattice.
Pieces never cross a word boundary, so each distinct word in a batch is segmented only once,
vectorized across words.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lobbylens.llm import ragged
from lobbylens.llm.texts import Spans, Texts, as_struct, sliced_arrow_udf
from lobbylens.llm.trie import DoubleArrayTrie

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")
_FALLBACK = -1


class UnigramModel:
    """A unigram tokenizer: ``pieces`` maps ids to (text, log score), ``byte_ids`` has 256 ids.

    Pieces represent a space as the marker U+2581, and a space is prepended to every text. No other
    normalisation is applied, so encoding is lossless. Out-of-vocabulary characters and literal
    U+2581 characters in the input fall back to byte ids. ``control_ids`` decode to an empty
    string.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError("byte fallback needs an id for each of the 256 bytes")
        if any(SPACE_MARK in text.lstrip(SPACE_MARK) for text, _ in pieces.values()):
            raise ValueError("pieces must not reach across the start of a word")
        id_to_bytes = {
            i: text.replace(SPACE_MARK, " ").encode() for i, (text, _) in pieces.items()
        }
        self.trie = DoubleArrayTrie({text: i for i, text in id_to_bytes.items()})
        self.byte_ids = np.array(byte_ids, np.int32)

        # Reserve one extra id as a sentinel for all out-of-range ids.
        size = max([*pieces, *byte_ids, *control_ids]) + 2
        self.scores = np.zeros(size)
        self.scores[list(pieces)] = [score for _, score in pieces.values()]
        self.scores[_FALLBACK] = self.scores.min() - FALLBACK_PENALTY
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        id_to_bytes |= dict.fromkeys(control_ids, b"")
        self.surfaces = pa.array(
            [id_to_bytes.get(i, UNKNOWN_TEXT.encode()) for i in range(size)]
        )

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece ``.model`` file with byte fallback.

        A BPE model stores merge ranks instead of log probabilities. The ranks are converted to log
        probabilities using Zipf's law, so the segmentation can differ from BPE's.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores % 1 == 0).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        pieces = dict(zip(normal_ids, zip(model.id_to_piece(normal_ids), scores)))
        byte_ids = sorted(filter(model.is_byte, ids), key=model.id_to_piece)
        return cls(pieces, byte_ids, list(filter(model.is_control, ids)))

    def _lattice(self, words: Texts) -> tuple[np.ndarray, ...]:
        """Return each edge's start, end and id: unknown-character fallbacks first, then pieces."""
        limits = np.repeat(words.bounds[1:], np.diff(words.bounds))
        starts, ends, ids = self.trie.matches(words.data, limits)
        char_starts = np.flatnonzero(words.data & 0xC0 != 0x80).astype(np.int32)
        char_ends = np.zeros(len(words.data), np.int32)
        char_ends[char_starts] = np.append(char_starts, len(words.data))[1:]
        char_ends[starts[char_ends.take(starts) == ends]] = 0
        oov_starts = char_starts[char_ends.take(char_starts) > 0]
        fallbacks = (
            oov_starts,
            char_ends[oov_starts],
            np.full(len(oov_starts), _FALLBACK, np.int32),
        )
        return tuple(map(np.concatenate, zip(fallbacks, (starts, ends, ids))))

    def _viterbi(self, words: Texts) -> pa.ListArray:
        """Return the token ids on each word's best path. Ties go to the longest final piece."""
        starts, ends, ids = self._lattice(words)
        pos_in_word = ragged.positions_in_sequence(words.bounds)
        depths = pos_in_word.astype(
            np.min_scalar_type(pos_in_word.max(initial=0))
        ).take(ends - 1)
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        # No piece ends at position 0, so it can serve as every word's start node, with score 0.
        sources = starts * (pos_in_word > 0).take(starts)

        best_scores = np.full(len(words.data) + 1, -np.inf)
        best_scores[0], path_scores = 0, self.scores.take(ids)
        for start, end in pairwise(ragged.bounds_of(np.bincount(depths)).tolist()):
            path_scores[start:end] += best_scores.take(sources[start:end])
            np.maximum.at(best_scores, ends[start:end], path_scores[start:end])
        best_edges = np.flatnonzero(path_scores == best_scores.take(ends))
        backpointers = np.zeros(len(best_scores), np.intp)
        np.maximum.at(backpointers, ends[best_edges], best_edges)

        path = [backpointers[:0]]
        positions = words.bounds[1:]
        while len(positions):
            path.append(backpointers[positions])
            positions = sources[path[-1]]
            positions = positions[positions > 0]
        path = np.concatenate(path)
        oov_edges = path[ids[path] == _FALLBACK]
        oov_offsets = ragged.concat_ranges(
            starts[oov_edges], ends[oov_edges] - starts[oov_edges]
        )
        tokens = np.full(len(words.data), -1, np.int32)
        tokens[starts[path]] = ids[path]
        tokens[oov_offsets] = self.byte_ids[words.data[oov_offsets]]
        token_starts = np.flatnonzero(tokens >= 0)
        return ragged.as_lists(
            tokens[token_starts], np.searchsorted(token_starts, words.bounds)
        )

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Empty text yields an empty list, and nulls stay null."""
        prefixed = pc.binary_replace_slice(column, 0, 0, " ")
        texts = Texts(pc.if_else(pc.equal(column, ""), column, prefixed))
        is_space = texts.data == _SPACE
        is_boundary = np.append(is_space & ragged.change_mask(is_space), True)
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.bounds)
        )

        vocabulary, indexes = texts.vocabulary(words)
        ids_by_word = self._viterbi(Texts(vocabulary)).take(indexes)
        bounds = ids_by_word.offsets.to_numpy()[words.bounds]
        return pa.ListArray.from_arrays(
            bounds, ids_by_word.values, mask=column.is_null()
        )

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists stay null.

        A null or unknown id decodes to U+2047 surrounded by spaces, and invalid UTF-8 to U+FFFD.
        """
        ids = column.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.surfaces) - 1
        pieces = Texts(
            self.surfaces.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        bounds = pieces.bounds[
            ragged.bounds_of(column.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in pieces.cut(bounds)
        ]
        return pa.array(
            texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False)
        )


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, ids, n_tokens, n_byte_tokens, lossless``.

    ``lossless`` is true if the ids decode back to the original text. Empty text yields no ids, and
    null text yields null in all four derived columns. Rows are encoded independently, regardless
    of ``doc_id``. Other columns are ignored, and empty input yields an empty result.
    """
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids).astype(np.int32)

    def encode(column: pa.Array) -> pa.Array:
        ids = model.encode(column)
        byte_counts = ragged.sequence_sums(
            is_byte.take(ids.values.to_numpy()), ids.offsets.to_numpy()
        )
        return as_struct(
            ids=ids,
            n_tokens=ids.value_lengths(),
            n_byte_tokens=pc.if_else(ids.is_valid(), byte_counts, None),
            lossless=pc.equal(model.decode(ids), column),
        )

    encode_udf = sliced_arrow_udf(
        encode, "ids array<int>, n_tokens int, n_byte_tokens int, lossless boolean"
    )
    return docs.select("doc_id", encode_udf("text").alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``; see :meth:`UnigramModel.decode`."""
    return encoded.select(
        "doc_id", sliced_arrow_udf(model.decode, "string")("ids").alias("text")
    )
