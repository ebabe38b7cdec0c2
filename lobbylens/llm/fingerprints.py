"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin, 1994).

A text's bytes are split into short phrases and each phrase is hashed. The process repeats on the
sequence of hashes until a single root hash remains. Each phrase boundary depends only on a few
neighbouring symbols, so a passage gets the same phrases and hashes regardless of its position,
except for a few phrases per level at either end.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.hashing import hash_sequences, hash_spans
from lobbylens.llm.texts import Texts, as_struct, sliced_arrow_udf

# Successive rounds reduce 64-bit hashes to labels below 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
_ROOT_DIGITS = 16


class ParseLevel(NamedTuple):
    """The phrases at one parse level, with their hashes in ``names``.

    ``rows`` indexes the texts that were not already reduced to one phrase at a lower level.
    """

    rows: np.ndarray
    bounds: np.ndarray
    names: np.ndarray
    starts: np.ndarray


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Run one round of Cole-Vishkin deterministic coin tossing, keeping adjacent labels distinct.

    Each new label encodes the position and value of the lowest bit in which the old label differs
    from its left neighbour. The first symbol of a text is treated as differing in bit 0.
    """
    differences = labels ^ np.roll(labels, 1)
    differences[text_starts] = 1
    lowest_bit = differences & -differences
    return np.bitwise_count(lowest_bit - 1) * 2 + (labels & lowest_bit != 0)


def _phrase_bounds(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return phrase boundaries, placed at text starts and at local maxima of the labels.

    A run of equal symbols counts as one. Only a single-symbol text yields a single-symbol phrase.
    """
    is_run_start = ragged.change_mask(symbols)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_bounds = np.searchsorted(run_starts, bounds)
    labels = symbols[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, run_bounds[:-1])

    is_phrase_start = np.zeros(len(run_starts) + 1, bool)
    is_phrase_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_phrase_start[run_bounds[:-1] + 1] = is_phrase_start[run_bounds[1:] - 1] = False
    is_phrase_start[run_bounds[:-1]] = True
    return np.append(run_starts[np.flatnonzero(is_phrase_start)], len(symbols))


def parse(texts: Texts) -> Iterator[ParseLevel]:
    """Yield the parse levels bottom-up. First-level phrases are about three bytes long."""
    rows = np.flatnonzero(np.diff(texts.bounds))
    bounds = np.append(texts.bounds[rows], len(texts.data))
    phrase_bounds = _phrase_bounds(texts.data, bounds)
    hashes = hash_spans(texts.data, phrase_bounds[:-1], phrase_bounds[1:])
    starts = phrase_bounds[:-1]
    while True:
        bounds = np.searchsorted(phrase_bounds, bounds)
        yield ParseLevel(rows, bounds, hashes, starts)
        sizes = np.diff(bounds)
        if (sizes == 1).all():
            return
        active_mask = np.repeat(sizes > 1, sizes)
        rows = rows[sizes > 1]
        bounds = ragged.bounds_of(sizes[sizes > 1])
        hashes = hashes[active_mask]
        phrase_bounds = _phrase_bounds(hashes, bounds)
        hashes = hash_sequences(hashes, phrase_bounds)
        starts = starts[active_mask][phrase_bounds[:-1]]


def fingerprint(text: Column | str, size: int = 64, min_level: int = 2) -> Column:
    """Compute a text's fingerprint as space-separated hexadecimal hashes.

    The first is the root hash of the whole text. The rest form a bottom-k sketch: the ``size``
    smallest 32-bit phrase hashes at ``min_level`` and above. Level 2 phrases are about eight bytes
    long. Identical texts have identical fingerprints, and null text is treated as empty.
    """

    def compute_fingerprints(column: pa.Array) -> pa.Array:
        roots, entries = np.zeros(len(column), np.uint64), []
        for level_number, level in enumerate(parse(Texts(column)), start=1):
            roots[level.rows] = level.names[level.bounds[:-1]]
            if level_number >= min_level:
                row_ids = np.repeat(level.rows.astype(np.uint64), np.diff(level.bounds))
                entries.append(row_ids << 32 | level.names >> 32)
        row_prefixes = np.arange(len(column) + 1, dtype=np.uint64) << 32
        entries = np.sort(np.concatenate([*entries, row_prefixes[:-1] | roots >> 32]))
        entries = entries[ragged.change_mask(entries)]
        hashes = entries.astype(">u4")
        sketches = (
            hashes[start:end][:size]
            for start, end in pairwise(np.searchsorted(entries, row_prefixes))
        )
        hex_sketches = (sketch.tobytes().hex(" ", 4) for sketch in sketches)
        return pa.array(
            [
                f"{root:0{_ROOT_DIGITS}x} {hex_sketch}"
                for root, hex_sketch in zip(roots, hex_sketches)
            ]
        )

    return sliced_arrow_udf(compute_fingerprints, "string")(text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = 64
) -> Column:
    """Estimate phrase-level Jaccard similarity from two fingerprints of the given ``size``."""
    left_hashes, right_hashes = (
        F.split(F.substr(side, F.lit(_ROOT_DIGITS + 2)), " ") for side in (left, right)
    )
    sample = F.slice(F.sort_array(F.array_union(left_hashes, right_hashes)), 1, size)
    return F.size(
        F.array_intersect(F.array_intersect(left_hashes, right_hashes), sample)
    ) / F.size(sample)


def fingerprint_documents(
    docs: DataFrame, size: int = 64, min_level: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each ``doc_id, text`` row; see :func:`fingerprint`.

    Rows are parsed independently, regardless of id. Other columns are ignored, and empty input
    gives empty output.
    """
    return docs.select(
        "doc_id", fingerprint("text", size, min_level).alias("fingerprint")
    )


def phrases(docs: DataFrame, level: int) -> DataFrame:
    """Return ``doc_id, start_byte, end_byte, name`` for each phrase at the 1-based ``level``.

    Matching hashes (``name``) in two documents indicate a shared passage. Texts that are null,
    empty or fully reduced at a lower level produce no rows.
    """

    def extract_phrases(column: pa.Array) -> pa.Array:
        texts = Texts(column)
        empty = np.zeros(0, np.int64)
        matching_levels = (
            parsed
            for level_number, parsed in enumerate(parse(texts), start=1)
            if level_number == level
        )
        rows, bounds, hashes, starts = next(
            matching_levels, ParseLevel(empty, np.zeros(1, int), empty, empty)
        )
        row_ids = np.repeat(rows, np.diff(bounds))
        ends = np.minimum(
            np.append(starts, len(texts.data))[1:], texts.bounds[row_ids + 1]
        )
        text_starts = texts.bounds[row_ids]
        spans = as_struct(
            start_byte=starts - text_starts,
            end_byte=ends - text_starts,
            name=hashes.view(np.int64),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(column) + 1)), spans
        )

    phrases_col = sliced_arrow_udf(
        extract_phrases, "array<struct<start_byte: long, end_byte: long, name: long>>"
    )("text")
    return docs.select("doc_id", phrases_col.alias("phrases")).select(
        "doc_id", F.inline("phrases")
    )
