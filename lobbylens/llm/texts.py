"""Utilities for processing Arrow text columns as UTF-8 bytes, one slice at a time."""

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.hashing import hash_spans

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 256

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_class(predicate: Callable[[bytes], bool]) -> np.ndarray:
    """Build a lookup table matching ASCII bytes that pass ``predicate`` and all non-ASCII bytes."""
    return np.array([code > 127 or predicate(bytes([code])) for code in range(256)])


NOT_SPACE = byte_class(lambda byte: not byte.isspace())


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. Spans ``bounds[i]:bounds[i + 1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """An Arrow text column as flat bytes (``data``) and offsets (``bounds``). Nulls are empty."""

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def cut(self, bounds: np.ndarray) -> list[bytes]:
        """Return the bytes between each pair of consecutive offsets."""
        return [self.data[start:end].tobytes() for start, end in pairwise(bounds)]

    def words(self, word_bytes: np.ndarray) -> Spans:
        """Find the maximal runs of bytes matching a :func:`byte_class` within each text."""
        in_word = np.concatenate([[False], word_bytes.take(self.data), [False]])
        mid_word = in_word[:-1] & in_word[1:]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word[1:] > mid_word)
        ends = np.flatnonzero(in_word[:-1] > mid_word)
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def lower_case_hashes(self, spans: Spans) -> np.ndarray:
        """Hash each span after lower-casing its ASCII letters."""
        return hash_spans(_ASCII_LOWER.take(self.data), spans.starts, spans.ends)

    def vocabulary(self, spans: Spans) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's index."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def slices(column: pa.Array) -> Iterator[slice]:
    """Split a text or list column on row boundaries into slices of about a million elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = ragged.bounds_of(length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES)
    starts = np.flatnonzero(ragged.change_mask(offsets[:-1] // _SLICE_BYTES))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(column)]))


def sliced_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that processes slices sized by the first input column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in slices(columns[0]):
                yield function(*[column[rows] for column in columns])

    # Marked nondeterministic only to stop the optimizer re-evaluating it for a pushed-down filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def as_struct(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
