"""Vectorized 64-bit sequence hashing. Hashes are stable across runs, but not cryptographic."""

import numpy as np

from lobbylens.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64, copy=False) + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_sequences(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each sequence of 64-bit values."""
    terms = mix(
        values + ragged.positions_in_sequence(bounds).view(np.uint64) * _INCREMENT
    )
    return ragged.sequence_sums(terms, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    lengths = ends - starts
    bounds = ragged.bounds_of((lengths + 7) >> 3)
    chunks = uint64_view[
        np.repeat(starts, np.diff(bounds)) + 8 * ragged.positions_in_sequence(bounds)
    ]
    # Shift each span's last chunk to discard bytes past the end of the span.
    chunks[bounds[1:] - 1] <<= ((-lengths & 7) * 8).astype(np.uint64)
    return hash_sequences(chunks, bounds) + lengths.astype(np.uint64) * _MULTIPLIERS[0]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by combining two half-width windows."""
    if width == 1:
        return hashes
    shift = width // 2
    half_hashes = hash_windows(hashes, width - shift)
    return mix(half_hashes[:-shift] * _INCREMENT + half_hashes[shift:])
