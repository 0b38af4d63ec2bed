"""Vectorized 64-bit hashing of byte spans, windows and n-grams."""

import numpy as np

from threadpulse.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) // 8
    span_idx = sizes_to_parent_indices(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    offsets = starts[span_idx] + 8 * chunk_idx
    chunks = (
        sliding_uint64(data)[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - offsets, 8)]
    )
    hashes = mix64(chunks + chunk_idx.view(np.uint64) * _GOLDEN_GAMMA)
    return np.add.reduceat(hashes, sizes_to_offsets(chunk_counts)[:-1])


def hash_windows(
    data: np.ndarray, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the window of ``length`` bytes at each offset in ``starts``."""
    chunks = sliding_uint64(data, length)
    hashes = np.full(len(data[starts]), _GOLDEN_GAMMA)
    for offset in range(0, length, 8):
        hashes ^= (
            chunks[offset : offset + len(data)][starts]
            & _LOW_BYTE_MASKS[min(length - offset, 8)]
        )
        hashes *= _FIRST_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine every ``length`` consecutive hashes into an order-sensitive n-gram hash."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, length):
        combined = combined * _GOLDEN_GAMMA + hashes[offset : offset + num_ngrams]
    return mix64(combined)
