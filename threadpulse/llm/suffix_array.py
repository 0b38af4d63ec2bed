"""Suffix arrays for inputs of a few megabytes, using two-stage sorting (Itoh and Tanaka, 1999)."""

from itertools import pairwise

import numpy as np

from threadpulse.llm.arrays import concat_ranges, find_run_offsets
from threadpulse.llm.hashing import sliding_uint64

_PAIR_BATCH_SIZE = 1 << 16


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of ``data``, sorted by the first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. An L-type suffix
    is one byte followed by a smaller suffix, so its position is induced when the scan reaches that
    suffix.
    """
    if not len(data):
        return np.empty(0, np.int64)
    run_offsets = find_run_offsets(data)
    run_lengths = np.diff(run_offsets)
    run_bytes = data[run_offsets[:-1]]
    is_s_type = np.append(run_bytes[:-1] < run_bytes[1:], False).repeat(run_lengths)
    s_type_buckets = _sort_by_bucket(data, np.flatnonzero(is_s_type), depth)
    return _induced_sort(
        data, s_type_buckets, run_lengths.astype(np.int32).repeat(run_lengths)
    )


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous suffix.

    Lengths are in bytes and capped at ``depth``. The first suffix has an LCP of 0.
    """
    chunks = sliding_uint64(data, depth)
    lcp = np.zeros(len(suffixes), np.int32)
    for start in range(1, len(suffixes), _PAIR_BATCH_SIZE):
        active = np.arange(start, min(start + _PAIR_BATCH_SIZE, len(suffixes)))
        for offset in range(0, depth, 8):
            diff_bits = (
                chunks[offset:][suffixes[active - 1]]
                ^ chunks[offset:][suffixes[active]]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
            lcp[active] += trailing_zeros // 8
            active = active[diff_bits == 0]
    remaining_bytes = len(data) - np.maximum(suffixes, np.roll(suffixes, 1))
    return np.minimum(lcp, np.minimum(remaining_bytes, depth))


def flag_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Flag the start of each ``length``-byte window that also occurs in a text with a lower rank.

    ``data`` holds the concatenated texts, delimited by ``offsets``. Windows never span two texts.
    """
    sizes = np.diff(offsets)
    suffixes = build_suffix_array(data, length)
    window_ids = np.cumsum(
        build_lcp_array(data, suffixes, length) < length, dtype=np.int32
    )
    is_full = flag_full_windows(offsets, length)[suffixes]
    suffixes = suffixes[is_full]
    group_offsets = find_run_offsets(window_ids[is_full])
    rank = ranks.repeat(sizes)[suffixes]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = rank > np.minimum.reduceat(
        rank, group_offsets[:-1]
    ).repeat(np.diff(group_offsets))
    return is_duplicate


def flag_full_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Flag the positions that have at least ``length`` bytes remaining in their text."""
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    is_full = np.ones(offsets[-1], bool)
    is_full[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_full


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    """Group suffixes by their first byte, preserving their order within each bucket."""
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    offsets = find_run_offsets(data[suffixes]).tolist()
    return {
        int(data[suffixes[start]]): suffixes[start:end]
        for start, end in pairwise(offsets)
    }


def _sort_by_bucket(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> dict[int, np.ndarray]:
    """Sort each bucket directly (stage one). On ties due to padding, the shorter suffix is first."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
    buckets = _bucket_by_first_byte(data, suffixes[::-1])
    return {
        byte: bucket[prefixes[bucket].argsort(kind="stable")]
        for byte, bucket in buckets.items()
    }


def _induced_sort(
    data: np.ndarray, s_type_buckets: dict[int, np.ndarray], run_length_at: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, queuing each suffix's L-type predecessor (stage two).

    A bucket starts with the suffixes queued for it, each of which ends a run of the bucket's byte.
    These are followed by the suffixes one byte earlier in the same runs, and so on.
    """
    empty = np.empty(0, np.int64)
    queues: list[list[np.ndarray]] = [[empty] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        run_ends = np.concatenate(queues[byte])
        distance_to_end = concat_ranges(0, run_length_at[run_ends])
        induced = run_ends.repeat(run_length_at[run_ends]) - distance_to_end
        sorted_l_type = induced[distance_to_end.argsort(kind="stable")]
        buckets.append(np.concatenate([sorted_l_type, s_type_buckets.get(byte, empty)]))
        prev = buckets[-1][buckets[-1] > 0] - 1
        for prev_byte, suffixes in _bucket_by_first_byte(
            data, prev[data[prev] > byte]
        ).items():
            queues[prev_byte].append(suffixes)
    return np.concatenate(buckets)
