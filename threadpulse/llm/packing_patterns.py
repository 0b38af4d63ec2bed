"""Plan sequence packing patterns and their repeat counts from a histogram of piece sizes.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort

import numpy as np

# The piece sizes in one sequence, and the number of sequences packed that way.
Pattern = tuple[tuple[int, ...], int]

_MAX_PRICING_ROUNDS = 40
_STEPS_PER_PRICING = 60


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that hold exactly ``histogram[size]`` pieces of each size from 1 to capacity."""
    candidates = enumerate_exact_patterns(histogram)
    fitted, remaining = _round_pattern_counts(
        candidates, fit_pattern_counts(candidates, histogram), histogram
    )
    return fitted + best_fit_decreasing(remaining)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all ways to fill a sequence exactly with up to three pieces of the observed sizes.

    Each pattern is a column of three sizes in descending order, where 0 marks an empty slot.
    """
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), np.int64)]
    for first in np.flatnonzero(is_present):
        remaining = capacity - first
        second = np.arange((remaining + 1) // 2, min(first, remaining) + 1)
        second = second[is_present[second] & is_present[remaining - second]]
        patterns.append(
            np.array([np.full_like(second, first), second, remaining - second])
        )
    return np.concatenate(patterns, axis=1)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram by non-negative least squares (NNLS).

    Uses an active-set method: each pricing round adds the pattern with the steepest gradient for
    every leading size. Accelerated projected gradient descent then refits the active patterns, and
    those that reach 0 are dropped. This keeps the solution sparse, which makes rounding cheap.
    """
    counts = np.zeros(patterns.shape[1])
    for _ in range(_MAX_PRICING_ROUNDS):
        active = np.flatnonzero(counts)
        gains = _compute_residual(patterns[:, active], counts[active], histogram)[
            patterns
        ].sum(axis=0)
        max_gains = np.full(len(histogram), 1e-3)
        np.maximum.at(max_gains, patterns[0], gains)
        best = np.flatnonzero(gains == max_gains[patterns[0]])
        if not len(best):
            break
        active = np.union1d(
            active, best[np.unique(patterns[0, best], return_index=True)[1]]
        )
        counts[active] = _refine_pattern_counts(
            patterns[:, active], counts[active], histogram
        )
    return counts


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack pieces using best-fit decreasing, filling identical sequences in a single step."""
    capacity = len(histogram) - 1
    # Sequence groups sorted by free space. The last holds enough empty sequences to never run out.
    groups: list[tuple[int, tuple[int, ...], int]] = [
        (capacity, (), int(histogram.sum()) + 1)
    ]
    for size in range(capacity, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space, sizes, count = groups.pop(bisect_left(groups, (size,)))
            pieces_per_sequence = min(free_space // size, remaining)
            num_filled = min(count, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_space - pieces_per_sequence * size,
                    sizes + (size,) * pieces_per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, sizes, count - num_filled))
            remaining -= pieces_per_sequence * num_filled
    return [(sizes, count) for _, sizes, count in groups if sizes]


def _compute_residual(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the number of pieces of each size without a slot; negative values mean unused slots."""
    slot_counts = np.bincount(
        patterns.ravel(), np.tile(counts, len(patterns)), len(histogram)
    )
    return np.append(0.0, (histogram - slot_counts)[1:])


def _refine_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    size_occurrences = np.bincount(patterns.ravel(), minlength=len(histogram))
    size_occurrences[0] = 0
    # The row sums of the Gram matrix bound the curvature, so these step sizes cannot overshoot.
    step_sizes = 1 / size_occurrences[patterns].sum(axis=0)
    lookahead = counts
    for iteration in range(_STEPS_PER_PRICING):
        gains = _compute_residual(patterns, lookahead, histogram)[patterns].sum(axis=0)
        previous_counts = counts
        counts = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = counts + iteration / (iteration + 3) * (counts - previous_counts)
    return counts


def _round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round counts, capped by the available pieces. Return the patterns and leftover histogram."""
    remaining, fitted = histogram.copy(), []
    used_indices = np.flatnonzero(counts >= 0.5)
    for pattern_index in used_indices[np.argsort(-counts[used_indices], kind="stable")]:
        sizes = tuple(size for size in patterns[:, pattern_index].tolist() if size)
        max_count = min(int(remaining[size]) // sizes.count(size) for size in sizes)
        if count := min(round(counts[pattern_index]), max_count):
            np.subtract.at(remaining, list(sizes), count)
            fitted.append((sizes, count))
    return fitted, remaining
