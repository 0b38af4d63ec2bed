"""Plan index probes for Hamming distance search over 64-bit fingerprints.

Uses the generalised pigeonhole principle (Qin et al., "GPH: Similarity Search in Hamming Space",
2018): split the bits into m partitions and assign each a threshold >= -1 so that the thresholds sum
to ``distance - m + 1``. Any two fingerprints within ``distance`` then differ by at most the
threshold in at least one partition. Each fingerprint can therefore use its own lowest-cost
thresholds, skipping a skewed partition (-1) in exchange for a larger search radius in another.
"""

import math
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
# Maximum field width for exact value counts; wider partitions are split into multiple fields.
FIELD_BITS = 16
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 32

Partitions = list[list[int]]


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant bit first."""
    as_bytes = fingerprints.astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    """Count, for each pair of bit positions, the fingerprints that have both bits set."""
    bits = to_bit_matrix(fingerprints).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints.

    Larger datasets get fewer, wider partitions to keep buckets small.
    """

    def estimate_cost(num_partitions: int) -> float:
        widths = [
            len(bits)
            for bits in np.array_split(range(FINGERPRINT_BITS), num_partitions)
        ]
        costs = np.array(
            [
                _count_probes(w, distance) * (PROBE_COST + num_fingerprints / 2**w)
                for w in widths
            ]
        )
        thresholds = allocate_thresholds(costs[..., None])[:, 0]
        return sum(
            costs[part, threshold]
            for part, threshold in enumerate(thresholds)
            if threshold >= 0
        )

    return min(range(2, max(distance, 1) + 2), key=estimate_cost)


def partition_bits(
    pair_counts: np.ndarray, num_fingerprints: int, num_partitions: int
) -> Partitions:
    """Split the bit positions into ``num_partitions`` partitions, grouping correlated bits.

    This confines data skew to a few partitions, which fingerprints in hot buckets can skip.
    """
    joint_probs = pair_counts / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    # A constant bit adds no information, so treat it as fully correlated.
    correlation = np.divide(
        abs(covariance),
        std_products,
        out=np.ones_like(joint_probs),
        where=std_products > 0,
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(range(FINGERPRINT_BITS), num_partitions):
        partition: list[int] = []
        while len(partition) < len(slots):
            affinity = correlation[np.ix_(unassigned, partition or unassigned)].sum(
                axis=1
            )
            partition.append(unassigned.pop(affinity.argmax()))
        partitions.append(partition)
    return partitions


def count_field_values(fingerprints: np.ndarray, partitions: Partitions) -> np.ndarray:
    """Return a histogram of fingerprint values for each field of each partition."""
    bits = to_bit_matrix(fingerprints)
    fields = [
        field for partition in partitions for field in _split_into_fields(partition)
    ]
    return np.array(
        [
            np.bincount(_extract_field_values(bits, f), minlength=2**FIELD_BITS)
            for f in fields
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds ``[partition, query]`` that guarantee full recall.

    ``costs[partition, threshold, query]`` covers thresholds from 0 to the distance. Solved by
    dynamic programming: threshold t uses t + 1 units of budget, a skipped partition uses none, and
    the total must be exactly ``distance + 1``.
    """
    partitions, budget, num_queries = costs.shape
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0
    choices = np.zeros((partitions, budget + 1, num_queries), np.int64)
    for part in range(partitions):
        prev_costs = min_costs.copy()
        for units in range(1, budget + 1):
            candidate_costs = prev_costs[:-units] + costs[part, units - 1]
            choices[part, units:][candidate_costs < min_costs[units:]] = units
            min_costs[units:] = np.minimum(min_costs[units:], candidate_costs)
    thresholds = np.empty((partitions, num_queries), np.int64)
    remaining = np.full(num_queries, budget)
    for part in reversed(range(partitions)):
        thresholds[part] = choices[part, remaining, np.arange(num_queries)] - 1
        remaining -= thresholds[part] + 1
    return thresholds


def generate_flip_masks(bits: list[int], max_flips: int) -> np.ndarray:
    """Return every bitmask with at most ``max_flips`` of ``bits`` set and all other bits clear."""
    subsets = (
        subset
        for num_flips in range(max_flips + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


class ProbePlanner:
    """Chooses per-fingerprint thresholds from the dataset-wide `count_field_values` histograms."""

    def __init__(
        self, partitions: Partitions, field_counts: np.ndarray, distance: int
    ) -> None:
        self._partitions = partitions
        self._distance = distance
        self._total = field_counts[0].sum()
        fields = [
            field for partition in partitions for field in _split_into_fields(partition)
        ]
        self._shares = {
            field: _sum_by_hamming_distance(counts / max(self._total, 1), distance)
            for field, counts in zip(fields, field_counts)
        }

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return thresholds ``[partition, fingerprint]`` that minimise probe and candidate cost."""
        bits = to_bit_matrix(fingerprints)
        costs = [
            self._candidates(bits, part)
            + PROBE_COST * _count_probes(len(part), self._distance)[:, None]
            for part in self._partitions
        ]
        return allocate_thresholds(np.array(costs))

    def _candidates(self, bits: np.ndarray, partition: list[int]) -> np.ndarray:
        """Estimate the candidate count for each threshold, assuming the fields are independent."""
        probs = np.zeros((self._distance + 1, len(bits)))
        probs[0] = 1
        for field in _split_into_fields(partition):
            field_probs = self._shares[field][:, _extract_field_values(bits, field)]
            probs = np.array(
                [
                    (probs[: d + 1] * field_probs[d::-1]).sum(axis=0)
                    for d in range(len(probs))
                ]
            )
        return self._total * probs.cumsum(axis=0)


def _split_into_fields(partition: list[int]) -> list[tuple[int, ...]]:
    return [
        tuple(partition[start : start + FIELD_BITS])
        for start in range(0, len(partition), FIELD_BITS)
    ]


def _extract_field_values(bits: np.ndarray, field: tuple[int, ...]) -> np.ndarray:
    return bits[:, field] @ (1 << np.arange(len(field)))


def _count_probes(width: int, distance: int) -> np.ndarray:
    """Count the ``width``-bit values within each threshold from 0 to ``distance``."""
    return np.cumsum([math.comb(width, flips) for flips in range(distance + 1)])


def _sum_by_hamming_distance(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """Return a ``[d, value]`` table of the total frequency at Hamming distance d from each value."""
    table = np.zeros((distance + 1, len(frequencies)))
    table[0] = frequencies
    for bit in range(FIELD_BITS):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ (1 << bit)]
    return table
