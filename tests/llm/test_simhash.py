import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_docs_df,
    reference_component_ids,
    random_prose,
    with_colliding_columns,
)
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)
from threadpulse.llm import pigeonhole
from threadpulse.llm.queries import simhash_groups
from threadpulse.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    group_near_duplicates,
)


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints).astype(np.uint64)
    return zip(
        *np.nonzero(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        )
    )


def make_clustered_fingerprints():
    """Generate a dense cluster that varies in only 14 bits, plus chains with 1- to 5-bit steps."""
    rng = np.random.default_rng(0)
    fingerprints = {
        0x7A5A_1234_0000_0000 | int(low_bits) << 9
        for low_bits in rng.integers(0, 2**14, 150)
    }
    for value in rng.integers(0, 2**64, 60, np.uint64).tolist():
        for _ in range(8):
            value ^= sum(
                1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), False)
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_size"),
    [(3, None, 2048), (3, 2, 8), (4, 3, 20), (0, None, 8)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, partitions, tile_size
):
    fingerprints = make_clustered_fingerprints().tolist()
    fingerprints_df = make_df(
        spark, "value bigint", [(value,) for value in fingerprints]
    )
    edges = [
        map(fingerprints.index, edge)
        for edge in collect_rows(
            build_hamming_edges(fingerprints_df, distance, partitions, tile_size)
        )
    ]
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_threshold_allocation_minimizes_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 50)).cumsum(axis=1) ** 2
    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for query, allocation in enumerate(pigeonhole.allocate_thresholds(costs).T):
        cheapest = min(
            valid_allocations,
            key=lambda thresholds: sum(
                costs[p, t, query] for p, t in enumerate(thresholds) if t >= 0
            ),
        )
        assert tuple(allocation) == cheapest


def test_correlated_bits_share_a_partition_that_skewed_queries_skip():
    correlated_bits = list(range(1, 64, 4))
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 6000, np.uint64)
    fingerprints[:3000] |= np.uint64(sum(1 << bit for bit in correlated_bits))
    layout = pigeonhole.partition_bits(
        pigeonhole.count_bit_pairs(fingerprints), len(fingerprints), 4
    )
    assert sorted(layout[0]) == correlated_bits
    planner = pigeonhole.ProbePlanner(
        layout, pigeonhole.count_field_values(fingerprints, layout), 3
    )
    thresholds = planner.thresholds(fingerprints)
    assert (thresholds[0, :3000] == -1).all() and (
        thresholds[:, 3000:] == 0
    ).mean() > 0.99


def test_partition_count_decreases_with_corpus_size():
    corpus_sizes = (0, 10**5, 10**8, 10**10)
    assert [pigeonhole.choose_partition_count(size, 3) for size in corpus_sizes] == [
        4,
        4,
        3,
        2,
    ]


def test_groups_edge_case_rows(spark):
    long_text = random_prose(1, 120_000)
    rows = [
        *((5, None), (4, ""), (6, " \t\n\x0b\x0c\r")),
        *((7, "One"), (8, "one  "), (8, "one  "), (None, "ONE")),
        *((9, "É b"), (10, "é b"), (11, "é\u00a0b")),
        *((13, long_text), (12, long_text + " more"), (None, "nameless")),
    ]
    group_ids = [4, 4, 4, 7, 7, 7, 7, 9, 10, 11, 12, 12, None]
    docs_df = with_colliding_columns(make_docs_df(spark, rows))
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in collect_rows(group_near_duplicates(docs_df))
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, fingerprint(text), group_id)
            for (doc_id, text), group_id in zip(rows, group_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, random_prose(1)),
        (2, random_prose(1)),
        (2, random_prose(1)),
        (4, random_prose(2)),
        (5, None),
        (None, random_prose(3)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_docs_df(spark, rows))
    )
    assert_rows_equal(
        deduplicated_df,
        collect_rows(with_colliding_columns(make_docs_df(spark, rows[2:5]))),
    )


def test_handles_empty_input(spark):
    assert_rows_equal(group_near_duplicates(make_docs_df(spark, [])), [])


def test_sample_data_matches_brute_force(spark, sample_dir):
    doc_ids, texts, *_ = zip(*read_table_rows(sample_dir, "documents"))
    fingerprints = [fingerprint(text) for text in texts]
    group_ids = reference_component_ids(
        doc_ids, brute_force_hamming_pairs(np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{value:016x}", group_id, doc_id == group_id)
        for doc_id, value, group_id in zip(doc_ids, fingerprints, group_ids)
    ]
    assert_rows_equal(simhash_groups(spark, sample_dir), expected)
