import math

import numpy as np
import pytest

from tests.llm.support import reference_component_ids, with_colliding_columns
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)
from threadpulse.llm.embeddings import SearchConfig, find_near_duplicate_vectors
from threadpulse.llm.hnsw import Graph
from threadpulse.llm.queries import embedding_groups

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_rows():
    """Build random vectors, near-threshold pairs, a dense cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1200, 24)))
    near_duplicates = base_vectors[:300] + rng.normal(size=(300, 24)) * 0.04
    cluster = base_vectors[400] + rng.normal(size=(500, 24)) * 0.027
    chain = [
        math.cos(0.15 * n) * base_vectors[500] + math.sin(0.15 * n) * base_vectors[501]
        for n in range(15)
    ]
    vectors = np.vstack(
        [base_vectors, near_duplicates, cluster, [cluster[0]] * 100, chain]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector, int(vec_id % 9 == 0))
        for vec_id, vector in zip(ids, vectors.tolist())
    ]


def brute_force_near_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_component_ids(ids.tolist(), zip(*np.nonzero(adjacency)))
    return list(zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), component_ids))


def test_hnsw_builds_layers_and_finds_nearest_neighbours():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(3200, 16))).astype(
        np.float32
    )
    graph = Graph.build(vectors[:3000])
    queries = vectors[3000:]
    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    expected = np.argsort(-queries @ graph.vectors.T, axis=1)[:, :10]
    actual, _ = graph.nearest(queries, np.arange(40))
    assert (
        np.mean([len(set(a) & set(b)) / 10 for a, b in zip(expected, actual[:, :10])])
        >= 0.95
    )


@pytest.mark.parametrize("shard_values", [24 * 600, 10**6])
def test_links_match_brute_force_with_single_or_multiple_shards(spark, shard_values):
    rows = make_vector_rows()
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), shard_values=shard_values
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links", "component_id"),
        brute_force_near_duplicates(rows),
    )


def test_widens_beam_until_recall_audit_passes(spark):
    rows = make_vector_rows()
    config = SearchConfig(beam=1, min_recall=0.97, audit_size=500)
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, rows), config)
        )
    )
    link_counts = np.array(
        [
            (row[1], expected[1])
            for row, expected in zip(actual, sorted(brute_force_near_duplicates(rows)))
        ]
    )
    assert (link_counts[:, 0] <= link_counts[:, 1]).all() and np.mean(
        link_counts[:, 0] == link_counts[:, 1]
    ) >= 0.9
    audits = [row[3:] for row in actual if row[3]]
    assert (
        max(beam for beam, _ in audits) > 1
        and min(recall for _, recall in audits) >= 0.97
    )


def test_widens_beam_when_links_are_too_sparse_to_sample(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(6000, 64)))
    vectors = np.vstack(
        [base_vectors, base_vectors[:12] + rng.normal(size=(12, 64)) * 0.02]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    config = SearchConfig(beam=1, audit_size=100)
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(
                make_df(spark, VECTORS_SCHEMA, rows), config, 64 * 3100
            )
        )
    )
    assert [row[:3] for row in actual] == brute_force_near_duplicates(rows)
    assert all(
        beam > 1 and recall >= 0.995
        for _, n_links, _, beam, recall in actual
        if n_links
    )


def test_recall_is_null_when_audit_is_disabled(spark):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0)]
    )
    result_df = find_near_duplicate_vectors(vectors_df, SearchConfig(audit_size=0))
    assert_rows_equal(
        result_df.select("n_links", "audited_recall"), [(1, None), (1, None)]
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *((n, vector, 0) for n, vector in enumerate(invalid_vectors)),
        *(
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 1),
            (23, [1.0, 0.0, 0.0], 0),
        ),
        *(
            (31, [1.0, 0.0], 0),
            (31, [1.0, 0.0], 0),
            (30, [1e300, 1e298], 0),
            (None, [1e-300, 0.0], 0),
        ),
    ]
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(make_df(spark, VECTORS_SCHEMA, rows))
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links", "component_id"),
        [*((n, 0, n) for n, *_ in rows[:-4]), *((n, 3, 30) for n, *_ in rows[-4:])],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])), []
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_near_duplicates(
            read_table_rows(sample_dir, "embeddings")
        )
    ]
    assert_rows_equal(
        embedding_groups(spark, sample_dir).drop("beam", "audited_recall"), expected
    )
