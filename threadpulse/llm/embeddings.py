"""Find near-duplicate vectors by building and searching one HNSW graph per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from threadpulse.llm.arrays import (
    to_binary_array,
    to_matrix,
    sizes_to_offsets,
    columns_to_numpy,
    flatten_string_bytes,
)
from threadpulse.llm.components import StarForest, with_component_ids
from threadpulse.llm.hnsw import (
    DEGREE,
    SEARCH_BATCH_SIZE,
    MAX_VALUES_PER_BATCH,
    Graph,
    layer_sizes,
)
from threadpulse.llm.tasks import hash_bucket, compute_num_groups
from threadpulse.operators.partitioning import as_lookup
from threadpulse.storage import materialize

# Target number of values per shard: 65,536 vectors of 64 dimensions, or 4,096 of 1,024.
SHARD_VALUES = 4 * 1024 * 1024
# Traverse vectors up to this far below the threshold, to find matches reachable only through them.
_COSINE_SLACK = 0.02

_SEARCH_RESULT_SCHEMA = (
    "node bigint, n_links bigint, centre bigint, beam bigint, recall double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the approximate nearest neighbor search.

    Before a shard queries a graph, a random sample of ``audit_size`` of its vectors is compared
    with every vector in that graph to get the ground truth. The beam width starts at ``beam`` and
    doubles until the sample's mean recall reaches ``min_recall``. A sample may have no matches, or
    only easy ones from a dense cluster. So unless it covers the whole shard, the graph must also
    reach that recall on ``audit_size`` synthetic queries: its own vectors, perturbed almost to the
    ``min_cosine`` threshold.
    """

    min_cosine: float = 0.98
    beam: int = 48
    min_recall: float = 0.995
    audit_size: int = 1024


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_near_duplicate_vectors(
    vectors: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each ``(vec_id, embedding, label)``.

    Two rows with the same label are linked if the search finds the pair and their double-precision
    cosine similarity meets the threshold. ``n_links`` is the number of rows linked to a row, and
    ``component_id`` is the minimum id in its connected component, including its own. ``beam`` and
    ``audited_recall`` are the maximum beam width and minimum audited recall of the searches that
    linked it; an audit with no ground-truth matches reports null recall.

    Identical vectors are deduplicated before the search. Each label's distinct vectors are
    hash-partitioned into shards of bounded size, and each pair of shards is processed separately,
    with one querying the other's graph. Tasks emit counts and star forests rather than all pairs.

    Rows never link if their label is null, or if their vector is null, empty, all zeros, or
    contains a null or non-finite value. Vectors of different dimensions do not link. Ids are only
    used to identify components, so rows with duplicate or null ids are treated like any other.
    Extra columns are ignored, and empty input produces empty output.
    """
    hashed = _with_digests(vectors)
    distinct_vectors = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "space", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    search_results = materialize(
        _query_all_shards(distinct_vectors, config, shard_values)
    )
    edges = search_results.filter("centre <> node").selectExpr(
        "node AS a", "centre AS b"
    )
    node_stats = search_results.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("recall").alias("audited_recall"),
    )
    nodes = with_component_ids(
        distinct_vectors.select("node", "digest", "first_id", "copies"), edges
    )
    return (
        hashed.select("vec_id", "digest")
        .join(as_lookup(nodes.join(node_stats, "node", "left")), "digest", "left")
        .select(
            "vec_id",
            F.expr("coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            "beam",
            "audited_recall",
        )
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (label, dimension) and, for valid rows, a 128-bit ``digest``."""
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    space = F.struct("label", F.size("embedding").alias("length"))
    digest = F.struct(*(F.xxhash64(F.lit(seed), space, "embedding") for seed in (1, 2)))
    return vectors.select(
        "vec_id",
        "embedding",
        space.alias("space"),
        F.when(is_valid, digest).alias("digest"),
    )


def _query_all_shards(
    distinct_vectors: DataFrame, config: SearchConfig, shard_values: int
) -> DataFrame:
    """Build each shard's graph once, then query it with that shard and all later shards."""
    num_values = F.count("*") * F.col("space.length")
    num_shards = F.ceil(num_values / shard_values).cast("int")
    space_stats = materialize(
        distinct_vectors.groupBy("space").agg(
            num_values.alias("n"), num_shards.alias("shards")
        )
    )
    # Use several partitions per shard so that two large shards rarely hash to the same one.
    build_partitions, search_partitions = (
        4 * compute_num_groups(distinct_vectors.sparkSession, total or 0, shard_values)
        for total in space_stats.selectExpr(
            "sum(n)", "sum(n * (shards + 1) / 2)"
        ).first()
    )
    sharded = distinct_vectors.join(as_lookup(space_stats), "space").withColumn(
        "shard", hash_bucket(F.col("shards"), "digest")
    )
    graphs = materialize(
        sharded.repartition(build_partitions, "space", "shard")
        .groupBy("space", "shard")
        .applyInArrow(
            _build_graph, sharded.withColumn("edges", F.lit(b"")).schema.toNullable()
        )
    )

    def group_by_shard_pair(
        df: DataFrame, shard_col: str, peer_col: str, peers_sql: str
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*", f"shard AS {shard_col}", f"explode({peers_sql}) AS {peer_col}"
        )
        group_keys = ["space", "answering", "asking"]
        return replicated.repartition(search_partitions, *group_keys).groupBy(
            *group_keys
        )

    index_groups = group_by_shard_pair(
        graphs, "answering", "asking", "sequence(shard, shards - 1)"
    )
    query_groups = group_by_shard_pair(
        graphs.drop("edges"), "asking", "answering", "sequence(0, shard)"
    )
    return index_groups.cogroup(query_groups).applyInArrow(
        lambda stored, queries: _ShardPairSearch(stored, queries, config).findings(),
        _SEARCH_RESULT_SCHEMA,
    )


def _shuffle_rows(shard: pa.Table) -> pa.Table:
    """Sort rows by digest to get a deterministic pseudorandom order."""
    return shard.take(
        shard["digest"].combine_chunks().field(0).to_numpy().argsort(kind="stable")
    )


def _normalize_vectors(shard: pa.Table) -> np.ndarray:
    vectors = to_matrix(shard["embedding"]).astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _perturb_vectors(
    vectors: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Perturb unit vectors in random directions, staying just within ``min_cosine``."""
    noise = rng.normal(size=vectors.shape)
    radius = np.sqrt(1 - np.clip(min_cosine, 0, 1) ** 2)
    perturbed = vectors + 0.99 * radius * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    return perturbed / np.linalg.norm(perturbed, axis=1, keepdims=True)


def _layer_row_indices(num_nodes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's row indices in node-major order, and each node's row offsets."""
    sizes = layer_sizes(num_nodes)
    offsets = sizes_to_offsets(sum(np.arange(num_nodes) < size for size in sizes))
    return [offsets[:size] + level for level, size in enumerate(reversed(sizes))][
        ::-1
    ], offsets


def _build_graph(shard: pa.Table) -> pa.Table:
    """Build the shard's HNSW graph and add each vector's adjacency lists as ``edges``."""
    shard = _shuffle_rows(shard)
    graph = Graph.build(_normalize_vectors(shard).astype(np.float32))
    row_indices, offsets = _layer_row_indices(len(shard))
    edges = np.empty((offsets[-1], 2 * DEGREE), "<i4")
    edges[np.concatenate(row_indices)] = np.concatenate(graph.layers)
    return shard.append_column("edges", to_binary_array(edges, offsets * 2 * DEGREE))


class _ShardPairSearch:
    """Queries one shard's graph with the vectors of the same shard or another."""

    def __init__(
        self, stored: pa.Table, queries: pa.Table, config: SearchConfig
    ) -> None:
        self._search = config
        self._stored = _shuffle_rows(stored)
        self._queries = _shuffle_rows(queries)
        self._is_own = stored["shard"][0] == queries["shard"][0]
        self._targets, self._sources = _normalize_vectors(
            self._stored
        ), _normalize_vectors(self._queries)
        # Within a shard, only the earlier vector of a pair reports it, to avoid double counting.
        self._after = (
            np.arange(len(queries)) if self._is_own else np.full(len(queries), -1)
        )
        edges = (
            flatten_string_bytes(self._stored["edges"])[0]
            .view("<i4")
            .reshape(-1, 2 * DEGREE)
        )
        layers = [edges[rows] for rows in _layer_row_indices(len(stored))[0]]
        self._graph = Graph(self._targets.astype(np.float32), layers)

    def findings(self) -> pa.Table:
        """Return each matched vector's number of linked rows and the root of its local component."""
        beam, recall = self._audited_beam()
        combined = pa.concat_tables(
            t.select(["node", "copies"]) for t in (self._stored, self._queries)
        )
        nodes, copies = columns_to_numpy(combined, "node", "copies")
        counts = np.zeros(len(nodes), np.int64)
        forest = StarForest()
        for query_idx, match_idx in self._links(self._sources, self._after, beam):
            query_idx = query_idx if self._is_own else query_idx + len(self._stored)
            np.add.at(counts, query_idx, copies[match_idx])
            np.add.at(counts, match_idx, copies[query_idx])
            forest.add(query_idx, match_idx)
        roots = nodes.copy()
        roots[forest.leaves] = nodes[forest.centres]
        beams = np.full(len(nodes), beam)
        recalls = pa.array([recall] * len(nodes), pa.float64())
        return pa.table(
            {
                "node": nodes,
                "n_links": counts,
                "centre": roots,
                "beam": beams,
                "recall": recalls,
            }
        ).filter(counts > 0)

    def _audited_beam(self) -> tuple[int, float | None]:
        """Return the first beam width that passes all audits or covers all nodes, and its recall."""
        audits, beam = [
            audit for audit in self._audits() if len(audit[0])
        ], self._search.beam
        while audits:
            recall = min(self._recall(*audit, beam) for audit in audits)
            if recall >= self._search.min_recall or beam >= len(self._targets):
                return beam, recall
            beam *= 2
        return beam, None

    def _audits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ground truth for a query sample and, if it is partial, perturbed stored vectors."""
        # Taking the first rows would inflate recall, as they are the graph's entry points.
        rng = np.random.default_rng(0)
        sample_size = self._search.audit_size
        sample_idx = rng.permutation(len(self._sources))[:sample_size]
        yield self._linked(self._sources[sample_idx], self._after[sample_idx])
        if len(sample_idx) < len(self._sources):
            originals = self._targets[
                rng.integers(len(self._targets), size=sample_size)
            ]
            perturbed = _perturb_vectors(originals, self._search.min_cosine, rng)
            yield self._linked(perturbed, np.full(sample_size, -1))

    def _linked(
        self, queries: np.ndarray, after_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries with brute-force matches, their ``after_idx`` and match counts."""
        batch_size = MAX_VALUES_PER_BATCH // len(self._targets) + 1
        target_idx = np.arange(len(self._targets))
        true_counts = np.zeros(len(queries))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            is_match = queries[batch] @ self._targets.T >= self._search.min_cosine
            true_counts[batch] = (is_match & (target_idx > after_idx[batch, None])).sum(
                axis=1
            )
        return (
            queries[true_counts > 0],
            after_idx[true_counts > 0],
            true_counts[true_counts > 0],
        )

    def _recall(
        self,
        queries: np.ndarray,
        after_idx: np.ndarray,
        true_counts: np.ndarray,
        beam: int,
    ) -> float:
        """Return the mean per-query recall of the graph search against ``true_counts``."""
        found_counts = np.zeros(len(queries))
        for query_idx, _ in self._links(queries, after_idx, beam):
            np.add.at(found_counts, query_idx, 1)
        return float(np.mean(found_counts / true_counts))

    def _links(
        self, queries: np.ndarray, after_idx: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified (query, match) indices where the match is past the query's ``after_idx``."""
        min_cosine = self._search.min_cosine
        batch_size = min(
            MAX_VALUES_PER_BATCH // (beam * queries.shape[1]) + 1, SEARCH_BATCH_SIZE
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            for rows, match_idx in self._graph.within(
                batch, min_cosine - _COSINE_SLACK, beam
            ):
                is_eligible = match_idx > after_idx[start + rows]
                query_idx = start + rows[is_eligible]
                match_idx = match_idx[is_eligible]
                is_match = (
                    np.einsum("ij,ij->i", queries[query_idx], self._targets[match_idx])
                    >= min_cosine
                )
                yield query_idx[is_match], match_idx[is_match]
