"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadpulse.llm.arrays import iter_batch_slices, columns_to_numpy, concat_ranges
from threadpulse.llm.components import StarForest, with_component_ids
from threadpulse.llm.pigeonhole import (
    FINGERPRINT_BITS,
    Partitions,
    ProbePlanner,
    to_bit_matrix,
    count_bit_pairs,
    count_field_values,
    generate_flip_masks,
    partition_bits,
    choose_partition_count,
)
from threadpulse.llm.tasks import (
    hash_bucket,
    compute_num_groups,
    map_texts,
    cache_per_worker,
)
from threadpulse.operators.partitioning import as_lookup, repartition_if_small
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.storage import materialize

SHINGLE_SEED = 42
# Buckets with more fingerprints or probes than this are split into tiles and spread across tasks.
TILE_SIZE = 2048
_ENTRIES_PER_GROUP = 1_000_000
_PAIR_BATCH_SIZE = 1_000_000
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a ``bigint``.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, text, "bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, `simhash` ``fingerprint`` and group of each ``(doc_id, text)`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the minimum id in the document's connected component. The search is exact: no match is missed.

    Ids only label components: rows with duplicate or null ids are matched like any other, and a
    component with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    hashed = materialize(
        texts.select("doc_id", simhash(texts.text, shingle_words).alias("node"))
    )
    # Deduplicate fingerprints so each is searched only once, however many documents share it.
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    components = with_component_ids(
        nodes, build_hamming_edges(nodes.select("node"), max_distance)
    )
    return hashed.join(as_lookup(components), "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id document of each `group_near_duplicates` group, with all its columns.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts first is
    kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    min_ids = groups.filter("doc_id = component_id").select("doc_id")
    canonical = docs.join(min_ids, "doc_id", "semi").select(
        "doc_id", F.struct(docs["*"]).alias("row")
    )
    return top_n_per_group(canonical, ["doc_id"], ["row.text"], 1).select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all pairs in ``max_distance``.

    The input is a single column of distinct fingerprints. Each is indexed in one bucket per bit
    partition and probes the buckets within its own thresholds (see `pigeonhole`). By default, the
    number of ``partitions`` is derived from the fingerprint count. Neither ``partitions`` nor
    ``tile_size`` affects the resulting components.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    pair_counts = _add_up(fingerprints, count_bit_pairs)
    layout = partition_bits(
        pair_counts, total, partitions or choose_partition_count(total, max_distance)
    )
    field_counts = _add_up(fingerprints, partial(count_field_values, partitions=layout))
    get_planner = cache_per_worker(
        spark, ProbePlanner, layout, field_counts, max_distance
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[0].to_numpy()
            yield from _entries(values, layout, get_planner().thresholds(values))

    entries = materialize(
        fingerprints.mapInArrow(
            generate_entries,
            "part bigint, key bigint, fingerprint bigint, is_probe boolean",
        )
    )
    num_groups = compute_num_groups(spark, entries.count(), _ENTRIES_PER_GROUP)
    return (
        _assign_tiles(entries, tile_size)
        .withColumn("group", hash_bucket(num_groups, "tile"))
        .groupBy("group")
        .applyInArrow(
            lambda tiles: _verify_candidates(tiles, max_distance), "a bigint, b bigint"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SHINGLE_SEED)
        )
        bit_counts += to_bit_matrix(np.fromiter(hashes, np.uint64)).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _add_up(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``count_fn`` over all fingerprints. It must return a fixed-shape array of counts."""
    empty = np.empty(0, np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches), count_fn(empty)
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_sums = fingerprints.mapInArrow(count_partition, "cell bigint, n bigint")
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = count_fn(empty)
    counts.put(*columns_to_numpy(sums, "cell", "n"))
    return counts


def _entries(
    fingerprints: np.ndarray, layout: Partitions, thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index and probe entries, keyed by bucket ``(part, key)``."""

    def build_batch(
        part: int, values: np.ndarray, radius: int, is_probe: bool
    ) -> pa.RecordBatch:
        mask = np.uint64(sum(1 << bit for bit in layout[part]))
        keys = (values.view(np.uint64)[:, None] & mask) ^ generate_flip_masks(
            layout[part], radius
        )
        return pa.record_batch(
            {
                "part": np.full(keys.size, part),
                "key": keys.ravel().view(np.int64),
                "fingerprint": values.repeat(keys.shape[1]),
                "is_probe": np.full(keys.size, is_probe),
            }
        )

    for part, radii in enumerate(thresholds):
        yield build_batch(part, fingerprints, 0, is_probe=False)
        for radius in np.unique(radii[radii >= 0]):
            yield build_batch(
                part, fingerprints[radii == radius], radius, is_probe=True
            )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign tiles so that a probe shares exactly one ``tile`` with each fingerprint in its bucket.

    Skewed buckets are split into a grid: each indexed fingerprint is replicated across one row,
    and each probe across one column.
    """
    grid_sizes = entries.groupBy("part", "key").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / tile_size).alias("rows"),
        F.ceil(F.count_if("is_probe") / tile_size).alias("columns"),
    )
    skewed_buckets = materialize(grid_sizes.filter("rows > 1 OR columns > 1"))
    num_rows = F.greatest("rows", F.lit(1))
    num_columns = F.greatest("columns", F.lit(1))
    is_probe, step = F.col("is_probe"), F.col("step")
    steps = F.sequence(F.lit(0), F.when(is_probe, num_rows).otherwise(num_columns) - 1)
    row = F.when(is_probe, step).otherwise(hash_bucket(num_rows, "fingerprint"))
    column = F.when(is_probe, hash_bucket(num_columns, "fingerprint")).otherwise(step)
    return (
        entries.join(as_lookup(skewed_buckets), ["part", "key"], "left")
        .withColumn("step", F.explode(steps))
        .select(
            F.xxhash64("part", "key", row, column).alias("tile"),
            "fingerprint",
            "is_probe",
        )
    )


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with its tile's fingerprints and return matches as `StarForest` edges."""
    tiles, values, is_probe = columns_to_numpy(
        entries.sort_by("tile"), "tile", "fingerprint", "is_probe"
    )
    indexed = values[~is_probe]
    probes = values[is_probe]
    starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    sizes = np.searchsorted(tiles[~is_probe], tiles[is_probe], "right") - starts
    forest = StarForest()
    for batch in iter_batch_slices(sizes, _PAIR_BATCH_SIZE):
        a = probes[batch].repeat(sizes[batch])
        b = indexed[concat_ranges(starts[batch], sizes[batch])]
        # A matching pair is found from both sides, so one direction is enough.
        is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        forest.add(a[is_match], b[is_match])
    return pa.table({"a": forest.leaves, "b": forest.centres})
