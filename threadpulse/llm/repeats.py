"""Exact substring deduplication across documents using sharded suffix arrays.

A suffix array of the full corpus does not fit on one machine. Instead, identical substrings are
co-located in shards of a few megabytes, each with its own suffix array:

1. Documents are hash-partitioned into *blocks*. Each sliding *window* of the minimum match length
   has an *anchor* (minimizer): the smallest hash among its substrings of about half that length.
   Identical windows share an anchor, and adjacent windows usually do, so there are far fewer
   anchors than bytes.
2. Blocks send their distinct anchors to coordinators (``desk``). An anchor found in multiple blocks
   is assigned a target shard (``home``). The shard is derived from a document containing the
   anchor, so that a duplicated passage is shuffled as one contiguous range.
3. Each block deduplicates locally, building a suffix array around the anchors that repeat within
   it. This resolves all but the block's first copy of a frequent string. Unresolved windows with
   shared anchors are sent to their target shards.
4. Each shard builds a suffix array over its passages and returns the spans to remove to the blocks.

Hashes are used only for routing. Every removal is verified by comparing the actual bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from threadpulse.functions.text import empty_if_null
from threadpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    columns_to_numpy,
    flatten_string_bytes,
    merge_spans,
    concat_ranges,
    find_run_offsets,
)
from threadpulse.llm.hashing import hash_windows, mix64
from threadpulse.llm.suffix_array import flag_duplicate_windows, flag_full_windows
from threadpulse.llm.tasks import hash_bucket, compute_num_groups

BLOCK_BYTES = 2 * 1024 * 1024
# Hot anchors are salted across shards, using one shard per this many occurrences.
MAX_ANCHOR_LOAD = 8192
# Copy and byte limits for routing a passage as a unit, which bound the load on its target shard.
_PASSAGE_COPIES = 64
_PASSAGE_BYTES = 16 * 1024
_BLOCKS_PER_COORDINATOR = 8

# Packed shuffle records. An anchor's high 32 bits are its coordinator id, the low 32 bits its key.
_ANCHOR_COUNT_DTYPE = np.dtype([("key", "<u4"), ("ticket", "<u2"), ("count", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<u4"), ("spread", "<u4")])

_ANCHOR_COUNTS_SCHEMA = "desk bigint, block int, offers binary"
_ROUTES_SCHEMA = "block int, routes binary"
_PASSAGES_SCHEMA = (
    "shard bigint, block int, start bigint, end bigint, rank bigint, bytes binary"
)
_SPANS_SCHEMA = "block int, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    anchor_load: int = MAX_ANCHOR_LOAD,
) -> DataFrame:
    """Return ``doc_id``, the ``kept`` bytes and the ``removed`` spans for each ``(doc_id, text)``.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` substring that also occurs
    in a document with a smaller id. Matches are computed on the original input and never cross
    document boundaries. Spans are maximal runs of removed bytes, sorted and end-exclusive, and may
    split a multi-byte character. ``block_bytes`` and ``anchor_load`` bound task memory and do not
    affect the result. Texts are never split, so one larger than ``block_bytes`` enlarges its block.

    Null text is treated as empty. Duplicates within a text, or across rows with the same id, are
    kept. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        empty_if_null(F.col("text")).cast("binary").alias("bytes"),
    )
    total_bytes = texts.agg(F.sum(F.length("bytes") + 8)).first()[0] or 0
    job = _SubstringDedupJob(
        min_bytes,
        compute_num_groups(docs.sparkSession, total_bytes, block_bytes),
        anchor_load,
    )

    def group_by_block() -> GroupedData:
        """Group texts by block. Spark runs this shuffle once and reuses it for all three calls."""
        return texts.withColumn(
            "block", hash_bucket(job.shards, "doc_id", "bytes")
        ).groupBy("block")

    anchor_counts = group_by_block().applyInArrow(
        lambda block: job.offer_anchors(block), _ANCHOR_COUNTS_SCHEMA
    )
    routes = anchor_counts.groupBy("desk").applyInArrow(
        lambda counts: job.choose_homes(counts), _ROUTES_SCHEMA
    )
    cogrouped = group_by_block().cogroup(routes.groupBy("block"))
    passages = cogrouped.applyInArrow(
        lambda block, block_routes: job.send_passages(block, block_routes),
        _PASSAGES_SCHEMA,
    )
    spans = passages.groupBy("shard").applyInArrow(
        lambda shard: job.find_repeats(shard), _SPANS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


class _TextBlock:
    """A block's texts concatenated into one byte array, in a deterministic order across reads."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
        self.number = np.int32(docs["block"][0].as_py())
        self.ids = docs["doc_id"]
        self.data, self.bounds = flatten_string_bytes(docs["bytes"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def passages(
        self, windows: np.ndarray, shards: np.ndarray, length: int
    ) -> pa.Table:
        """Merge each shard's windows into contiguous passages. ``windows`` must be ascending."""
        order = shards.argsort(kind="stable")
        rows = self.row_at(windows)[order]
        windows = windows[order]
        shards = shards[order]
        run_offsets = find_run_offsets(
            shards, rows, np.cumsum(np.diff(windows, prepend=0) > length)
        )
        run_starts = run_offsets[:-1]
        starts = windows[run_starts]
        ends = windows[run_offsets[1:] - 1] + length
        passage_bytes = self.data[concat_ranges(starts, ends - starts)]
        return pa.table(
            {
                "shard": shards[run_starts],
                "block": np.full(len(run_starts), self.number),
                "start": starts,
                "end": ends,
                "rank": self.ids.fill_null(np.iinfo(np.int64).max).take(
                    rows[run_starts]
                ),
                "bytes": to_binary_array(
                    passage_bytes, sizes_to_offsets(ends - starts)
                ),
            }
        )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, plus the distinct anchors and counts."""

    starts: np.ndarray
    sizes: np.ndarray
    anchor_numbers: np.ndarray
    anchors: np.ndarray
    counts: np.ndarray

    def windows(self, anchor_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected anchors' window positions, ascending, and their anchor indices."""
        run_mask = anchor_mask[self.anchor_numbers]
        sizes = self.sizes[run_mask]
        return concat_ranges(self.starts[run_mask], sizes), self.anchor_numbers[
            run_mask
        ].repeat(sizes)


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Executor-side deduplication steps. The number of blocks equals the number of shards."""

    length: int
    shards: int
    anchor_load: int

    def offer_anchors(self, docs: pa.Table) -> pa.Table:
        """Emit a block's distinct anchors and their counts, grouped by coordinator.

        Each anchor's ``ticket`` is the minimum pseudo-random priority of the passages containing it.
        """
        block = _TextBlock(docs)
        runs = self._anchor_runs(block)
        passage_ids = block.row_at(runs.starts) + runs.starts // _PASSAGE_BYTES
        min_priorities = np.full(len(runs.anchors), np.iinfo(np.uint16).max, np.uint16)
        priorities = mix64(passage_ids + (int(block.number) << 32)).astype(np.uint16)
        np.minimum.at(min_priorities, runs.anchor_numbers, priorities)
        counts = np.minimum(runs.counts, np.iinfo(np.uint16).max)
        records = np.rec.fromarrays(
            [runs.anchors, min_priorities, counts], _ANCHOR_COUNT_DTYPE
        )
        coordinator_ids = (runs.anchors >> 32).view(np.int64)
        offsets = find_run_offsets(coordinator_ids)
        return pa.table(
            {
                "desk": coordinator_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block.number),
                "offers": to_binary_array(records, offsets),
            }
        )

    def choose_homes(self, anchor_counts: pa.Table) -> pa.Table:
        """Assign target shards to anchors found in multiple blocks and emit each block's routes."""
        data, offsets = flatten_string_bytes(anchor_counts["offers"])
        order = data.view(_ANCHOR_COUNT_DTYPE)["key"].argsort()
        block_counts = np.diff(
            find_run_offsets(data.view(_ANCHOR_COUNT_DTYPE)["key"][order])
        )
        order = order[(block_counts > 1).repeat(block_counts)]
        block_counts = block_counts[block_counts > 1]
        records = data.view(_ANCHOR_COUNT_DTYPE)[order]
        group_starts = sizes_to_offsets(block_counts)[:-1]
        blocks = (
            anchor_counts["block"]
            .to_numpy()
            .repeat(np.diff(offsets) // _ANCHOR_COUNT_DTYPE.itemsize)[order]
        )

        anchors = (
            records["key"][group_starts].astype(np.int64)
            | anchor_counts["desk"][0].as_py() << 32
        )
        counts = np.add.reduceat(records["count"], group_starts, dtype=np.int64)
        passage_keys = np.minimum.reduceat(
            records["ticket"].astype(np.int64) << 32 | blocks, group_starts
        )
        target_shards = (
            mix64(np.where(counts <= _PASSAGE_COPIES, passage_keys, anchors))
            % self.shards
        )
        routes = np.rec.fromarrays(
            [anchors, target_shards, -(-counts // self.anchor_load)], _ROUTE_DTYPE
        )

        block_order = blocks.argsort(kind="stable")
        block_offsets = find_run_offsets(blocks[block_order])
        packed_routes = to_binary_array(
            routes.repeat(block_counts)[block_order], block_offsets
        )
        return pa.table(
            {"block": blocks[block_order][block_offsets[:-1]], "routes": packed_routes}
        )

    def send_passages(self, docs: pa.Table, block_routes: pa.Table) -> pa.Table:
        """Route a block's passages to shards. Duplicates resolved locally have null ``bytes``."""
        block = _TextBlock(docs)
        runs = self._anchor_runs(block)
        windows, _ = runs.windows(runs.counts > 1)
        resolved = self.find_repeats(
            block.passages(windows, np.zeros_like(windows), self.length)
        )
        starts, ends = columns_to_numpy(resolved, "start", "end")
        is_unresolved = np.ones(len(block.data), bool)
        is_unresolved[concat_ranges(starts, ends - starts - self.length + 1)] = False

        routes = np.zeros(len(runs.anchors), _ROUTE_DTYPE)
        shared_routes = flatten_string_bytes(block_routes["routes"])[0].view(
            _ROUTE_DTYPE
        )
        routes[np.searchsorted(runs.anchors, shared_routes["anchor"])] = shared_routes
        windows, anchor_indices = runs.windows(routes["spread"] > 0)
        windows, anchor_indices = (
            windows[is_unresolved[windows]],
            anchor_indices[is_unresolved[windows]],
        )
        shards = routes["home"][anchor_indices].astype(np.uint64)
        num_salts = routes["spread"][anchor_indices]
        is_hot = num_salts > 1
        shards[is_hot] += (
            hash_windows(block.data, self.length, windows[is_hot]) % num_salts[is_hot]
        )

        passages = block.passages(
            windows, shards.view(np.int64) % self.shards, self.length
        )
        resolved = resolved.append_column("shard", resolved["block"].cast(pa.int64()))
        return pa.concat_tables([passages, resolved], promote_options="default")

    def find_repeats(self, passages: pa.Table) -> pa.Table:
        """Return the spans in which every window also occurs in a passage with a lower rank.

        Identical passages enter the suffix array once, with their minimum rank. Copies with a
        higher rank are removed entirely.
        """
        is_resolved = pc.is_null(passages["bytes"])
        resolved, passages = passages.filter(is_resolved), passages.filter(
            pc.invert(is_resolved)
        )
        encoded = passages["bytes"].combine_chunks().dictionary_encode()
        text_indices = encoded.indices.to_numpy()
        ranks = passages["rank"].to_numpy()
        min_ranks = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, text_indices, ranks)
        is_duplicate = ranks > min_ranks[text_indices]

        starts, ends, span_offsets = self._repeated_spans(encoded.dictionary, min_ranks)
        span_counts = np.where(is_duplicate, 0, np.diff(span_offsets)[text_indices])
        span_indices = concat_ranges(span_offsets[text_indices], span_counts)
        blocks, passage_starts = (
            c.repeat(span_counts) for c in columns_to_numpy(passages, "block", "start")
        )
        partial_spans = pa.table(
            {
                "block": blocks,
                "start": passage_starts + starts[span_indices],
                "end": passage_starts + ends[span_indices],
            }
        )
        full_spans = pa.concat_tables([resolved, passages.filter(is_duplicate)])
        return pa.concat_tables(
            [
                partial_spans,
                full_spans.select(partial_spans.column_names).cast(
                    partial_spans.schema
                ),
            ]
        )

    def _repeated_spans(
        self, texts: pa.Array, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return starts, ends and per-text offsets of the runs from `flag_duplicate_windows`."""
        data, text_offsets = flatten_string_bytes(texts)
        windows = np.flatnonzero(
            flag_duplicate_windows(data, text_offsets, ranks, self.length)
        )
        rows = np.searchsorted(text_offsets, windows, "right") - 1
        run_offsets = find_run_offsets(rows, windows - np.arange(len(windows)))
        positions = windows - text_offsets[rows]
        span_offsets = np.searchsorted(
            rows[run_offsets[:-1]], np.arange(len(text_offsets))
        )
        return (
            positions[run_offsets[:-1]],
            positions[run_offsets[1:] - 1] + self.length,
            span_offsets,
        )

    def _anchor_runs(self, block: _TextBlock) -> _AnchorRuns:
        """Compute anchor runs with a sliding minimum over hashes, doubling its width each pass."""
        ngram_size = max(self.length // 2 - 1, 1)
        min_hashes = hash_windows(block.data, ngram_size, slice(None))
        width = 1
        while step := min(width, self.length - ngram_size + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_full = flag_full_windows(block.bounds, self.length)[: len(min_hashes)]
        offsets = find_run_offsets(min_hashes, is_full)
        starts = offsets[:-1][is_full[offsets[:-1]]]
        sizes = np.diff(offsets)[is_full[offsets[:-1]]]
        hashes = mix64(min_hashes[starts])
        num_coordinators = max(
            self.shards // _BLOCKS_PER_COORDINATOR,
            min(self.shards, _BLOCKS_PER_COORDINATOR),
        )
        anchors, anchor_indices, counts = np.unique(
            hashes % (num_coordinators << 32), return_inverse=True, return_counts=True
        )
        return _AnchorRuns(starts, sizes, anchor_indices, anchors, counts)


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the spans from a block's texts and report them as offsets relative to each text."""
    block = _TextBlock(docs)
    starts, ends = columns_to_numpy(spans, "start", "end")
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padding = block.row_at(starts)
    starts, ends = merge_spans(starts + padding, ends + padding)
    padded_offsets = block.bounds + np.arange(len(block.bounds))
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    removed_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    kept_bytes = np.delete(block.data, concat_ranges(starts - rows, ends - starts))
    return pa.table(
        {
            "doc_id": block.ids,
            "kept": to_binary_array(
                kept_bytes, block.bounds - sizes_to_offsets(ends - starts)[span_offsets]
            ),
            "removed": to_list_array(removed_spans, span_offsets),
        }
    )
