"""Bin packing of document pieces into as few training sequences as possible, without splitting."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.arrays import sizes_to_offsets
from threadpulse.llm.packing_patterns import Pattern, plan_patterns
from threadpulse.operators.ranking import with_row_number
from threadpulse.storage import materialize

# Sequences longer than this are planned in multi-token units to bound the number of patterns.
MAX_UNITS = 2048


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``max_tokens`` and are filled contiguously from
    offset 0. Only the length histogram is collected to the driver. `plan_patterns` turns it into
    numbered slots, and the pieces are ranked by length in parallel and joined to their slots, so
    skewed lengths are not a problem. Ties are broken by ``doc_id`` and ``piece``.

    Duplicate rows and rows with null IDs each get their own slot. Rows whose length is null, below
    1 or above ``max_tokens`` get nulls. Existing columns with either output name are overwritten;
    others are preserved. Empty input produces empty output.
    """
    tokens_per_unit = math.ceil(max_tokens / MAX_UNITS)
    capacity = max_tokens // tokens_per_unit
    size = F.least(F.ceil(F.col("length") / tokens_per_unit), F.lit(capacity))
    input_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(
        input_df.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.when(F.col("length").between(1, max_tokens), size).alias("size"),
            "doc_id",
            "piece",
            "length",
            F.struct(input_df["*"]).alias("row"),
        )
    )
    placements_df = _assign_placements(
        materialized_df.drop("row").filter("size IS NOT NULL"), capacity
    )
    return materialized_df.join(placements_df, "row_id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata for masking."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _assign_placements(sizes_df: DataFrame, capacity: int) -> DataFrame:
    """Compute each ``row_id``'s ``sequence_id`` and ``offset`` without shuffling token data."""
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in sizes_df.groupBy("size").count().collect():
        histogram[size] = count
    slots_df = sizes_df.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram), histogram)
    )
    assigned_df = (
        with_row_number(sizes_df, ["size", "doc_id", "piece", "row_id"], "number")
        .join(F.broadcast(slots_df), "size")
        .filter("number >= first_number AND number < end_number")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (number - first_number) DIV each")
        )
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("number"))
    )
    return assigned_df.select(
        "row_id", "sequence_id", (end_offset - F.col("length")).alias("offset")
    )


def _build_slot_table(patterns: list[Pattern], histogram: np.ndarray) -> pa.Table:
    """Map each pattern and size to a range of piece row numbers, with ``each`` pieces per sequence.

    The row count, like the number of patterns, is bounded by the sequence capacity.
    """
    next_number = sizes_to_offsets(histogram).tolist()
    next_sequence = 0
    rows = []
    for sizes, num_sequences in patterns:
        for size, pieces_per_sequence in Counter(sizes).items():
            first_number = next_number[size]
            next_number[size] += pieces_per_sequence * num_sequences
            rows.append(
                (
                    size,
                    pieces_per_sequence,
                    first_number,
                    next_number[size],
                    next_sequence,
                )
            )
        next_sequence += num_sequences
    column_names = ["size", "each", "first_number", "end_number", "first_sequence"]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
