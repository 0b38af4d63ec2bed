"""Size-aware partitioning and join strategies."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.storage import materialize

# Text expands about 50x from compressed Parquet to token rows; this much still sorts in memory.
TEXT_BYTES_PER_TASK = 8 * 1024 * 1024
# Approximate compression ratio of raw text to stored bytes.
TEXT_COMPRESSION = 2
# Below this size, task startup overhead exceeds the processing time.
MIN_BYTES_PER_TASK = 16 * 1024
MAX_TASKS = 200_000


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the inputs to ``df``, or None if Spark cannot estimate it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return size if size < df.sparkSession._jconf.defaultSizeInBytes() else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` is within the session's broadcast join threshold.

    Spark's own estimate multiplies sizes at every join, so it misses small derived tables.
    """
    size = estimate_input_bytes(df)
    return (
        size is not None and size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance the aggregated side of a join so that hot keys on the other side can be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case when one side reuses the partitioning of its aggregation.
    """
    return df.hint("rebalance")


def as_lookup(df: DataFrame) -> DataFrame:
    """Broadcast the lookup side of a many-to-one join if small, else apply `prepare_for_skew_join`."""
    return F.broadcast(df) if fits_broadcast(df) else prepare_for_skew_join(df)


def as_materialized_lookup(df: DataFrame) -> DataFrame:
    """Apply `as_lookup`, first materializing ``df`` if its input is too large to broadcast.

    Use this when ``df`` may be much smaller than its input.
    """
    return as_lookup(df if fits_broadcast(df) else materialize(df))


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a broadcast-sized DataFrame to one partition so that grouping it needs no shuffle."""
    return df.coalesce(1) if fits_broadcast(df) else df


def compute_num_partitions(size: int, num_cores: int, num_sorts: int = 1) -> int:
    """Return the partition count for ``size`` stored bytes of text.

    The count is rounded up to full task waves so that no core is idle, then clamped. Each of a
    task's ``num_sorts`` sorts buffers its own copy of the tokens, so they share its memory budget.
    """
    num_waves = math.ceil(size * num_sorts / (num_cores * TEXT_BYTES_PER_TASK))
    return max(1, min(num_waves * num_cores, size // MIN_BYTES_PER_TASK, MAX_TASKS))


def repartition_texts(
    texts: DataFrame, key: str, text_col: str = "text", num_sorts: int = 1
) -> DataFrame:
    """Repartition texts by ``key``, deriving the partition count from their size and ``num_sorts``.

    When applied before exploding into tokens, this is the only shuffle that later per-text
    aggregations and windows need. Stored sizes ignore filters, so if the table would take several
    task waves, the actual text size is measured first: it may be one day out of many years.
    """
    size = estimate_input_bytes(texts)
    if size is None:
        return texts.repartition(key)
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    if size * num_sorts > num_cores * TEXT_BYTES_PER_TASK:
        size = (
            texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        ) // TEXT_COMPRESSION
    return texts.repartition(compute_num_partitions(size, num_cores, num_sorts), key)


def repartition_if_small(df: DataFrame, *key: str) -> DataFrame:
    """Repartition an input that is too small to use all cores; return large inputs unshuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_input_bytes(df)
    if size is not None and size < num_cores * TEXT_BYTES_PER_TASK:
        return df.repartition(compute_num_partitions(size, num_cores), *key)
    return df
