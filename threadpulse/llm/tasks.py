"""Helpers for running NumPy and Arrow code on bounded-size inputs inside Spark tasks."""

import math
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.text import empty_if_null
from threadpulse.llm.arrays import iter_batch_slices


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    result_type: str,
    slice_bytes: int = 512 * 1024,
) -> Column:
    """Apply ``func``, which returns one value per text, to a text column as an Arrow UDF.

    ``func`` receives whole texts in slices of about ``slice_bytes``. Nulls are replaced with empty
    strings, and invalid UTF-8 bytes with U+FFFD.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch).to_numpy(), slice_bytes
            ):
                yield func(batch[batch_slice])
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(empty_if_null(texts)))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a known, bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def compute_num_groups(spark: SparkSession, total: float, group_size: int) -> int:
    """Return how many groups of ``group_size`` cover ``total`` work units, at least one per core."""
    return max(math.ceil(total / group_size), spark.sparkContext.defaultParallelism)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` into ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
