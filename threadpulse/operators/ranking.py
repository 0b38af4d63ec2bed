"""Skew-tolerant top-N selection, deduplication and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.storage import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``n`` rows for
    a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the latest row according to ``recency_cols``."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in recency_cols], 1
    ).drop("rank")


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers ordered by ``order_cols``, which must form a unique key.

    Rows are range-partitioned and sorted in parallel, and each partition is offset by the row count
    of the preceding ones, so only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "range_id": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_id").agg(F.min(output_col), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    offsets = {
        range_id: start - min_id
        for (range_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{output_col} + array({offsets_sql})[range_id]")
    ).drop("range_id")
