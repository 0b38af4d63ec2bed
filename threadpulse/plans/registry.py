"""Persistent registry with one record for every link that has appeared in a listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.sources.merged_table import UpsertTable

_SCHEMA = """
    link string,
    days array<date>,
    best_pos int,
    latest struct<run_date: date, seen_at: timestamp, pos: int, forum: string, caption: string>
"""


class PostRegistry:
    """Table of listed posts keyed by link, stored in ``<output>/registry``.

    Each record stores its set of run dates rather than a count, so merges are idempotent and
    order-independent.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = UpsertTable(spark, f"{output}/registry", _SCHEMA, _combine)

    def merge(self, entries: DataFrame) -> None:
        """Upsert listing ``entries`` into the registry by link."""
        updates = (
            entries.filter(F.col("link").isNotNull())
            .groupBy("link")
            .agg(
                F.collect_set("run_date").alias("days"),
                F.min("pos").alias("best_pos"),
                F.max(F.struct("run_date", "seen_at", "pos", "forum", "caption")).alias(
                    "latest"
                ),
            )
        )
        self._table.merge(updates)

    def read(self) -> DataFrame:
        """Return each link's date range, days listed, best position, and latest entry fields."""
        return self._table.read().selectExpr(
            "link",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
            "bigint(size(days)) AS n_days",
            "best_pos",
            "latest.forum",
            "latest.pos AS last_pos",
            "latest.caption",
        )


def _combine(records: DataFrame) -> DataFrame:
    return records.groupBy("link").agg(
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
        F.min("best_pos").alias("best_pos"),
        F.max("latest").alias("latest"),
    )
