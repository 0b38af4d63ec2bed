"""Incremental join of the listing entry stream with the comment capture stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.links import thread_url
from threadpulse.operators.calendar import get_run_dates
from threadpulse.operators.listings import ENTRY_KEY
from threadpulse.operators.partitioning import as_lookup
from threadpulse.operators.visits import THREAD_KEY, count_visits
from threadpulse.sources.merged_table import UpsertTable
from threadpulse.streaming.job import BatchPartitionedTable, StreamJob


def union_crawl_events(entries_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Union both streams into the input for `VisitCountsJob`, so that they share a checkpoint."""
    entry_events_df = entries_df.select(
        *ENTRY_KEY, "link", "seen_at", thread_url(F.col("link")).alias("thread")
    )
    capture_events_df = captures_df.withColumnRenamed("link", "thread")
    return entry_events_df.unionByName(
        capture_events_df.select(*THREAD_KEY, "capture_id", "fetched_at"),
        allowMissingColumns=True,
    )


class VisitCountsJob(StreamJob):
    """Maintains counts of the comments captured within an hour of their post being listed.

    Either side of the join can arrive arbitrarily late, so the keys and timestamps of both are
    stored. Each batch joins its new captures with all entries, and its new entries with earlier
    captures. A busy thread's captures are therefore reread only if the thread is listed again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._entries = BatchPartitionedTable(
            spark,
            f"{folder}/entries",
            "forum string, pos int, link string, thread string, seen_at timestamp",
        )
        self._captures = BatchPartitionedTable(
            spark,
            f"{folder}/captures",
            "forum string, thread string, capture_id bigint, fetched_at timestamp",
        )
        self._visits = UpsertTable(
            spark,
            f"{folder}/visits",
            "run_date date, forum string, pos int, link string, n_captures bigint, "
            "first_fetched_at timestamp",
            _add_up,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_entries_df = batch_df.filter("capture_id IS NULL").select(
            *ENTRY_KEY, "link", "thread", "seen_at"
        )
        batch_captures_df = batch_df.filter("capture_id IS NOT NULL").select(
            *THREAD_KEY, "capture_id", "fetched_at"
        )
        new_entries_df = self._entries.append_unseen(
            batch_entries_df, batch_id, "pos", "forum"
        )
        new_captures_df = self._captures.append_unseen(
            batch_captures_df, batch_id, "capture_id"
        )

        entries_df = _filter_to_threads(
            self._entries.read(get_run_dates(batch_df)), batch_df
        )
        increments_df = _count_matching_captures(entries_df, new_captures_df)
        if batch_id and (run_dates := get_run_dates(new_entries_df)):
            prior_captures_df = self._captures.read(run_dates).filter(
                F.col("batch_id") < batch_id
            )
            increments_df = _add_up(
                increments_df.union(
                    _count_matching_captures(
                        new_entries_df,
                        _filter_to_threads(prior_captures_df, new_entries_df),
                    )
                )
            )
        self._visits.merge(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self._visits.read()


def _filter_to_threads(df: DataFrame, threads_df: DataFrame) -> DataFrame:
    return df.join(
        as_lookup(threads_df.select(*THREAD_KEY).distinct()), THREAD_KEY, "semi"
    )


def _count_matching_captures(
    entries_df: DataFrame, captures_df: DataFrame
) -> DataFrame:
    return count_visits(entries_df, captures_df.withColumnRenamed("thread", "link"))


def _add_up(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*ENTRY_KEY, "link").agg(
        F.sum("n_captures").alias("n_captures"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
