"""Base class and table storage shared by the streaming jobs.

Rows can arrive days late and must still be included in reports, so no watermark could safely evict
state, and Spark's state store would grow without bound. The jobs keep their state in tables
instead, and each micro-batch reads only the date partitions it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadpulse.operators.calendar import get_run_dates
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.storage import staging_scope


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one directory.

    After a restart, Spark replays the last uncommitted micro-batch with the same batch ID. Applying
    a batch is idempotent, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. "5 minutes"), or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(staging_scope()(self.apply))
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class BatchPartitionedTable:
    """An append-only table partitioned by ``run_date`` and ``batch_id``.

    A replayed batch overwrites its own partitions, so each batch is stored exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._days = DailyPartitionedDataset(
            path, "parquet", f"{schema}, batch_id bigint"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .hint("rebalance", "run_date")
            .write.partitionBy("run_date", "batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(self._days.path)
        )

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the rows for the given run dates (all by default), including their ``batch_id``."""
        if run_dates is not None:
            run_dates = self._days.written(self._spark, run_dates)
        return self._days.read(self._spark, run_dates)

    def unseen(
        self, batch_df: DataFrame, batch_id: int, id_col: str, *scope_cols: str
    ) -> DataFrame:
        """Deduplicate the batch and drop rows already written by an earlier batch.

        Rows are matched on ``run_date``, ``scope_cols`` and ``id_col``. The scan of stored rows is
        pruned to the batch's dates and ID range, then semi-joined with the batch's keys. As long as
        the batch is small enough to broadcast, this avoids shuffling the stored rows, a cost that
        would grow with every batch of the day.
        """
        run_dates, min_id, max_id = batch_df.agg(
            F.collect_set("run_date"), F.min(id_col), F.max(id_col)
        ).first()
        existing_df = self.read(run_dates).filter(
            (F.col("batch_id") < batch_id) & F.col(id_col).between(min_id, max_id)
        )
        key_cols = ["run_date", *scope_cols, id_col]
        duplicate_keys_df = existing_df.select(*key_cols).join(
            batch_df.select(*key_cols), key_cols, "semi"
        )
        return batch_df.distinct().join(duplicate_keys_df, key_cols, "anti")

    def append_unseen(
        self, batch_df: DataFrame, batch_id: int, id_col: str, *scope_cols: str
    ) -> DataFrame:
        """Append the batch's new rows (see `unseen`) and read them back from the table."""
        self.append(self.unseen(batch_df, batch_id, id_col, *scope_cols), batch_id)
        return self.read(get_run_dates(batch_df)).filter(F.col("batch_id") == batch_id)
