"""Streaming jobs for captured comments, which may be duplicated, late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.calendar import get_run_dates
from threadpulse.operators.comments import (
    pivot_comment_slots,
    merge_slots_to_array,
    slot_columns,
    with_text,
)
from threadpulse.operators.listings import POST_KEY
from threadpulse.operators.mood import mood_count_aggs, score_comments
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.merged_table import UpsertTable
from threadpulse.streaming.job import BatchPartitionedTable, StreamJob

_IS_LATE_EXPR = "arrived_at > fetched_at + INTERVAL 1 HOUR"


class CaptureIngestJob(StreamJob):
    """Ingests each capture exactly once into a table partitioned by ``run_date``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "capture_id bigint, forum string, link string, pos int, body string, "
            "fetched_at timestamp, is_late boolean"
        )
        self._captures = BatchPartitionedTable(spark, f"{folder}/captures", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        captures_df = batch_df.withColumn("is_late", F.expr(_IS_LATE_EXPR)).drop(
            "arrived_at"
        )
        self._captures.append(
            self._captures.unseen(captures_df, batch_id, "capture_id"), batch_id
        )

    def result(self) -> DataFrame:
        captures_df = self._captures.read()
        return captures_df.select(
            "capture_id", *POST_KEY, "pos", "body", "fetched_at", "is_late"
        )


class PostTextsJob(StreamJob):
    """Maintains the text of each post's first comments.

    The table stores the latest capture for every position, including positions after a gap,
    because a late capture may still fill that gap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, folder)
        self._settings = settings
        slot_cols = slot_columns(settings)
        capture_type = "struct<fetched_at: timestamp, capture_id: bigint, body: string>"
        self._posts = UpsertTable(
            spark,
            f"{folder}/posts",
            "run_date date, forum string, link string, "
            + ", ".join(f"{slot} {capture_type}" for slot in slot_cols),
            lambda df: df.groupBy(*POST_KEY).agg(
                *(F.max(slot).alias(slot) for slot in slot_cols)
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._posts.merge(pivot_comment_slots(batch_df, self._settings), batch_id)

    def result(self) -> DataFrame:
        posts_df = with_text(merge_slots_to_array(self._posts.read(), self._settings))
        return posts_df.select(
            *POST_KEY, F.size("comments").alias("n_comments"), "text"
        )


class ForumSentimentJob(StreamJob):
    """Maintains comment counts and sentiment totals per forum and UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lemmas: DataFrame,
        lexicon: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self._lemmas = lemmas
        self._lexicon = lexicon
        self._settings = settings
        self._scores = BatchPartitionedTable(
            spark,
            f"{folder}/scores",
            "capture_id bigint, forum string, fetched_at timestamp, score double",
        )
        sum_cols = ["n_captures", "n_positive", "n_negative", "total_score"]
        self._hours = UpsertTable(
            spark,
            f"{folder}/hours",
            "forum string, hour_start timestamp, n_captures bigint, n_positive bigint, "
            "n_negative bigint, total_score double",
            lambda df: df.groupBy("forum", "hour_start").agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readable_df = batch_df.filter(F.col("body").isNotNull())
        new_captures_df = self._scores.unseen(readable_df, batch_id, "capture_id")
        key_cols = ["capture_id", "run_date", "forum", "fetched_at"]
        self._scores.append(
            score_comments(
                new_captures_df, key_cols, self._lemmas, self._lexicon, self._settings
            ),
            batch_id,
        )
        hourly_df = (
            self._scores.read(get_run_dates(batch_df))
            .filter(F.col("batch_id") == batch_id)
            .withColumn("hour_start", F.window("fetched_at", "1 hour")["start"])
            .groupBy("forum", "hour_start")
            .agg(
                F.count("*").alias("n_captures"),
                *mood_count_aggs("score"),
                F.sum("score").alias("total_score"),
            )
        )
        self._hours.merge(hourly_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


class DeliveryMonitorJob(StreamJob):
    """Counts total, unreadable and late captures per arrival hour.

    These metrics reveal a stalled or blocked crawler within an hour. Each capture is counted once,
    even if it is delivered days after newer captures, as happens with a backlog.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp, n_captures bigint, n_unreadable bigint, n_late bigint, "
            "longest_delay_seconds bigint"
        )
        self._deliveries = BatchPartitionedTable(
            spark, f"{folder}/deliveries", f"capture_id bigint, {schema}"
        )
        self._hours = UpsertTable(spark, f"{folder}/hours", schema, self._add_up)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.selectExpr(
            "run_date",
            "capture_id",
            "window(arrived_at, '1 hour').start AS hour_start",
            "1L AS n_captures",
            "bigint(body IS NULL) AS n_unreadable",
            f"bigint({_IS_LATE_EXPR}) AS n_late",
            "unix_seconds(arrived_at) - unix_seconds(fetched_at) AS longest_delay_seconds",
        )
        new_deliveries_df = self._deliveries.append_unseen(
            deliveries_df, batch_id, "capture_id"
        )
        self._hours.merge(self._add_up(new_deliveries_df), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_captures", "n_unreadable", "n_late")
            ),
            F.max("longest_delay_seconds").alias("longest_delay_seconds"),
        )
