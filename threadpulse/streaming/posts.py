"""Streaming jobs for post texts. Each ``post_id`` is assumed to be delivered exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.keywords import extract_keyword_mentions, keyword_string
from threadpulse.operators.sentiment import SCORE_COLUMN, positive_posts
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.merged_table import UpsertTable
from threadpulse.streaming.job import BatchPartitionedTable, StreamJob


class PositivePostsJob(StreamJob):
    """Scores posts as they arrive and appends the positive ones to the reports table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dictionaries: Dictionaries,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self._dictionaries = dictionaries
        self._settings = settings
        schema = (
            f"post_id bigint, link string, keyword_string string, {SCORE_COLUMN} double"
        )
        self._reports = BatchPartitionedTable(spark, f"{folder}/reports", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        positive_df = positive_posts(batch_df, self._dictionaries, self._settings)
        keywords_col = keyword_string(F.col("keywords")).alias("keyword_string")
        self._reports.append(
            positive_df.select(
                "post_id", "run_date", "link", keywords_col, SCORE_COLUMN
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._reports.read().select(
            "post_id", "run_date", "link", "keyword_string", SCORE_COLUMN
        )


class KeywordTrendsJob(StreamJob):
    """Counts posts per keyword over 24-hour windows that slide every six hours.

    Counts below ``min_posts`` are excluded from the result but still stored, because late posts
    may increase them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        min_posts: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._settings = settings
        self._min_posts = min_posts
        schema = "window_start timestamp, keyword string, n_posts bigint, first_seen timestamp"
        self._windows = UpsertTable(spark, f"{folder}/windows", schema, _add_up)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions_df = extract_keyword_mentions(
            batch_df, self._stop_words, self._settings
        ).select(
            F.window("written_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            "keyword",
            F.lit(1).alias("n_posts"),
            F.col("written_at").alias("first_seen"),
        )
        self._windows.merge(_add_up(mentions_df), batch_id)

    def result(self) -> DataFrame:
        return self._windows.read().filter(F.col("n_posts") >= self._min_posts)


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "keyword").agg(
        F.sum("n_posts").alias("n_posts"), F.min("first_seen").alias("first_seen")
    )
