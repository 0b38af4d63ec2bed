"""Streaming job for incoming comment files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.comments import with_text
from threadpulse.operators.keywords import with_post_id
from threadpulse.operators.ranking import latest_per_key
from threadpulse.operators.sentiment import SCORE_COLUMN, positive_posts
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources import comment_files
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.merged_table import UpsertTable
from threadpulse.sources.tables import SCHEMAS
from threadpulse.streaming.job import BatchPartitionedTable, StreamJob

_FILE_REPORTS_SCHEMA = f"""
    file_id bigint, file_name string, written_at timestamp, run_date date,
    posts array<struct<forum: string, link: string, {SCORE_COLUMN}: double>>
"""


class FileReportsJob(StreamJob):
    """Keeps the report in sync with the latest version of each comment file.

    The table has one row per file name. Each row stores only the file's positive posts, so it is
    smaller than the file. A newer version overwrites the row and retracts all previous posts, even
    if it is invalid or has no positive posts. Invalid files are written to ``<folder>/quarantine``.
    """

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
        self._quarantine = BatchPartitionedTable(
            spark, f"{folder}/quarantine", SCHEMAS["comment_files"]
        )
        self._reports = UpsertTable(
            spark,
            f"{folder}/reports",
            _FILE_REPORTS_SCHEMA,
            lambda df: latest_per_key(df, ["file_name"], comment_files.VERSION_COLUMNS),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._quarantine.append(comment_files.find_invalid_files(batch_df), batch_id)
        texts_df = with_post_id(
            with_text(comment_files.file_posts(batch_df)).drop("comments")
        )
        posts_by_file_df = (
            positive_posts(texts_df, self._dictionaries, self._settings)
            .groupBy("file_id")
            .agg(F.collect_list(F.struct("forum", "link", SCORE_COLUMN)).alias("posts"))
        )
        latest_versions_df = comment_files.get_latest_versions(batch_df.drop("body"))
        self._reports.merge(
            latest_versions_df.join(posts_by_file_df, "file_id", "left"), batch_id
        )

    def result(self) -> DataFrame:
        posts_df = self._reports.read().select("file_id", "run_date", F.inline("posts"))
        return posts_df.select("file_id", "forum", "link", "run_date", SCORE_COLUMN)
