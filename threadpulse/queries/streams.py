"""Streaming queries, each of which runs a job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.sources.data_folder import DataFolder
from threadpulse.storage import make_scratch_path
from threadpulse.streaming.captures import (
    CaptureIngestJob,
    DeliveryMonitorJob,
    ForumSentimentJob,
    PostTextsJob,
)
from threadpulse.streaming.files import FileReportsJob
from threadpulse.streaming.posts import KeywordTrendsJob, PositivePostsJob
from threadpulse.streaming.visits import VisitCountsJob, union_crawl_events


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each comment capture exactly once into a date-partitioned table."""
    job = CaptureIngestJob(spark, make_scratch_path(spark, "ingest"))
    return job.catch_up(DataFolder(spark, data_dir).stream("post_comments"))


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly counts of delivered, unreadable and late-arriving comments."""
    job = DeliveryMonitorJob(spark, make_scratch_path(spark, "deliveries"))
    return job.catch_up(DataFolder(spark, data_dir).stream("post_comments"))


def stream_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each post's text from comments that may arrive out of order."""
    data = DataFolder(spark, data_dir)
    job = PostTextsJob(spark, make_scratch_path(spark, "post-texts"), data.settings)
    return job.catch_up(data.stream("post_comments"))


def stream_forum_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment counts and sentiment per forum and hour."""
    data = DataFolder(spark, data_dir)
    job = ForumSentimentJob(
        spark,
        make_scratch_path(spark, "mood"),
        data.lemmas,
        data.lexicon,
        data.settings,
    )
    return job.catch_up(data.stream("post_comments"))


def stream_positive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score post texts as they arrive, and publish the positive ones with their keywords."""
    data = DataFolder(spark, data_dir)
    job = PositivePostsJob(
        spark, make_scratch_path(spark, "positive"), data.dictionaries, data.settings
    )
    return job.catch_up(data.stream("post_texts"))


def stream_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords over a 24-hour sliding window to detect trending topics."""
    data = DataFolder(spark, data_dir)
    job = KeywordTrendsJob(
        spark,
        make_scratch_path(spark, "trends"),
        data.table("stop_words"),
        data.settings,
    )
    return job.catch_up(data.stream("post_texts"))


def stream_comment_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the report as comment files arrive, retracting rows from superseded versions."""
    data = DataFolder(spark, data_dir)
    job = FileReportsJob(
        spark,
        make_scratch_path(spark, "file-reports"),
        data.dictionaries,
        data.settings,
    )
    return job.catch_up(data.stream("comment_files"))


def stream_link_comment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments captured for each listed link within an hour after it was seen."""
    data = DataFolder(spark, data_dir)
    events = union_crawl_events(data.stream("post_links"), data.stream("post_comments"))
    return VisitCountsJob(spark, make_scratch_path(spark, "visits")).catch_up(events)
