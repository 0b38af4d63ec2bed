"""Insight jobs: extract keywords from comments, score sentiment, and publish daily reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators.calendar import (
    resolve_run_dates,
    filter_by_run_dates,
    with_run_date_from_file_name,
)
from threadpulse.operators.comments import with_comments, with_text
from threadpulse.operators.keywords import with_post_id
from threadpulse.operators.listings import POST_KEY, get_eligible_links
from threadpulse.operators.sentiment import SCORE_COLUMN, positive_posts, site_posts
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.comment_files import (
    VERSION_COLUMNS,
    parse_files_for_days,
    quarantine_files,
    read_document_posts,
    find_undated_files,
)
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.reports import get_daily_reports_dataset
from threadpulse.sources.text_files import get_daily_texts_dataset
from threadpulse.storage import materialize


def save_texts(posts: DataFrame, output_dir: str, dates: Sequence[date]) -> DataFrame:
    """Concatenate each post's ``comments``, write the texts, and return them with a ``post_id``."""
    texts = with_post_id(with_text(posts).drop("comments"))
    get_daily_texts_dataset(output_dir).replace(texts, dates)
    return texts


def prepare_texts(
    files: DataFrame, output_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Like `save_texts`, but for raw comment files. Invalid files are quarantined."""
    parsed = with_post_id(
        with_text(parse_files_for_days(files, dates)).drop("comments")
    )
    invalid_files = parsed.filter("NOT is_valid").unionByName(
        find_undated_files(files), allowMissingColumns=True
    )
    quarantine_files(invalid_files, dates, output_dir)
    posts = parsed.filter("link IS NOT NULL")
    get_daily_texts_dataset(output_dir).replace(posts, dates)
    return posts.select("file_id", "forum", "link", "run_date", "text", "post_id")


def publish_reports(
    posts: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    dates: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the posts, publish the positive ones as daily reports, and return the report rows.

    A date with no positive posts gets a header-only report.
    """
    positive_df = positive_posts(
        filter_by_run_dates(posts, dates), dictionaries, settings
    )
    report = materialize(positive_df.select(*posts.drop("text").columns, SCORE_COLUMN))
    get_daily_reports_dataset(output_dir).replace(report, dates)
    return report


def run_insight(
    files: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    run_dates: Sequence[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish reports for ``run_dates`` or all dates in ``files``, and return the report rows.

    Every step overwrites whole daily partitions, so a failed or interrupted run is safe to retry.
    """
    dates = resolve_run_dates(
        with_run_date_from_file_name(files), run_dates, "comment files"
    )
    texts = prepare_texts(files, output_dir, dates)
    return publish_reports(texts, dictionaries, output_dir, dates, settings).drop(
        "post_id"
    )


def publish_harvested_reports(
    spark: SparkSession,
    dictionaries: Dictionaries,
    output_dir: str,
    dates: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Publish reports from the comment documents that the harvest job wrote to ``output_dir``.

    Documents must exist for every date. Also writes the report rows to `report_table`.
    """
    posts = read_document_posts(spark, dates, output_dir).withColumn(
        "n_comments", F.size("comments")
    )
    rows = publish_reports(
        save_texts(posts, output_dir, dates), dictionaries, output_dir, dates, settings
    )
    report_table(output_dir).replace(rows, dates)


def publish_latest_report(
    files: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Call `run_insight` for the run date of the most recently written file.

    The date is taken from the file because the current date may have rolled over at midnight.
    """
    dated_files = with_run_date_from_file_name(files).filter(
        F.col("run_date").isNotNull()
    )
    (run_date,) = dated_files.agg(
        F.max_by("run_date", F.struct(*VERSION_COLUMNS))
    ).first()
    return run_insight(
        files, dictionaries, output_dir, [run_date] if run_date else [], settings
    )


def find_positive_listed_posts(
    entries: DataFrame,
    captures: DataFrame,
    forums: DataFrame,
    dictionaries: Dictionaries,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the posts with a positive score, given listing entries and captured comments."""
    listed_posts = site_posts(get_eligible_links(entries, forums), settings).drop(
        "pos", "post_code"
    )
    texts = (
        with_text(with_comments(listed_posts, captures, settings))
        .withColumn("n_comments", F.size("comments"))
        .drop("comments")
    )
    return positive_posts(with_post_id(texts), dictionaries, settings)


def report_table(output_dir: str) -> DailyPartitionedDataset:
    """Return the typed table of report rows in ``<output_dir>/report_table``."""
    schema = f"forum string, link string, n_comments int, {SCORE_COLUMN} double"
    return DailyPartitionedDataset(f"{output_dir}/report_table", "parquet", schema)


def build_report_from_tables(
    entries: DataFrame,
    captures: DataFrame,
    forums: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    run_dates: Sequence[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Populate `report_table` from the link and comment tables, without intermediate daily files."""
    dates = resolve_run_dates(entries, run_dates, "listed links")
    positive_df = find_positive_listed_posts(
        filter_by_run_dates(entries, dates),
        filter_by_run_dates(captures, dates),
        forums,
        dictionaries,
        settings,
    )
    table = report_table(output_dir)
    table.replace(positive_df, dates)
    return table.read(entries.sparkSession, dates).select(
        *POST_KEY, "n_comments", SCORE_COLUMN
    )
