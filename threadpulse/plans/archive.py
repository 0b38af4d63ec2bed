"""Jobs that import, reprocess and backfill the report archive."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.calendar import get_run_dates, with_run_date_from_file_name
from threadpulse.operators.sentiment import SCORE_COLUMN, positive_posts
from threadpulse.plans import insight
from threadpulse.plans.progress import ProgressTracker
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.reports import parse_report_lines
from threadpulse.storage import staging_scope

log = logging.getLogger(__name__)


def archive_table(output_dir: str) -> DailyPartitionedDataset:
    """Return the table of all reports in ``<output_dir>/archive``.

    The ``origin`` column records which job wrote each partition.
    """
    return DailyPartitionedDataset(
        f"{output_dir}/archive",
        "parquet",
        f"link string, {SCORE_COLUMN} double, origin string",
    )


def import_reports(report_lines: DataFrame, output_dir: str) -> None:
    """Load the rows with a positive score from published report files into `archive_table`."""
    rows = (
        parse_report_lines(report_lines)
        .filter(F.col(SCORE_COLUMN) > 0)
        .withColumn("origin", F.lit("archive"))
    )
    archive_table(output_dir).replace(
        rows, get_published_days(report_lines), keep_empty=False
    )


def rerun_days(
    posts: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rescore ``posts`` and overwrite the partitions for their run dates in `archive_table`."""
    positive_df = positive_posts(posts, dictionaries, settings)
    rows = positive_df.withColumn("origin", F.lit("rerun"))
    archive_table(output_dir).replace(rows, get_run_dates(posts), keep_empty=False)


def get_published_days(report_lines: DataFrame) -> list[date]:
    """Return the run dates that have a report file, including header-only files."""
    return get_run_dates(with_run_date_from_file_name(report_lines))


def backfill(
    files: DataFrame,
    published_dates: Collection[date],
    dictionaries: Dictionaries,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days_per_step: int = 31,
) -> DataFrame:
    """Publish reports for dates that have comment files but are not in ``published_dates``.

    Returns the backfilled rows. Progress is saved after each batch of ``days_per_step`` days, so a
    restart resumes after the last completed batch.
    """
    spark = files.sparkSession
    missing_dates = [
        day
        for day in get_run_dates(with_run_date_from_file_name(files))
        if day not in published_dates
    ]
    schema = f"file_id bigint, forum string, link string, {SCORE_COLUMN} double"
    backfill_table = DailyPartitionedDataset(
        f"{output_dir}/backfilled", "parquet", schema
    )

    progress = ProgressTracker(spark, output_dir, "backfill")
    while batch_dates := progress.unfinished("report", missing_dates)[:days_per_step]:
        log.info("backfilling %d days from %s on", len(batch_dates), batch_dates[0])
        with staging_scope():
            rows = insight.run_insight(
                files, dictionaries, output_dir, batch_dates, settings
            )
            backfill_table.replace(rows, batch_dates)
        progress.finish("report", batch_dates)
    return backfill_table.read(spark, missing_dates).select(
        "file_id", "forum", "link", "run_date", SCORE_COLUMN
    )
