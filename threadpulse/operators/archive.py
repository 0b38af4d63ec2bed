"""Queries over the archive of published reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions import links
from threadpulse.operators.calendar import with_run_date_from_file_name
from threadpulse.operators.sentiment import SCORE_COLUMN
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.reports import REPORT_COLUMNS, parse_report_lines


def audit_reports(lines: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count violations of each report validation rule per run date and add a ``passed`` flag."""
    has_header = (F.col("line_no") == 1) & (F.col("line") == ",".join(REPORT_COLUMNS))
    file_stats = (
        with_run_date_from_file_name(
            lines.groupBy("file_name").agg(F.bool_or(has_header).alias("has_header"))
        )
        .filter(F.col("run_date").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(~F.col("has_header")).alias("n_bad_header"),
        )
    )
    link = F.col("link")
    is_thread = (
        links.is_internal_link(link, settings)
        & link.contains(links.POST_PATH)
        & links.is_thread_url(link)
    )
    row_stats = (
        parse_report_lines(lines)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if(is_thread)).alias("n_bad_link"),
            (F.count("*") - F.count_if(F.col(SCORE_COLUMN) > 0)).alias("n_bad_score"),
            (F.count(link) - F.count_distinct(link)).alias("n_repeated"),
        )
    )
    return (
        file_stats.join(row_stats, "run_date", "left")
        .fillna(0)
        .withColumn(
            "passed", F.expr("n_bad_header + n_bad_link + n_bad_score + n_repeated = 0")
        )
    )


def get_reported_links(archive: DataFrame) -> DataFrame:
    """Deduplicate valid report entries by run date and link, keeping the highest score."""
    valid_df = archive.filter(F.col("link").isNotNull() & (F.col(SCORE_COLUMN) > 0))
    return valid_df.groupBy("run_date", "link").agg(
        F.max(SCORE_COLUMN).alias(SCORE_COLUMN)
    )


def get_top_entries(archive: DataFrame, count: int = 200) -> DataFrame:
    """Return the top-scoring entries across all reports with their ``rank``, newest first on ties."""
    sort_cols = [F.desc(SCORE_COLUMN), F.desc("run_date"), F.asc("link")]
    top_entries = get_reported_links(archive).orderBy(*sort_cols).limit(count)
    return top_entries.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank"), "*"
    )


def find_link_streaks(archive: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a link was reported."""
    row_num = F.row_number().over(Window.partitionBy("link").orderBy("run_date"))
    return (
        get_reported_links(archive)
        .withColumn("streak", F.unix_date("run_date") - row_num)
        .groupBy("link", "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.max(SCORE_COLUMN).alias("best_score"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("streak")
    )
