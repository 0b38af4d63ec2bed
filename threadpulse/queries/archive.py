"""Queries over the reports published by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import archive
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.reports import parse_report_lines


def read_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published reports into one typed table, with malformed scores as null."""
    return parse_report_lines(DataFolder(spark, data_dir).table("report_lines"))


def audit_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the published reports for each run date."""
    data_folder = DataFolder(spark, data_dir)
    return archive.audit_reports(
        data_folder.table("report_lines"), data_folder.settings
    )


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 highest-scoring entries across all published reports."""
    return archive.get_top_entries(read_report_archive(spark, data_dir))


def reported_link_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that appeared in the reports on consecutive days."""
    return archive.find_link_streaks(read_report_archive(spark, data_dir))
