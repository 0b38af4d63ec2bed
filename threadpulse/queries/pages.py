"""Queries that extract data from fetched HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.links import shown_comments
from threadpulse.operators import pages
from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.link_sheets import parse_sheet_lines


def thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first paragraph of every top-level comment on the fetched thread pages."""
    data = DataFolder(spark, data_dir)
    return pages.extract_thread_comments(data.table("fetched_pages"), data.settings)


def thread_reply_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every comment and reply on the thread pages, with its parent and reply count."""
    data = DataFolder(spark, data_dir)
    return pages.extract_reply_trees(data.table("fetched_pages"), data.settings)


def thread_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the comments in each day's thread pages, to detect layout changes."""
    data = DataFolder(spark, data_dir)
    return pages.detect_thread_layouts(data.table("fetched_pages"), data.settings)


def listing_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract post links from the listing pages, each with its displayed comment count."""
    data = DataFolder(spark, data_dir)
    links = pages.extract_listing_links(
        *data.tables("fetched_pages", "forums"), data.settings
    )
    return links.withColumn("shown_comments", shown_comments(F.col("caption")))


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing and thread pages that an interrupted crawl has yet to fetch."""
    data = DataFolder(spark, data_dir)
    fetched_pages, forums, link_lines = data.tables(
        "fetched_pages", "forums", "link_lines"
    )
    return pages.find_pending_fetches(
        fetched_pages, forums, parse_sheet_lines(link_lines), data.settings
    )


def web_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and text of every anchor on arbitrary web pages."""
    return pages.extract_links(_read_web_pages(spark, data_dir))


def web_page_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paragraphs of arbitrary web pages in document order."""
    return pages.page_paragraphs(_read_web_pages(spark, data_dir))


def _read_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        DataFolder(spark, data_dir).table("pages").select("page_id", "html")
    )
