"""Queries that read, validate and write the files exchanged between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators.calendar import get_run_dates, with_run_date_from_file_name
from threadpulse.operators.comments import with_comments
from threadpulse.operators.listings import get_posts_to_crawl, pivot_links
from threadpulse.sources import comment_files, link_sheets, text_files
from threadpulse.sources.data_folder import DataFolder
from threadpulse.storage import materialize, make_scratch_path

POSTS_PER_LISTING_PAGE = 25


def read_link_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input link sheets into one row per link."""
    return link_sheets.parse_sheet_lines(
        DataFolder(spark, data_dir).table("link_lines")
    )


def links_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot links to one row per listing page, write one sheet per day, and return the rows."""
    links = DataFolder(spark, data_dir).table("post_links")
    pivoted_links = materialize(pivot_links(links, POSTS_PER_LISTING_PAGE))
    sheets = link_sheets.banded_sheets(
        make_scratch_path(spark, "sheets"), POSTS_PER_LISTING_PAGE
    )
    sheets.replace(pivoted_links, get_run_dates(links))
    return pivoted_links


def flatten_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten comment files to one row per comment, plus one for each empty post or forum."""
    return comment_files.file_comments(
        DataFolder(spark, data_dir).table("comment_files")
    )


def build_comment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the crawled comments as one nested JSON document per forum and day."""
    data = DataFolder(spark, data_dir)
    links, forums, comments = data.tables("post_links", "forums", "post_comments")
    run_dates = get_run_dates(links)
    posts = materialize(
        with_comments(get_posts_to_crawl(links, forums), comments, data.settings)
    )
    comment_files.write_documents(
        posts, forums, run_dates, make_scratch_path(spark, "documents")
    )
    return comment_files.build_forum_documents(posts, forums, run_dates)


def audit_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each comment file as ok, superseded or invalid, and quarantine invalid files."""
    files = DataFolder(spark, data_dir).table("comment_files")
    run_dates = get_run_dates(with_run_date_from_file_name(files))
    output_path = make_scratch_path(spark, "audit")
    comment_files.quarantine_files(
        comment_files.find_invalid_files(files), run_dates, output_path
    )
    return comment_files.audit_files(files)


def read_unquoted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unquoted text files line by line, truncating each text at its first comma."""
    data = DataFolder(spark, data_dir)
    return text_files.parse_unquoted_lines(data.table("text_lines"), data.settings)


def recover_unquoted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the full, untruncated texts from the unquoted text files."""
    lines = DataFolder(spark, data_dir).table("text_lines")
    return text_files.recover_records(lines).drop("cut_text")


def text_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the post texts to CSV and read them back."""
    output_path = make_scratch_path(spark, "export")
    text_files.export_texts(
        DataFolder(spark, data_dir).table("post_texts"), output_path
    )
    return text_files.read_exported_texts(spark, output_path)


def load_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lemma dictionary as a lookup table from word form to lemma."""
    return DataFolder(spark, data_dir).lemmas


def load_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sentiment lexicon as a lookup table from word to label."""
    return DataFolder(spark, data_dir).lexicon
