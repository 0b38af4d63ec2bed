"""Queries over the tables of listed links and captured comments."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import comments, listings
from threadpulse.sources.data_folder import DataFolder


def eligible_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated post links from followed forums, excluding user pages."""
    return listings.get_eligible_links(
        *DataFolder(spark, data_dir).tables("post_links", "forums")
    )


def forum_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of links for each followed forum and run date."""
    return listings.build_link_lists(
        *DataFolder(spark, data_dir).tables("post_links", "forums")
    )


def number_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive row IDs to all posts in crawl order."""
    return listings.assign_post_row_ids(
        *DataFolder(spark, data_dir).tables("post_links", "forums")
    )


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight comments of each post by position, skipping missing ones."""
    data_folder = DataFolder(spark, data_dir)
    return comments.get_top_comments(
        data_folder.table("post_comments"), data_folder.settings
    )


def comment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first missing comment position and the count lost by truncating there."""
    data_folder = DataFolder(spark, data_dir)
    return comments.find_comment_gaps(
        data_folder.table("post_comments"), data_folder.settings
    )


def top_comment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's top comments with those from its previous crawl."""
    data_folder = DataFolder(spark, data_dir)
    return comments.top_comment_churn(
        data_folder.table("post_comments"), data_folder.settings
    )


def post_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed post with its first comments and their concatenated text."""
    data_folder = DataFolder(spark, data_dir)
    entries, forums, captures = data_folder.tables(
        "post_links", "forums", "post_comments"
    )
    posts = listings.get_posts_to_crawl(entries, forums).drop("first_pos")
    return comments.with_text(
        comments.with_comments(posts, captures, data_folder.settings)
    )


def harvest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post and comment counts per forum and day, per day, and overall."""
    return comments.harvest_totals(post_comment_texts(spark, data_dir))
