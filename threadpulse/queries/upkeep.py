"""Data quality checks for the crawl, the forum list and the dictionaries."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import upkeep
from threadpulse.sources.data_folder import DataFolder


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unfetched, truncated and error pages per day, for listings and threads."""
    return upkeep.compute_crawl_health(
        DataFolder(spark, data_dir).table("fetched_pages")
    )


def stock_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate replies that recur verbatim in many posts' top comments and bias keywords."""
    data = DataFolder(spark, data_dir)
    return upkeep.find_boilerplate_replies(data.table("post_comments"), data.settings)


def forum_list_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend inactive followed forums to drop, and others with enough comments to follow."""
    return upkeep.recommend_forum_list_changes(
        *DataFolder(spark, data_dir).tables("post_links", "forums")
    )


def audit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lemma and sentiment dictionary line is used, and if not, why."""
    data = DataFolder(spark, data_dir)
    return upkeep.audit_dictionaries(*data.tables("lemma_lines", "sentiment_lines"))
