"""Keyword trend, forecast and co-occurrence queries across all posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import graphs, trends
from threadpulse.operators.keywords import extract_keyword_mentions
from threadpulse.queries.keywords import top_keywords
from threadpulse.sources.data_folder import DataFolder

# Minimum overlap coefficient for two keywords to share a topic: at least half the posts with the
# rarer keyword must also have the other.
STRONG_OVERLAP = 0.5


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 keywords by lift over the previous week."""
    return trends.find_trending_keywords(
        _compute_keyword_mentions(DataFolder(spark, data_dir))
    )


def forum_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forum's top 10 keywords by TF-IDF, treating forums as documents."""
    data = DataFolder(spark, data_dir)
    return trends.find_distinctive_keywords(
        _compute_keyword_mentions(data), data.table("post_texts")
    )


def keyword_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each keyword's next-day share of posts by linear regression on its daily shares."""
    data = DataFolder(spark, data_dir)
    return trends.forecast_shares(
        _compute_keyword_mentions(data), data.table("post_texts")
    )


def keyword_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last day, comparing its error with two naive baselines."""
    data = DataFolder(spark, data_dir)
    return trends.backtest_forecast(
        _compute_keyword_mentions(data), data.table("post_texts")
    )


def keyword_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's origin forum and the mean lag in days until it reached other forums."""
    return trends.compute_keyword_spread(
        _compute_keyword_mentions(DataFolder(spark, data_dir))
    )


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in posts, with their overlap coefficient."""
    return trends.find_cooccurring_keywords(top_keywords(spark, data_dir))


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keywords into topics using connected components over strongly overlapping pairs."""
    strong_pairs = keyword_pairs(spark, data_dir).filter(
        F.col("overlap") >= STRONG_OVERLAP
    )
    components = graphs.connected_components(
        strong_pairs.selectExpr("keyword_a AS a", "keyword_b AS b")
    )
    return components.toDF("keyword", "topic", "topic_size")


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's weighted PageRank in the co-occurrence graph."""
    pairs = keyword_pairs(spark, data_dir)
    edges = pairs.selectExpr("keyword_a AS a", "keyword_b AS b", "n_both AS weight")
    return graphs.page_rank(edges).withColumnRenamed("node", "keyword")


def _compute_keyword_mentions(data: DataFolder) -> DataFrame:
    return extract_keyword_mentions(
        *data.tables("post_texts", "stop_words"), data.settings
    )
