"""Approximate counts and quantiles computed from sketches, with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.operators import sketches
from threadpulse.operators.comments import get_capture_texts
from threadpulse.operators.listings import get_eligible_links
from threadpulse.plans.vocabulary import write_daily_sketches, sketch_table
from threadpulse.sources.data_folder import DataFolder
from threadpulse.storage import make_scratch_path


def approx_forum_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term and post counts per forum from persisted daily sketches."""
    comments, stop_words = DataFolder(spark, data_dir).tables(
        "post_comments", "stop_words"
    )
    output_path = make_scratch_path(spark, "vocabulary")
    write_daily_sketches(comments, stop_words, output_path)
    return sketches.estimate_vocabulary_sizes(sketch_table(output_path).read(spark))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams and trigrams across all comments."""
    comments, stop_words = DataFolder(spark, data_dir).tables(
        "post_comments", "stop_words"
    )
    return sketches.find_frequent_phrases(get_capture_texts(comments), stop_words)


def approx_attention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the comment count per post for each forum."""
    links, forums = DataFolder(spark, data_dir).tables("post_links", "forums")
    return sketches.estimate_comment_count_quantiles(get_eligible_links(links, forums))
