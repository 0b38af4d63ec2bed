"""Sentiment queries for posts, threads, forums and keywords, and scoring quality evaluation."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import evaluation, mood, sentiment
from threadpulse.operators.comments import get_latest_comments
from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.operators.sentiment import SCORE_COLUMN
from threadpulse.plans.insight import find_positive_listed_posts
from threadpulse.queries.crawl import post_comment_texts
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.text_files import recover_records
from threadpulse.stages import build_annotation_pipeline
from threadpulse.storage import make_scratch_path


def score_keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword sentiment score and label for each on-site post."""
    label = sentiment.sentiment_label(F.col(SCORE_COLUMN)).alias("sentiment")
    return _compute_post_scores(spark, data_dir).select("post_id", SCORE_COLUMN, label)


def keyword_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each post's sentiment score into per-word contributions."""
    data = DataFolder(spark, data_dir)
    word_polarity = sentiment.compute_keyword_polarity(
        data.table("post_texts"), data.dictionaries, data.settings
    )
    return word_polarity.select(
        "post_id",
        "rank",
        "word_pos",
        "word",
        "lemma",
        "label",
        "factor",
        "contribution",
    )


def annotate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate posts with sentences, tokens, lemmas, keywords and sentiment via a saved pipeline."""
    data = DataFolder(spark, data_dir)
    model_path = make_scratch_path(spark, "chain")
    posts = data.table("post_texts").select("post_id", "link", "text")
    build_annotation_pipeline(data.dictionaries, data.settings).save(model_path)
    return PipelineModel.load(model_path).transform(posts).drop("text")


def first_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stricter report, containing only posts whose top-ranked keyword is positive."""
    positive_posts = _compute_post_scores(spark, data_dir).filter(
        "first_keyword_score > 0"
    )
    return positive_posts.select(
        "post_id",
        "run_date",
        "link",
        F.get("keywords", 0).alias("first_keyword"),
        F.col("first_keyword_score").alias(SCORE_COLUMN),
        F.col(SCORE_COLUMN).alias("all_keywords_score"),
    )


def full_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each post's full text instead of its keywords."""
    data = DataFolder(spark, data_dir)
    texts = repartition_if_small(data.table("post_texts"))
    return sentiment.score_texts(
        texts, ["post_id"], data.lemmas, data.lexicon, data.settings
    )


def thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment per thread and identify its most positive comment."""
    data = DataFolder(spark, data_dir)
    comments = get_latest_comments(data.table("post_comments"))
    return mood.compute_thread_mood(comments, data.lemmas, data.lexicon, data.settings)


def forum_daily_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forum's share of positive posts, daily and over a rolling 7-day window."""
    return mood.compute_forum_positivity(_compute_post_scores(spark, data_dir))


def forum_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a forum's daily positive share differs significantly from the previous week."""
    return mood.detect_mood_shifts(_compute_post_scores(spark, data_dir))


def keyword_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, forum counts and post sentiment scores per keyword."""
    return mood.build_keyword_profiles(_compute_post_scores(spark, data_dir))


def top_attention_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive posts by comment count, per forum and day."""
    data = DataFolder(spark, data_dir)
    tables = data.tables("post_links", "post_comments", "forums")
    positive_posts = find_positive_listed_posts(
        *tables, data.dictionaries, data.settings
    )
    return mood.get_most_commented_posts(positive_posts).select(
        "run_date", "forum", "rank", "link", "shown_comments", SCORE_COLUMN, "keywords"
    )


def evaluate_score_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-k keyword (k = 1 to 7) and full-text scoring against ground-truth labels."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_variants(
        data.table("post_texts"), data.dictionaries, data.settings
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in keywords that are missing from the lexicon, and count the affected posts."""
    data = DataFolder(spark, data_dir)
    return evaluation.find_lexicon_gaps(
        data.table("post_texts"), data.dictionaries, data.settings
    )


def truncation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify posts that are wrongly reported or missed when naive parsing truncates unquoted text."""
    data = DataFolder(spark, data_dir)
    records = recover_records(data.table("text_lines"), data.settings)
    site_records = sentiment.site_posts(records, data.settings)
    return evaluation.evaluate_truncation_impact(
        site_records, data.dictionaries, data.settings
    )


def comment_depth_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts the report would lose and gain if fewer comments per post were crawled."""
    data = DataFolder(spark, data_dir)
    posts = sentiment.site_posts(post_comment_texts(spark, data_dir), data.settings)
    return evaluation.evaluate_depth_impact(posts, data.dictionaries, data.settings)


def _compute_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    posts = sentiment.site_posts(data.table("post_texts"), data.settings)
    return sentiment.score_posts(posts, data.dictionaries, data.settings)
