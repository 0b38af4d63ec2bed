"""Queries for keyword extraction and its intermediate steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import keywords, tokens, yake
from threadpulse.operators.annotations import annotate_keywords, extract_key_sentences
from threadpulse.operators.comments import get_latest_comments
from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.operators.sentiment import site_posts
from threadpulse.operators.thread_keywords import thread_keywords
from threadpulse.sources.data_folder import DataFolder


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post's text into the numbered sentences used for keyword scoring."""
    return tokens.split_sentences(_read_post_texts(spark, data_dir)).drop("n_sentences")


def natural_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts and prose posts into numbered sentences at natural sentence boundaries."""
    return tokens.split_natural_sentences(
        repartition_if_small(_read_all_post_texts(DataFolder(spark, data_dir)))
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence and flag content tokens (neither stop words nor numbers)."""
    stop_words = DataFolder(spark, data_dir).table("stop_words")
    flagged_tokens = tokens.mark_content(
        tokens.tokenize(_read_post_texts(spark, data_dir)), stop_words
    )
    return flagged_tokens.select(
        "post_id", "sent_id", "pos", "chunk_id", "token", "term", "is_content"
    )


def context_char_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize on whitespace, which keeps contractions, decimals and URLs intact."""
    return tokens.split_at_context_chars(_read_post_texts(spark, data_dir))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency, casing and position statistics for each content term in a post."""
    return _compute_term_statistics(spark, data_dir).select(
        "post_id",
        "term",
        "tf",
        "tf_acronym",
        "tf_capital",
        "term_sentences",
        "median_sent",
    )


def post_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentence, token and term counts and term frequency statistics for each post."""
    return keywords.compute_term_totals(
        *DataFolder(spark, data_dir).tables("post_texts", "stop_words")
    )


def term_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct left and right neighbours of each content term in a post."""
    return _compute_term_statistics(spark, data_dir).select(
        "post_id", "term", "n_left", "distinct_left", "n_right", "distinct_right"
    )


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YAKE features and scores per post and content term; lower scores rank higher."""
    return _compute_term_statistics(spark, data_dir).select(
        "post_id", "term", *yake.FEATURES, "score"
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's candidate phrases of one to three words, with their scores."""
    data = DataFolder(spark, data_dir)
    posts, stop_words = data.tables("post_texts", "stop_words")
    candidates = keywords.extract_keyword_candidates(posts, stop_words, data.settings)
    return candidates.select(
        "post_id", "keyword", "tf", "first_sent", "first_pos", "score"
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven candidate phrases for each post, with their ranks."""
    data = DataFolder(spark, data_dir)
    return keywords.extract_top_keywords(
        *data.tables("post_texts", "stop_words"), data.settings
    )


def natural_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract top keywords from natural sentences, preserving contractions, decimals and URLs."""
    data = DataFolder(spark, data_dir)
    settings = replace(data.settings, tokenization="natural")
    return keywords.extract_top_keywords(
        _read_all_post_texts(data), data.table("stop_words"), settings
    )


def distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to seven keywords per post, dropping near-duplicates of higher-ranked ones."""
    data = DataFolder(spark, data_dir)
    return keywords.distinct_keywords(
        *data.tables("post_texts", "stop_words"), data.settings
    )


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each on-site post's keywords as an array and as a string, plus its top keyword."""
    data = DataFolder(spark, data_dir)
    posts = site_posts(data.table("post_texts"), data.settings)
    return keywords.with_keywords(
        posts, data.table("stop_words"), data.settings
    ).select(
        "post_id",
        "link",
        "keywords",
        keywords.keyword_string(F.col("keywords")).alias("keyword_string"),
        F.get("keywords", 0).alias("first_keyword"),
    )


def keyword_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character offsets of every keyword occurrence in each post, for highlighting."""
    data = DataFolder(spark, data_dir)
    return annotate_keywords(*data.tables("post_texts", "stop_words"), data.settings)


def post_key_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence with the most keywords in each post, for use as a report snippet."""
    data = DataFolder(spark, data_dir)
    return extract_key_sentences(
        *data.tables("post_texts", "stop_words"), data.settings
    )


def whole_thread_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from all comments in each thread, rather than only the first eight."""
    data = DataFolder(spark, data_dir)
    comments = get_latest_comments(data.table("post_comments"))
    return thread_keywords(comments, data.table("stop_words"), data.settings)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from multilingual documents using per-language stop words."""
    data = DataFolder(spark, data_dir)
    documents = data.table("documents").withColumnRenamed("doc_id", "post_id")
    stop_words = keywords.build_stop_words_by_language(
        documents, data.table("stop_words")
    )
    ranked_keywords = keywords.extract_top_keywords(
        documents, stop_words, data.settings
    )
    return ranked_keywords.withColumnRenamed("post_id", "doc_id")


def _read_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        DataFolder(spark, data_dir).table("post_texts").select("post_id", "text")
    )


def _read_all_post_texts(data: DataFolder) -> DataFrame:
    posts = data.table("post_texts").select("post_id", "text")
    return posts.union(data.table("prose_posts")) if data.has("prose_posts") else posts


def _compute_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.compute_term_features(
        *DataFolder(spark, data_dir).tables("post_texts", "stop_words")
    )
