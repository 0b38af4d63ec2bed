"""Suggest sentiment labels for forum-specific slang that standard lexicons do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.evaluation import verdict_count_aggs, filter_labeled_posts
from threadpulse.operators.graphs import propagate_labels
from threadpulse.operators.partitioning import repartition_texts, repartition_if_small
from threadpulse.operators.sentiment import lemmatize
from threadpulse.operators.tokens import extract_content_phrases, extract_content_terms
from threadpulse.sources.dictionaries import Dictionaries


def learn_lexicon_from_verdicts(
    posts: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    min_posts: int = 5,
    min_ratio: int = 3,
) -> DataFrame:
    """Compute each lemma's likelihood ``ratio`` of occurring in liked versus disliked posts.

    Both proportions use add-one (Laplace) smoothing. A lemma gets a ``label`` if it is at least
    ``min_ratio`` times as likely in one class as in the other.
    """
    labeled_posts = filter_labeled_posts(posts).select("post_id", "verdict", "text")
    total_liked, total_disliked = labeled_posts.agg(*verdict_count_aggs()).first()
    # Use decimals so the products stay exact and do not overflow with billions of posts.
    liked_score = (F.col("n_liked") + 1).cast("decimal(18, 0)") * (total_disliked + 2)
    disliked_score = (F.col("n_disliked") + 1).cast("decimal(18, 0)") * (
        total_liked + 2
    )
    label = F.when(liked_score >= min_ratio * disliked_score, "positive").when(
        disliked_score >= min_ratio * liked_score, "negative"
    )
    return (
        lemmatize(
            extract_content_terms(
                repartition_texts(labeled_posts, "post_id"), stop_words
            ),
            lemmas,
            "term",
        )
        .select("post_id", "verdict", "lemma")
        .distinct()
        .groupBy("lemma")
        .agg(*verdict_count_aggs())
        .filter(F.col("n_liked") + F.col("n_disliked") >= min_posts)
        .withColumns(
            {
                "ratio": liked_score.cast("double") / disliked_score.cast("double"),
                "label": label,
            }
        )
    )


def to_sentiment_lexicon(lemma_stats: DataFrame) -> DataFrame:
    """Convert the output of `learn_lexicon_from_verdicts` to a ``(word, label)`` lexicon."""
    return lemma_stats.filter("label IS NOT NULL").selectExpr("lemma AS word", "label")


def extend_lexicon(lexicon: DataFrame, additions: DataFrame) -> DataFrame:
    """Append new words from ``additions`` to a lexicon; existing labels take precedence."""
    return lexicon.unionByName(additions.join(lexicon, "word", "anti"))


def propagate_sentiment_labels(
    posts: DataFrame, dictionaries: Dictionaries, n_iterations: int = 10
) -> DataFrame:
    """Compute the positive and negative mass propagated to each lemma that has no polarity.

    Labels propagate over a lemma co-occurrence graph whose edges are weighted by bigram count.
    """
    bigrams = (
        extract_content_phrases(
            repartition_if_small(posts.select("text")), dictionaries.stop_words, [2]
        )
        .withColumn("first", F.substring_index("phrase", " ", 1))
        .withColumn("second", F.substring_index("phrase", " ", -1))
        .transform(lemmatize, dictionaries.lemmas, "first", "one")
        .transform(lemmatize, dictionaries.lemmas, "second", "other")
    )
    edges = (
        bigrams.filter("one <> other")
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.count("*").alias("weight"))
    )
    seeds = dictionaries.lexicon.filter("label IN ('positive', 'negative')").selectExpr(
        "word AS node",
        "double(label = 'positive') AS positive_mass",
        "double(label = 'negative') AS negative_mass",
    )
    return propagate_labels(edges, seeds, n_iterations).withColumnRenamed(
        "node", "lemma"
    )
