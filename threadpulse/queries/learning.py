"""Supervised and unsupervised learning queries over posts."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.learning import lexicon, synonyms, topics, verdicts
from threadpulse.operators.comments import get_distinct_texts
from threadpulse.queries.keywords import top_keywords
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.dictionaries import write_lexicon
from threadpulse.storage import materialize, make_scratch_path


def learned_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on verdict labels and predict on the most recent dates."""
    posts = DataFolder(spark, data_dir).table("post_texts")
    return verdicts.train_and_evaluate(posts, make_scratch_path(spark, "verdict-model"))


def learned_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from verdict labels and write them as a sentiment lexicon."""
    data = DataFolder(spark, data_dir)
    posts, stop_words = data.tables("post_texts", "stop_words")
    learned_lexicon = materialize(
        lexicon.learn_lexicon_from_verdicts(posts, stop_words, data.lemmas)
    )
    write_lexicon(
        lexicon.to_sentiment_lexicon(learned_lexicon),
        make_scratch_path(spark, "lexicon"),
    )
    return learned_lexicon


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer polarities for unlabelled words by label propagation between adjacent words."""
    data = DataFolder(spark, data_dir)
    return lexicon.propagate_sentiment_labels(
        data.table("post_texts"), data.dictionaries
    )


def post_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all posts and return each topic's top terms and daily share."""
    return topics.fit_daily_topics(
        *DataFolder(spark, data_dir).tables("post_texts", "stop_words")
    )


def learned_keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group synonymous post keywords using context vectors built from the comments."""
    comments, stop_words = DataFolder(spark, data_dir).tables(
        "post_comments", "stop_words"
    )
    context_vectors = synonyms.build_context_vectors(
        get_distinct_texts(comments), stop_words
    )
    return synonyms.canonicalize_keywords(
        top_keywords(spark, data_dir), synonyms.find_nearest_synonyms(context_vectors)
    )
