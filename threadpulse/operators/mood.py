"""Sentiment aggregations by thread, forum and keyword."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.significance import fisher_exact
from threadpulse.operators.listings import POST_KEY
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.operators.sentiment import SCORE_COLUMN, score_texts
from threadpulse.settings import DEFAULT_SETTINGS, Settings


def score_comments(
    comments: DataFrame,
    key_columns: Sequence[str],
    lemmas: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the sentiment ``score`` of each comment's full ``body``, or 0 if it has no words."""
    texts = comments.select(*key_columns, F.col("body").alias("text"))
    scored = score_texts(texts, key_columns, lemmas, lexicon, settings)
    return scored.select(*key_columns, F.coalesce("score", F.lit(0.0)).alias("score"))


def mood_count_aggs(score_column: str) -> list[Column]:
    """Return aggregate expressions that count rows with positive and negative scores."""
    return [
        F.count_if(F.col(score_column) > 0).alias("n_positive"),
        F.count_if(F.col(score_column) < 0).alias("n_negative"),
    ]


def compute_thread_mood(
    comments: DataFrame,
    lemmas: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate comment sentiment per post, including the position of the top-scoring comment."""
    return (
        score_comments(comments, [*POST_KEY, "pos"], lemmas, lexicon, settings)
        .groupBy(*POST_KEY)
        .agg(
            F.count("*").alias("n_comments"),
            *mood_count_aggs("score"),
            F.sum("score").alias("total_score"),
            _argmax_lowest_id("pos", "score").alias("best_pos"),
            F.max("score").alias("best_score"),
        )
    )


def compute_forum_positivity(scored_posts: DataFrame) -> DataFrame:
    """Compute each forum's daily and rolling 7-day share of positive posts."""
    daily_stats = scored_posts.groupBy("run_date", "forum").agg(
        F.count("*").alias("n_posts"),
        F.count(SCORE_COLUMN).alias("n_scored"),
        F.count_if(F.col(SCORE_COLUMN) > 0).alias("n_positive"),
        F.avg(SCORE_COLUMN).alias("mean_score"),
    )
    week_window = (
        Window.partitionBy("forum").orderBy(F.unix_date("run_date")).rangeBetween(-6, 0)
    )
    return daily_stats.select(
        "*",
        (F.col("n_positive") / F.col("n_posts")).alias("positive_share"),
        (
            F.sum("n_positive").over(week_window) / F.sum("n_posts").over(week_window)
        ).alias("week_share"),
    )


def detect_mood_shifts(scored_posts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Test whether each forum's daily share of positive posts differs from the preceding 7 days.

    ``p_value`` comes from Fisher's exact test, so a few posts in a small forum do not cause an alert.
    ``shift`` is 'up' or 'down' if ``p_value`` is below ``alpha``, and null otherwise.
    """
    prior_week_window = (
        Window.partitionBy("forum")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-7, -1)
    )
    n_posts = F.col("n_posts")
    n_positive = F.col("n_positive")
    prior_n = F.col("prior_n")
    prior_positive = F.col("prior_positive")
    direction = F.expr("if(positive_share > prior_share, 'up', 'down')")
    return (
        compute_forum_positivity(scored_posts)
        .withColumns(
            {
                "prior_n": F.sum(n_posts).over(prior_week_window),
                "prior_positive": F.sum(n_positive).over(prior_week_window),
            }
        )
        .filter(prior_n.isNotNull())
        .withColumn("prior_share", prior_positive / prior_n)
        .withColumn(
            "p_value", fisher_exact(n_positive, n_posts, prior_positive, prior_n)
        )
        .withColumn("shift", F.when(F.round("p_value", 9) < alpha, direction))
        .select(
            "run_date",
            "forum",
            n_posts,
            "positive_share",
            "prior_share",
            "p_value",
            "shift",
        )
    )


def build_keyword_profiles(scored_posts: DataFrame) -> DataFrame:
    """Aggregate post and forum counts, date range and sentiment statistics per keyword."""
    return (
        scored_posts.withColumn("keyword", F.explode("keywords"))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_posts"),
            *mood_count_aggs(SCORE_COLUMN),
            F.avg(SCORE_COLUMN).alias("mean_score"),
            F.count_distinct("forum").alias("n_forums"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            _argmax_lowest_id("post_id", SCORE_COLUMN).alias("best_post_id"),
        )
    )


def get_most_commented_posts(positive_posts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top posts per day and forum by listed comment count, with their ``rank``."""
    sort_order = [F.desc_nulls_last("shown_comments"), F.desc(SCORE_COLUMN), "link"]
    return top_n_per_group(positive_posts, ["run_date", "forum"], sort_order, top_n)


def _argmax_lowest_id(id_column: str, score_column: str) -> Column:
    return F.min(F.struct(-F.col(score_column), id_column))[id_column]
