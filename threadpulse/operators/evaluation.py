"""Evaluation metrics and error analysis for sentiment scoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import join_comments
from threadpulse.operators.keywords import with_post_id
from threadpulse.operators.listings import POST_KEY
from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.operators.sentiment import (
    SCORE_COLUMN,
    compute_keyword_polarity,
    score_posts,
    score_texts,
)
from threadpulse.operators.tokens import mark_content
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import Dictionaries


def filter_labeled_posts(posts: DataFrame) -> DataFrame:
    """Return the posts manually labeled as positive (1) or not positive (0)."""
    return posts.filter(F.col("verdict").isin(0, 1))


def verdict_count_aggs() -> list[Column]:
    """Return aggregate expressions that count posts labeled positive and not positive."""
    return [
        F.count_if(F.col("verdict") == 1).alias("n_liked"),
        F.count_if(F.col("verdict") == 0).alias("n_disliked"),
    ]


def compare_variants(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each scoring variant's confusion matrix, precision and recall against the labels.

    The variants are ``top_1`` to ``top_<keyword count>``, which use that many keywords, and
    ``full_text``. Keywords are extracted once for all variants.
    """
    labeled_posts = filter_labeled_posts(posts).select("post_id", "text", "verdict")
    top_k_aggs = {
        f"top_{k}": F.sum(F.when(F.col("rank") <= k, F.col("contribution")))
        for k in range(1, settings.keyword_count + 1)
    }
    keyword_scores = (
        compute_keyword_polarity(labeled_posts, dictionaries, settings)
        .groupBy("post_id")
        .agg(*(score.alias(variant) for variant, score in top_k_aggs.items()))
    )
    text_scores = score_texts(
        repartition_if_small(labeled_posts),
        ["post_id", "verdict"],
        dictionaries.lemmas,
        dictionaries.lexicon,
        settings,
    ).withColumnRenamed("score", "full_text")

    def confusion_matrix_sql(variant: str) -> str:
        is_positive = f"(coalesce({variant}, 0) > 0)"
        return f"""struct(
            '{variant}' AS variant,
            count_if({is_positive} AND verdict = 1) AS tp,
            count_if({is_positive} AND verdict = 0) AS fp,
            count_if(NOT {is_positive} AND verdict = 1) AS fn,
            count_if(NOT {is_positive} AND verdict = 0) AS tn)"""

    matrices_sql = ", ".join(
        confusion_matrix_sql(variant) for variant in [*top_k_aggs, "full_text"]
    )
    return (
        text_scores.join(keyword_scores, "post_id", "left")
        .agg(F.expr(f"array({matrices_sql}) AS tables"))
        .select(F.inline_outer("tables"))
        .withColumn("precision", F.expr("try_divide(tp, tp + fp)"))
        .withColumn("recall", F.expr("try_divide(tp, tp + fn)"))
    )


def find_lexicon_gaps(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find keyword lemmas missing from the sentiment lexicon and count the affected posts.

    ``n_unscored_posts`` counts the affected posts whose keywords contain no word with a polarity.
    """
    has_polarity = F.col("label").isin("positive", "negative")
    words = (
        compute_keyword_polarity(posts, dictionaries, settings)
        .withColumn(
            "is_unscored",
            F.count_if(has_polarity).over(Window.partitionBy("post_id")) == 0,
        )
        .withColumnRenamed("word", "term")
    )
    unknown_words = mark_content(words, dictionaries.stop_words).filter(
        "label IS NULL AND is_content"
    )
    is_first = (
        F.row_number().over(Window.partitionBy("post_id", "lemma").orderBy("term")) == 1
    )
    return (
        unknown_words.withColumn("is_first", is_first)
        .groupBy("lemma")
        .agg(
            F.count_if("is_first").alias("n_posts"),
            F.count("*").alias("n_occurrences"),
            F.count_if(F.col("is_first") & F.col("is_unscored")).alias(
                "n_unscored_posts"
            ),
            F.sort_array(F.collect_set("term")).alias("forms"),
        )
    )


def evaluate_truncation_impact(
    records: DataFrame,
    dictionaries: Dictionaries,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each record's ``text`` and ``cut_text`` to measure how truncation affects the report.

    ``outcome`` is 'both' or 'neither' if the two agree, 'missed' if only the full text is
    positive, and 'spurious' if only the truncated text is.
    """
    record_key = ["file_name", "line_no", "link"]
    texts = with_post_id(
        records.unpivot(record_key, ["text", "cut_text"], "version", "text")
    )
    score = F.col(SCORE_COLUMN)
    is_truncated = F.col("version") == "cut_text"
    full_positive = F.col("full_score") > 0
    truncated_positive = F.col("cut_score") > 0
    outcome = (
        F.when(full_positive & truncated_positive, "both")
        .when(full_positive, "missed")
        .when(truncated_positive, "spurious")
    )
    return (
        score_posts(texts, dictionaries, settings)
        .groupBy(*record_key)
        .agg(
            F.max(F.when(~is_truncated, score)).alias("full_score"),
            F.max(F.when(is_truncated, score)).alias("cut_score"),
        )
        .withColumn("outcome", outcome.otherwise("neither"))
    )


def evaluate_depth_impact(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how the report changes when only each post's first 1, 2, 4, ... ``comments`` are read.

    For each ``depth``, ``n_reported`` counts the reported posts, and ``n_missed`` and ``n_spurious``
    count false negatives and false positives relative to the configured depth. A short post is
    scored only once for all depths that produce the same text.
    """
    baseline_depth = settings.comments_per_post
    depths = sorted(
        {min(2**i, baseline_depth) for i in range(baseline_depth.bit_length() + 1)}
    )
    n_read_by_depth = {
        depth: F.least(F.lit(depth), F.col("n_comments")) for depth in depths
    }
    texts = (
        posts.select(*POST_KEY, "comments", F.size("comments").alias("n_comments"))
        .withColumn(
            "n_read", F.explode(F.array_distinct(F.array(*n_read_by_depth.values())))
        )
        .withColumn("text", join_comments(F.slice("comments", 1, F.col("n_read"))))
        .drop("comments")
    )
    reported_posts = (
        score_posts(with_post_id(texts), dictionaries, settings)
        .filter(F.col(SCORE_COLUMN) > 0)
        .groupBy(*POST_KEY)
        .agg(
            *(
                F.bool_or(F.col("n_read") == n).alias(f"at_{depth}")
                for depth, n in n_read_by_depth.items()
            )
        )
    )

    def outcome_counts_sql(depth: int) -> str:
        return f"""struct(
            {depth} AS depth,
            count_if(at_{depth}) AS n_reported,
            count_if(at_{baseline_depth} AND NOT at_{depth}) AS n_missed,
            count_if(at_{depth} AND NOT at_{baseline_depth}) AS n_spurious)"""

    outcomes = reported_posts.agg(
        F.expr(f"array({', '.join(map(outcome_counts_sql, depths))}) AS outcomes")
    )
    return outcomes.select(F.inline_outer("outcomes"))
