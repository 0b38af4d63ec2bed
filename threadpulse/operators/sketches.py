"""Approximate aggregations that use bounded-size sketches where exact counts would be expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.operators.tokens import extract_content_phrases, extract_content_terms

# Each HyperLogLog sketch has 2 ** 14 registers, giving a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch overcounts by at most 3.5 / num_counters times the total item count.
_MAX_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def build_vocabulary_sketches(captures: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the captured content ``terms`` and ``links`` per run date and forum."""

    def build_sketch(col_name: str) -> Column:
        return F.hll_sketch_agg(col_name, _REGISTER_BITS).alias(f"{col_name}s")

    group_cols = ["run_date", "forum"]
    texts = repartition_if_small(
        captures.select(*group_cols, F.col("body").alias("text"))
    )
    term_sketches = (
        extract_content_terms(texts, stop_words)
        .groupBy(*group_cols)
        .agg(build_sketch("term"))
    )
    return (
        captures.groupBy(*group_cols)
        .agg(build_sketch("link"))
        .join(term_sketches, group_cols, "left")
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Merge each forum's ``sketches`` and estimate its distinct term and link counts."""

    def estimate_distinct(col_name: str) -> Column:
        return F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg(col_name)), F.lit(0)
        ).alias(f"n_{col_name}")

    return sketches.groupBy("forum").agg(
        estimate_distinct("terms"), estimate_distinct("links")
    )


def find_frequent_phrases(
    texts: DataFrame, stop_words: DataFrame, one_in: int = 2000
) -> DataFrame:
    """Return the two- and three-word phrases that make up at least ``1 / one_in`` of all such phrases.

    There are no false negatives, and the count error is at most half that threshold. Tasks shuffle
    fixed-size sketches instead of phrases, and the sketches are merged in two stages.
    """
    num_counters = int(2 * _MAX_ERROR_FACTOR * one_in)
    # Grouping by partition ID only parallelizes the merge; the error bounds hold for any grouping.
    partial_sketches = (
        extract_content_phrases(
            repartition_if_small(texts.select("text")), stop_words, (2, 3)
        )
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which makes Spark fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(F.col("count") >= F.col("total") / one_in)
        .selectExpr("item AS phrase", "count AS n_occurrences")
    )


def estimate_comment_count_quantiles(
    posts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ``shown_comments`` quantiles per forum, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("shown_comments", [0.5, 0.9, 0.99], accuracy)
    return (
        posts.filter(F.col("shown_comments").isNotNull())
        .groupBy("forum")
        .agg(F.count("*").alias("n_posts"), quantiles.alias("p"))
        .selectExpr("forum", "n_posts", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )
