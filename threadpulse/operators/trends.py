"""Cross-post keyword analysis: trends, distinctive keywords per forum, and co-occurrence.

The operators take ``mentions``, the output of `keywords.extract_keyword_mentions`, and aggregate it
first, so even a hot keyword that appears in a third of all posts is reduced to a few rows early.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.days import run_date_in
from threadpulse.operators.calendar import get_run_dates, filter_by_run_dates
from threadpulse.operators.partitioning import as_lookup
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.storage import materialize

DAYS_PER_WEEK = 7


def find_trending_keywords(mentions: DataFrame, count: int = 20) -> DataFrame:
    """Return each day's keywords with the highest ``lift`` over their daily mean in the prior week.

    The mean is smoothed by adding one post per day, so new keywords do not have infinite lift.
    """
    prior_week = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    lifts = (
        mentions.groupBy("run_date", "keyword")
        .agg(F.count("*").alias("n_posts"))
        .withColumn(
            "prior_posts", F.coalesce(F.sum("n_posts").over(prior_week), F.lit(0))
        )
        .withColumn(
            "lift",
            DAYS_PER_WEEK * F.col("n_posts") / (F.col("prior_posts") + DAYS_PER_WEEK),
        )
    )
    top_keywords = top_n_per_group(
        lifts, ["run_date"], [F.desc("lift"), F.desc("n_posts"), "keyword"], count
    )
    return top_keywords.select(
        "run_date", "rank", "keyword", "n_posts", "prior_posts", "lift"
    )


def find_distinctive_keywords(
    mentions: DataFrame, posts: DataFrame, count: int = 10
) -> DataFrame:
    """Return each forum's keywords with the highest TF-IDF ``weight``, treating forums as documents."""
    total_forums = posts.select("forum").distinct().count()
    term_freqs = materialize(
        mentions.groupBy("forum", "keyword").agg(F.count("*").alias("n_posts"))
    )
    doc_freqs = term_freqs.groupBy("keyword").agg(F.count("*").alias("n_forums"))
    weights = term_freqs.join(as_lookup(doc_freqs), "keyword").withColumn(
        "weight", F.col("n_posts") * F.log(total_forums / F.col("n_forums"))
    )
    top_keywords = top_n_per_group(
        weights, ["forum"], [F.round("weight", 8).desc(), "keyword"], count
    )
    return top_keywords.select(
        "forum", "rank", "keyword", "n_posts", "n_forums", "weight"
    )


def compute_keyword_spread(mentions: DataFrame) -> DataFrame:
    """Return the first forum to mention each multi-forum keyword and the mean lag of the other forums.

    If forums tie on the first date, ``origin`` is the one with the most posts for that keyword.
    """
    first_mentions = mentions.groupBy("keyword", "forum").agg(
        F.min("run_date").alias("arrival"), F.count("*").alias("n")
    )
    total_lag_days = F.sum(F.unix_date("arrival")) - F.count("*") * F.unix_date(
        F.min("arrival")
    )
    return (
        first_mentions.groupBy("keyword")
        .agg(
            F.min_by("forum", F.struct("arrival", -F.col("n"), "forum")).alias(
                "origin"
            ),
            F.min("arrival").alias("first_date"),
            F.count("*").alias("n_forums"),
            F.sum("n").alias("n_posts"),
            F.try_divide(total_lag_days, F.count("*") - 1).alias("mean_lag_days"),
        )
        .filter("n_forums > 1")
    )


def find_cooccurring_keywords(mentions: DataFrame, min_posts: int = 3) -> DataFrame:
    """Return keyword pairs that co-occur in posts but share no word, with their ``overlap`` coefficient.

    Pairs are generated only among each post's few keywords, so their number is linear in the post count.
    """
    post_keywords = materialize(
        mentions.groupBy("post_id")
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
        .drop("post_id")
    )
    exploded = post_keywords.select(
        "keywords", F.posexplode("keywords").alias("i", "keyword_a")
    )
    keyword_counts = (
        exploded.groupBy("keyword_a").count().filter(F.col("count") >= min_posts)
    )
    return (
        exploded.selectExpr(
            "keyword_a", "explode(slice(keywords, i + 2, size(keywords))) AS keyword_b"
        )
        .filter("NOT arrays_overlap(split(keyword_a, ' '), split(keyword_b, ' '))")
        .groupBy("keyword_a", "keyword_b")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_posts)
        .join(as_lookup(keyword_counts.toDF("keyword_a", "n_a")), "keyword_a")
        .join(as_lookup(keyword_counts.toDF("keyword_b", "n_b")), "keyword_b")
        .select("keyword_a", "keyword_b", "n_both", "n_a", "n_b")
        .withColumn("overlap", F.col("n_both") / F.least("n_a", "n_b"))
    )


def forecast_shares(
    mentions: DataFrame, posts: DataFrame, min_days: int = 3
) -> DataFrame:
    """Return the least-squares ``slope`` and next-day ``forecast`` of each keyword's daily share of posts.

    Both are linear in the shares, so each day has a fixed weight. Days on which a keyword is absent
    contribute nothing and need not be zero-filled.
    """
    # There is one row per day, so both the unpartitioned window and the broadcast stay small.
    day_weights = (
        posts.groupBy("run_date")
        .agg(F.count("*").alias("day_posts"))
        .selectExpr(
            "*", "unix_date(run_date) - max(unix_date(run_date)) OVER () - 1 AS x"
        )
        .selectExpr(
            "*",
            "try_divide(x - avg(x) OVER (), var_pop(x) OVER () * count(*) OVER ()) AS in_slope",
        )
        .selectExpr(
            "*", "1 / count(*) OVER () - in_slope * avg(x) OVER () AS in_forecast"
        )
    )
    share = F.col("count") / F.col("day_posts")
    forecast = F.sum(share * F.col("in_forecast"))
    return (
        mentions.groupBy("keyword", "run_date")
        .count()
        .join(F.broadcast(day_weights), "run_date")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_days"),
            F.round(F.sum(share * F.col("in_slope")), 12).alias("slope"),
            F.round(F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)), 12).alias(
                "forecast"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def backtest_forecast(mentions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each ``method``'s mean absolute error (``mean_error``) on the last day's keyword shares.

    The 'line' method is `forecast_shares` fitted on the earlier days. It is only useful if it beats
    the naive baselines: the 'previous' day's share and the 'mean' share.
    """

    def mean_share(dates: Sequence[date]) -> Column:
        share = F.when(
            run_date_in(dates), F.col("count") / F.col("day_posts")
        ).otherwise(0.0)
        return F.try_divide(F.sum(share), F.lit(len(dates)))

    run_dates = get_run_dates(posts)
    train_dates = run_dates[:-1]
    holdout_dates = run_dates[-1:]
    mentions = materialize(mentions.select("run_date", "keyword"))
    # There is one row per day, so this is safe to broadcast.
    daily_post_counts = posts.groupBy("run_date").agg(F.count("*").alias("day_posts"))
    shares = (
        mentions.groupBy("keyword", "run_date")
        .count()
        .join(F.broadcast(daily_post_counts), "run_date")
        .groupBy("keyword")
        .agg(
            mean_share(holdout_dates).alias("actual"),
            mean_share(train_dates[-1:]).alias("previous"),
            mean_share(train_dates).alias("mean"),
        )
    )
    return (
        forecast_shares(
            filter_by_run_dates(mentions, train_dates),
            filter_by_run_dates(posts, train_dates),
        )
        .withColumnRenamed("forecast", "line")
        .join(shares, "keyword")
        .unpivot("actual", ["line", "previous", "mean"], "method", "guess")
        .groupBy("method")
        .agg(
            F.count("*").alias("n_keywords"),
            F.expr("avg(abs(guess - actual)) AS mean_error"),
        )
    )
