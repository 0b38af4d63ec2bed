"""Test the trend and sentiment operators against small, hand-computed cases."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_rows_equal, day, make_df, collect_rows
from threadpulse.functions.significance import fisher_exact
from threadpulse.operators import mood, trends
from threadpulse.operators.sentiment import SCORE_COLUMN

SCORED_POSTS_SCHEMA = f"post_id bigint, run_date date, forum string, keywords array<string>, {SCORE_COLUMN} double"


def make_posts_df(spark, rows):
    """Build posts from (day offset, forum, comma-separated keywords, optional score) tuples."""
    return make_df(
        spark,
        SCORED_POSTS_SCHEMA,
        [
            (
                i,
                day(n),
                forum,
                keywords.split(",") if keywords else None,
                *(score or [None]),
            )
            for i, (n, forum, keywords, *score) in enumerate(rows)
        ],
    )


def explode_keywords(posts):
    return posts.withColumn("keyword", F.explode("keywords"))


def test_lift_uses_seven_day_lookback_and_breaks_ties_by_post_count_then_keyword(spark):
    rows = [(0, "f", "b"), *[(1, "f", "z")] * 7, (8, "f", "a,b,c,z"), (8, "f", "z")]
    result = trends.find_trending_keywords(
        explode_keywords(make_posts_df(spark, rows)), count=3
    )
    assert_rows_equal(
        result.filter(F.col("run_date") == day(8)).drop("run_date"),
        [(1, "z", 2, 7, 1.0), (2, "a", 1, 0, 1.0), (3, "b", 1, 0, 1.0)],
    )


def test_forums_without_keywords_count_towards_distinctiveness(spark):
    posts = make_posts_df(
        spark,
        [(0, "f", "b,a,all"), (0, "f", "all"), (0, "g", "all"), (0, "mute", None)],
    )
    assert_rows_equal(
        trends.find_distinctive_keywords(explode_keywords(posts), posts, count=2),
        [
            ("f", 1, "a", 1, 1, math.log(3)),
            ("f", 2, "b", 1, 1, math.log(3)),
            ("g", 1, "all", 1, 2, math.log(1.5)),
        ],
    )


def test_keyword_spread_breaks_origin_forum_ties_by_post_count(spark):
    rows = [(1, "a", "k,alone"), (1, "b", "k"), (9, "b", "k"), (4, "c", "k")]
    assert_rows_equal(
        trends.compute_keyword_spread(explode_keywords(make_posts_df(spark, rows))),
        [("k", "b", day(1), 3, 4, 1.5)],
    )


def test_cooccurring_keywords_require_three_posts_and_no_shared_word(spark):
    rows = [
        *[(0, "f", "red car,car,bus")] * 3,
        (0, "f", "bus,car"),
        *[(0, "f", "bus,tram")] * 2,
        (0, "f", "car"),
    ]
    assert_rows_equal(
        trends.find_cooccurring_keywords(explode_keywords(make_posts_df(spark, rows))),
        [("bus", "car", 4, 6, 5, 0.8), ("bus", "red car", 3, 6, 3, 1.0)],
    )


def make_posts_with_keyword_counts(spark, days, **counts):
    """Build four posts per day; ``counts`` gives how many contain each keyword on each day."""
    rows = [
        (
            n,
            "f",
            ",".join(
                keyword
                for keyword, daily_counts in counts.items()
                if daily_counts[i] > post_index
            ),
        )
        for i, n in enumerate(days)
        for post_index in range(4)
    ]
    return make_posts_df(spark, rows)


def test_forecast_skips_days_without_runs_and_clamps_share(spark):
    posts = make_posts_with_keyword_counts(
        spark, [0, 1, 3], up=[1, 2, 4], flat=[2, 2, 2], down=[4, 3, 1], rare=[0, 1, 4]
    )
    assert_rows_equal(
        trends.forecast_shares(explode_keywords(posts), posts),
        [("up", 3, 0.25, 1.0), ("flat", 3, 0.0, 0.5), ("down", 3, -0.25, 0.0)],
    )


def test_backtest_holds_out_last_day(spark):
    posts = make_posts_with_keyword_counts(
        spark, range(4), up=[1, 2, 3, 4], gone=[2, 2, 2, 0], new=[0, 1, 1, 4]
    )
    assert_rows_equal(
        trends.backtest_forecast(explode_keywords(posts), posts),
        [("line", 2, 0.25), ("previous", 2, 0.375), ("mean", 2, 0.5)],
    )


def test_positivity_includes_unscored_posts_and_uses_seven_day_window(spark):
    rows = [
        (0, "f", "k", 1.0),
        (1, "f", "k", 0.0),
        (1, "f", None),
        (7, "f", "k", 3.0),
        (7, "f", "k", -1.0),
    ]
    assert_rows_equal(
        mood.compute_forum_positivity(make_posts_df(spark, rows)).drop("forum"),
        [
            (day(0), 1, 1, 1, 1.0, 1.0, 1.0),
            (day(1), 2, 1, 0, 0.0, 0.0, 1 / 3),
            (day(7), 2, 2, 1, 1.0, 0.5, 0.25),
        ],
    )


def test_mood_shift_requires_statistical_significance(spark):
    rows = [*[(0, "few", "k", 0.0)] * 4, (1, "few", "k", 1.0)]
    rows += [
        *[(0, "up", "k", 0.0)] * 5,
        *[(7, "up", "k", 1.0)] * 3,
        (15, "up", "k", 1.0),
    ]
    rows += [*[(0, "down", "k", 1.0)] * 4, *[(1, "down", None)] * 4]
    assert_rows_equal(
        mood.detect_mood_shifts(make_posts_df(spark, rows)),
        [
            (day(1), "few", 1, 1.0, 0.0, 2 / 5, None),
            (day(7), "up", 3, 1.0, 0.0, 2 / 56, "up"),
            (day(1), "down", 4, 0.0, 1.0, 2 / 70, "down"),
        ],
    )


def test_fisher_exact_matches_brute_force_reference(spark):
    def reference_p_value(hits, size, other_hits, other_size):
        total = hits + other_hits
        outcome_counts = [
            math.comb(size, k) * math.comb(other_size, total - k)
            for k in range(total + 1)
        ]
        return min(
            1,
            2
            * min(sum(outcome_counts[: hits + 1]), sum(outcome_counts[hits:]))
            / sum(outcome_counts),
        )

    cases = [
        (a, n, b, m)
        for n, m in product([1, 2, 7], repeat=2)
        for a in range(n + 1)
        for b in range(m + 1)
    ]
    cases += [(330, 3000, 2000, 21_000), (900, 3000, 100, 9000)]
    counts = make_df(spark, "a bigint, n bigint, b bigint, m bigint", cases)
    result = collect_rows(counts.select("*", fisher_exact(*map(F.col, counts.columns))))
    assert [row[4] for row in result] == pytest.approx(
        [reference_p_value(*row[:4]) for row in result]
    )


def test_keyword_profile_picks_first_top_scoring_post(spark):
    rows = [
        (2, "f", "k", -1.0),
        (0, "g", "k", 2.0),
        (5, "f", "k", 2.0),
        (1, "f", "k", 0.0),
    ]
    assert_rows_equal(
        mood.build_keyword_profiles(make_posts_df(spark, rows)),
        [("k", 4, 2, 1, 0.75, 2, day(0), day(5), 1)],
    )


def test_thread_mood_treats_empty_comments_as_neutral(spark, dictionaries):
    bodies = ["bad", "", "very good", "good, good"]
    rows = [(day(0), "f", "a", pos, body) for pos, body in enumerate(bodies, 1)]
    comments = make_df(
        spark, "run_date date, forum string, link string, pos int, body string", rows
    )
    result = mood.compute_thread_mood(
        comments, dictionaries.lemmas, dictionaries.lexicon
    )
    assert_rows_equal(result, [(day(0), "f", "a", 4, 2, 1, 3.0, 3, 2.0)])


def test_most_commented_posts_break_ties_by_score_then_link(spark):
    rows = [("a", None, 9.0), ("c", 5, 1.0), ("b", 5, 1.0), ("d", 5, 2.0)]
    posts = make_df(
        spark, "link string, shown_comments bigint, result_score_double double", rows
    )
    result = mood.get_most_commented_posts(
        posts.withColumns({"run_date": F.lit(day(0)), "forum": F.lit("f")})
    )
    assert_rows_equal(result.select("rank", "link"), [(1, "d"), (2, "b"), (3, "c")])
