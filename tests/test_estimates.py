"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.support.scoring import is_content, extract_ngrams
from tests.support.sql import run_sql
from tests.support.tables import collect_rows, read_table_rows
from threadpulse.operators import sketches
from threadpulse.queries import estimates
from threadpulse.queries.crawl_sql import ELIGIBLE_LINKS_SQL


def read_stop_words(data_dir: str) -> set[str]:
    return {term for (term,) in read_table_rows(data_dir, "stop_words")}


def assert_frequency_estimates(
    estimated_counts: dict[str, int], exact_counts: Counter, one_in: int
) -> None:
    threshold = exact_counts.total() / one_in
    assert estimated_counts
    assert {
        phrase for phrase, count in exact_counts.items() if count >= threshold
    } <= set(estimated_counts)
    for phrase, estimate in estimated_counts.items():
        assert exact_counts[phrase] >= threshold / 2
        assert abs(estimate - exact_counts[phrase]) <= threshold / 2


def assert_quantiles(row: tuple, values: list[int]) -> None:
    n_posts, *quantiles = row
    values = sorted(values)
    assert n_posts == len(values) and quantiles == sorted(quantiles)
    for q, estimate in zip([0.5, 0.9, 0.99], quantiles):
        min_rank = math.floor((q - 0.005) * n_posts)
        max_rank = math.ceil((q + 0.005) * n_posts)
        assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def test_forum_vocabulary(spark, data_dir):
    stop_words = read_stop_words(data_dir)
    terms_by_forum = defaultdict(set)
    links_by_forum = defaultdict(set)
    for _, _, forum, link, _, body, *_ in read_table_rows(data_dir, "post_comments"):
        links_by_forum[forum].add(link)
        terms_by_forum[forum].update(
            term for (term,), _, _ in extract_ngrams(body or "", 1)
        )

    distinct_counts = collect_rows(estimates.approx_forum_vocabulary(spark, data_dir))
    assert sorted(forum for forum, *_ in distinct_counts) == sorted(links_by_forum)
    for forum, n_terms, n_links in distinct_counts:
        n_content_terms = sum(
            is_content(term, stop_words) for term in terms_by_forum[forum]
        )
        for estimate, exact in [
            (n_terms, n_content_terms),
            (n_links, len(links_by_forum[forum])),
        ]:
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_frequent_phrases(spark, data_dir):
    stop_words = read_stop_words(data_dir)
    bodies = {
        row[0]: row[5] or "" for row in read_table_rows(data_dir, "post_comments")
    }
    exact_counts = Counter(
        " ".join(terms)
        for body in bodies.values()
        for terms, _, _ in extract_ngrams(body, 2) + extract_ngrams(body, 3)
        if is_content(terms[0], stop_words) and is_content(terms[-1], stop_words)
    )
    assert_frequency_estimates(
        dict(collect_rows(estimates.approx_frequent_phrases(spark, data_dir))),
        exact_counts,
        2000,
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark, dictionaries):
    # Phrase k occurs 2k + 1 times, so many counts fall just above and just below the threshold.
    word_col = F.expr("if(id < 2500, 'common' || floor(sqrt(id)), 'rare' || id)")
    texts_df = (
        spark.range(12_000)
        .select(F.concat(word_col, F.lit(" word")).alias("text"))
        .repartition(9)
    )
    exact_counts = Counter(text for (text,) in collect_rows(texts_df))
    phrases_df = sketches.find_frequent_phrases(
        texts_df, dictionaries.stop_words, one_in=150
    )
    assert_frequency_estimates(dict(collect_rows(phrases_df)), exact_counts, 150)


def test_comment_count_quantiles(spark, data_dir):
    comment_counts = defaultdict(list)
    for _, forum, *_, n_comments in collect_rows(run_sql(ELIGIBLE_LINKS_SQL, data_dir)):
        if n_comments is not None:
            comment_counts[forum].append(n_comments)
    rows = collect_rows(estimates.approx_attention_quantiles(spark, data_dir))
    assert sorted(forum for forum, *_ in rows) == sorted(comment_counts)
    for forum, *row in rows:
        assert_quantiles(row, comment_counts[forum])


def test_comment_count_quantiles_for_large_forum(spark):
    posts_df = spark.range(300_000).selectExpr(
        "'big' AS forum", "id * id % 999983 AS shown_comments"
    )
    ((_, *row),) = collect_rows(sketches.estimate_comment_count_quantiles(posts_df))
    assert_quantiles(row, [i * i % 999983 for i in range(300_000)])
