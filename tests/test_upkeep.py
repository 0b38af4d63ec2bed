"""Test the crawl, dictionary and scoring quality checks against hand-computed cases."""

from tests.support.tables import (
    assert_rows_equal,
    at,
    day,
    make_df,
    link,
    make_texts_df,
    thread,
)
from threadpulse.operators import evaluation, upkeep
from threadpulse.settings import Settings


def test_crawl_health_uses_latest_fetch_per_url(spark):
    valid_html = "<a href=x></html>\n"
    attempts = [
        ("a", 0, valid_html),
        ("a", 0, "<a cut"),
        ("a", 1, None),
        ("b", 0, None),
        ("c", 0, "</HTML>"),
    ]
    rows = [
        (i, day(0), at(hour), thread(thread_id), html)
        for i, (thread_id, hour, html) in enumerate(attempts)
    ]
    pages = make_df(
        spark, "fetched_pages", [*rows, (9, day(0), at(0), "listing", valid_html)]
    )
    assert_rows_equal(
        upkeep.compute_crawl_health(pages).drop("run_date"),
        [("thread", 5, 2, 3, 1, 1, 1, 0), ("listing", 1, 0, 1, 0, 0, 0, 1)],
    )


def test_boilerplate_counts_only_replies_included_in_post_text(spark):
    replies = [
        (1, "superseded"),
        (1, "notice"),
        (2, ""),
        (3, "notice"),
        (5, "behind a gap"),
    ]
    captures = [
        (n, thread_id, *reply)
        for n, thread_id in enumerate("abca")
        for reply in replies
    ]
    captures += [(0, "d", 1, "own words"), (0, "d", 2, "notice")]
    rows = [
        (i, day(n), "f", thread_id, pos, body, at(0), at(0))
        for i, (n, thread_id, pos, body) in enumerate(captures)
    ]
    assert_rows_equal(
        upkeep.find_boilerplate_replies(make_df(spark, "post_comments", rows)),
        [("notice", 4, 3, day(3))],
    )


def test_forum_is_inactive_after_seven_runs_without_posts(spark):
    listings = [
        *((n * 52, "busy", 10) for n in range(8)),
        (0, "quiet", 10),
        (52, "slow", 10),
    ]
    listings += [
        (364, "Busy", 50),
        (364, "rising", 10),
        (364, "small", 9),
        (0, "gone", 99),
    ]
    rows = [
        (day(n), forum, 0, link("a"), f"{count} comments", at(0))
        for n, forum, count in listings
    ]
    forums = make_df(
        spark, "forums", [(name, 0) for name in ["busy", "quiet", "slow", "unseen"]]
    )
    assert_rows_equal(
        upkeep.recommend_forum_list_changes(make_df(spark, "post_links", rows), forums),
        [
            ("busy", True, 1, 10.0, day(364), "keep"),
            ("slow", True, 1, 10.0, day(52), "keep"),
            ("quiet", True, 1, 10.0, day(0), "drop"),
            ("unseen", True, 0, None, None, "drop"),
            ("Busy", False, 1, 50.0, day(364), "respelling"),
            ("rising", False, 1, 10.0, day(364), "follow"),
            ("small", False, 1, 9.0, day(364), "ignore"),
            ("gone", False, 1, 99.0, day(0), "ignore"),
        ],
    )


def test_dictionary_audit_assigns_status_to_every_line(spark):
    lemma_statuses = {
        "go -> went": "overridden",
        "wend -> went": "used",
        " ": "blank",
        "go": "malformed",
        "x -> a b": "unreachable",
    }
    lexicon_statuses = {
        "went,positive": "unreachable",
        "wend,positive": "overridden",
        "WEND,negative": "used",
        "a,odd": "malformed",
    }
    tables = (
        make_df(spark, "lemma_lines", enumerate(lines, 1))
        for lines in (lemma_statuses, lexicon_statuses)
    )
    assert_rows_equal(
        upkeep.audit_dictionaries(*tables).select("line", "status"),
        (lemma_statuses | lexicon_statuses).items(),
    )


def test_score_variants_are_evaluated_against_verdicts(spark, dictionaries):
    labeled_texts = [
        ("good", 1),
        ("cat. good", 1),
        ("good. dog. bad. bad, bad", 0),
        (None, 1),
        ("good", 0),
        ("good", None),
    ]
    posts = make_df(
        spark,
        "post_id bigint, text string, verdict int",
        [(i, *p) for i, p in enumerate(labeled_texts)],
    )
    result = evaluation.compare_variants(posts, dictionaries, Settings(keyword_count=2))
    assert_rows_equal(
        result,
        [
            ("top_1", 1, 1, 2, 1, 0.5, 1 / 3),
            ("top_2", 2, 1, 1, 1, 2 / 3, 2 / 3),
            ("full_text", 2, 1, 1, 1, 2 / 3, 2 / 3),
        ],
    )


def test_lexicon_gaps_group_word_forms_by_lemma(spark, dictionaries):
    result = evaluation.find_lexicon_gaps(
        make_texts_df(spark, ["cats of cat", "cat, good"]), dictionaries
    )
    assert_rows_equal(result, [("cat", 2, 5, 1, ["cat", "cats"])])


def test_truncation_can_cause_false_negatives_and_false_positives(spark, dictionaries):
    cases = {
        "good, cat": (1.0, 1.0, "both"),
        "the, good": (1.0, None, "missed"),
        "good, bad": (0.0, 1.0, "spurious"),
        "bad, cat": (-1.0, -1.0, "neither"),
    }
    schema = (
        "file_name string, line_no bigint, link string, text string, cut_text string"
    )
    records = make_df(
        spark,
        schema,
        [("f", i, "a", text, text.split(",")[0]) for i, text in enumerate(cases)],
    )
    result = evaluation.evaluate_truncation_impact(records, dictionaries)
    assert_rows_equal(
        result, [("f", i, "a", *outcome) for i, outcome in enumerate(cases.values())]
    )


def test_shallow_crawl_causes_false_negatives_and_false_positives(spark, dictionaries):
    threads = [["good."], ["cat.", "dog.", "good."], ["good.", "bad."], []]
    rows = [(day(0), "f", str(i), comments) for i, comments in enumerate(threads)]
    posts = make_df(
        spark, "run_date date, forum string, link string, comments array<string>", rows
    )
    result = evaluation.evaluate_depth_impact(posts, dictionaries)
    assert_rows_equal(result, [(1, 2, 1, 1), (2, 1, 1, 0), (4, 2, 0, 0), (8, 2, 0, 0)])
