"""Test queries on small tables against hand-computed results for ties, nulls and edge cases."""

import pytest

from tests.support.tables import (
    STOP_WORDS,
    assert_rows_equal,
    at,
    day,
    link,
    thread,
    write_tables,
)
from threadpulse.queries.catalog import get_all_queries

DICTIONARY_TABLES = {
    "stop_words": [(word,) for word in STOP_WORDS],
    "sentiment_lines": [(1, "good,positive"), (2, "bad,negative")],
    "forums": [("pets", 0), ("quiet", 1)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_tables(tmp_path, DICTIONARY_TABLES | tables)
    )


def posts(*texts):
    return [
        (i, day(0), "pets", thread("a"), text, at(0), None)
        for i, text in enumerate(texts)
    ]


def entries(*links, forum="pets"):
    return [(day(0), forum, pos, url, None, at(0)) for pos, url in enumerate(links)]


def captures(*rows):
    """Build capture rows with the same timestamp from (day offset, post code, position, body) tuples."""
    return [
        (i, day(day_offset), "pets", thread(code), *rest, at(0), at(0))
        for i, (day_offset, code, *rest) in enumerate(rows)
    ]


def lines(file_name, *rows):
    return [(file_name, *line) for line in enumerate(["header,1", *rows], 1)]


CRAWL_TABLES = {
    "post_links": [
        *entries(link("a"), None, link("b"), link("a"), "/user/x/", link("c")),
        *entries(link("a"), forum="Pets"),
    ],
    "post_comments": captures(
        *((0, "a", 1, "bad"), (0, "a", 1, "good"), (0, "a", 2, ""), (0, "a", 4, "bad")),
        *(
            (0, "b", 1, "good"),
            (0, "b", 1, None),
            (0, "c", 1, "cat"),
            (1, "c", 2, "good"),
        ),
    ),
}


def test_report_uses_latest_captures_up_to_first_gap(run):
    assert_rows_equal(
        run("report_from_comment_rows", **CRAWL_TABLES),
        [(day(0), "pets", thread("a"), 2, 1.0)],
    )


def test_harvest_totals_count_each_listed_post_once(run):
    levels = [("forum", day(0), "pets"), ("day", day(0), None), ("all", None, None)]
    assert_rows_equal(
        run("harvest_totals", **CRAWL_TABLES), [(*level, 3, 1, 3) for level in levels]
    )


def test_link_lists_keep_repeated_links_but_drop_duplicate_rows_and_nulls(run):
    result_df = run("forum_link_lists", post_links=entries("b", None, "a", "b") * 2)
    assert_rows_equal(
        result_df, [(day(0), "pets", 3, ["b", "a", "b"]), (day(0), "quiet", 0, [])]
    )


def test_churn_compares_with_previous_crawl_across_date_gaps(run):
    bodies_by_day = {0: "xy", 5: "yx", 6: "yzz", 7: "yzz"}
    rows = [
        (day_offset, "a", 2 * pos, body)
        for day_offset, bodies in bodies_by_day.items()
        for pos, body in enumerate(bodies, 1)
    ]
    assert_rows_equal(
        run("top_comment_churn", post_comments=captures(*rows)).drop("forum", "link"),
        [
            (day(5), day(0), 2, 0, 0, False),
            (day(6), day(5), 1, 1, 1, False),
            (day(7), day(6), 2, 0, 0, True),
        ],
    )


def test_first_keyword_report_breaks_ties_by_position(run):
    result_df = run(
        "first_keyword_report", post_texts=posts("good, bad", "bad, good", None)
    )
    assert_rows_equal(result_df, [(0, day(0), thread("a"), "good", 1.0, 0.0)])


def test_distinct_keywords_exclude_subphrases_of_higher_ranked_keywords(run):
    result_df = run("distinct_keywords", post_texts=posts("red car, bus", "the", None))
    assert_rows_equal(result_df.drop("score"), [(0, 1, "red car"), (0, 2, "bus")])


def test_key_sentence_is_selected_by_keyword_count_then_rank(run):
    result_df = run(
        "post_key_sentences",
        post_texts=posts("cat. The red car!", "the. dog. fox.", None),
    )
    assert_rows_equal(result_df, [(0, 1, "The red car!", 3), (1, 1, "dog.", 1)])


def test_stop_words_are_the_30_most_frequent_words_per_language(run):
    frequent_words = ", ".join(f"w{i}" for i in range(29))
    documents = [
        (0, "the w1", "en"),
        (1, f"{frequent_words}, a, the", "xx"),
        (2, frequent_words, "xx"),
        (3, "w1", None),
    ]
    assert_rows_equal(
        run("document_keywords", documents=documents).drop("score"),
        [(0, 1, "w1"), (1, 1, "the")],
    )


REPORT_LINES = [
    *lines("28_02_24/0.csv", "a,1.0", "a,3.0", "b,1.0", ",9.0"),
    *lines("29_02_24/0.csv", "b,0", "c,1.0", "a,1.0"),
    *lines("01_03_24/0.csv", "a,0.5", "b,0.5", "c,many"),
    *lines("undated.csv", "a,9.0"),
]


def test_preview_orders_by_score_then_recency_then_link(run):
    ranked_entries = [
        (0, "a", 3.0),
        (1, "a", 1.0),
        (1, "c", 1.0),
        (0, "b", 1.0),
        (2, "a", 0.5),
        (2, "b", 0.5),
    ]
    expected = [
        (rank, day(day_offset), *entry)
        for rank, (day_offset, *entry) in enumerate(ranked_entries, 1)
    ]
    assert_rows_equal(run("report_preview", report_lines=REPORT_LINES), expected)


def test_streak_spans_leap_day_but_breaks_on_unreported_day(run):
    assert_rows_equal(
        run("reported_link_streaks", report_lines=REPORT_LINES),
        [("a", day(0), day(2), 3, 3.0)],
    )


def test_link_sheet_parsing_preserves_field_positions(run):
    sheet_lines = lines(
        "28_02_24.csv", 'pets,,"a,""b""", c', ",nameless", 'pets,"open', "quiet,,"
    )
    result_df = run(
        "read_link_sheets", link_lines=[*sheet_lines, *lines("30_02_24.csv", "pets,a")]
    )
    assert_rows_equal(
        result_df.drop("file_name"),
        [(2, 1, day(0), "pets", 'a,"b"'), (2, 2, day(0), "pets", " c")],
    )


def test_unquoted_texts_end_at_comma_or_end_of_line(run):
    text_lines = lines(
        "28_02_24.csv", f'{thread("a")},"one, two', "three", f"{thread('b')},"
    )
    result_df = run("read_unquoted_texts", text_lines=text_lines).select(
        "line_no", "link", "text"
    )
    assert_rows_equal(result_df, [(2, thread("a"), '"one'), (4, thread("b"), None)])


def test_flattening_keeps_empty_values_last_duplicate_key_and_latest_version(run):
    body = '{"f": {"a": ["lost"], "a": ["x", "", "x"], "b": []}, "g": {}}'
    files = [
        (1, "28_02_24.json", at(0), '{"old": {}}'),
        (2, "28_02_24.json", at(0), body),
    ]
    files += [
        (3, "29_02_24.json", at(1), '{"f": {"a": [1]}}'),
        (4, "29_02_24.json", at(0), body),
    ]
    assert_rows_equal(
        run("flatten_comment_files", comment_files=files).drop("run_date"),
        [
            (2, "f", "a", 1, "x"),
            (2, "f", "a", 2, ""),
            (2, "f", "a", 3, "x"),
            (2, "f", "b", None, None),
            (2, "g", None, None, None),
        ],
    )
