"""Test that HTML extraction matches the output of a real HTML parser."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.support import pages as plain
from tests.support.scoring import keyword_score
from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    SITE,
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
    read_table_rows,
    thread,
)
from threadpulse.operators.pages import (
    extract_links,
    page_paragraphs,
    extract_reply_trees,
    extract_thread_comments,
    get_thread_pages,
)
from threadpulse.queries import files_sql, jobs, pages
from threadpulse.settings import DEFAULT_SETTINGS, Settings


class ReferenceHarvest:
    """Pure-Python reference implementation of the harvest job for a data folder."""

    def __init__(self, data_dir: str) -> None:
        self.attempts = read_table_rows(data_dir, "fetched_pages")
        self.forums = [forum for forum, _ in read_table_rows(data_dir, "forums")]
        sorted_attempts = sorted(self.attempts, key=lambda page: (page[2], page[0]))
        self.pages = {
            (day, url): html
            for _, day, _, url, html in sorted_attempts
            if html is not None
        }
        self.days = {day for _, day, *_ in self.attempts}
        self.entries = [
            (day, forum, pos, SITE + href if href.startswith("/") else href, caption)
            for day in self.days
            for forum in self.forums
            for pos, (href, caption) in enumerate(
                plain.anchors(self.pages.get((day, f"{SITE}/r/{forum}"), ""), "bylink")
            )
        ]
        sheet_rows = collect_rows(run_sql(files_sql.READ_LINK_SHEETS_SQL, data_dir))
        self.saved_entries = [
            (day, forum, pos, link) for _, _, pos, day, forum, link in sheet_rows
        ]

    def posts(self, entries: list[tuple]) -> list[tuple]:
        first_pos_by_post = {}
        for day, forum, pos, link, *_ in entries:
            if forum in self.forums and "/user/" not in link:
                first_pos_by_post.setdefault((day, forum, link + "?sort=top"), pos)
        return [
            (*post, pos, self._comments(post[0], post[2]))
            for post, pos in first_pos_by_post.items()
        ]

    def _comments(self, day, url) -> list[str]:
        comments_by_pos = plain.extract_top_level_comments(
            self.pages.get((day, url), "")
        )
        comments = []
        while len(comments) < 8 and len(comments) + 1 in comments_by_pos:
            comments.append(comments_by_pos[len(comments) + 1])
        return comments


@pytest.fixture
def harvest(data_dir) -> ReferenceHarvest:
    return ReferenceHarvest(data_dir)


def test_thread_comments(spark, data_dir, harvest):
    expected = [
        (day, url, *comment)
        for (day, url), html in harvest.pages.items()
        if url.endswith("?sort=top")
        for comment in plain.extract_top_level_comments(html).items()
    ]
    assert expected
    assert_rows_equal(pages.thread_comments(spark, data_dir), expected)


def test_thread_reply_trees(spark, data_dir, harvest):
    expected = [
        (day, url, *node)
        for (day, url), html in harvest.pages.items()
        if url.endswith("?sort=top")
        for node in plain.extract_reply_tree(html)
    ]
    assert any(depth for *_, depth, _, _ in expected)
    assert_rows_equal(pages.thread_reply_trees(spark, data_dir), expected)


def test_reply_tree_keeps_deeply_nested_replies_and_replies_to_deleted_comments(spark):
    nested_html = "<div class=comment><form><p>deep</p></form>" * 300
    html = (
        "<form><p>outside</p><blockquote><DIV CLASS='x\tcomm&#101;nt'><p>deleted</p>"
        "<div class=comment><form><blockquote><p>quoted</p></blockquote><p></p><p>a<br>b</p></form>"
        "<div class='Comment comments' id=comment><span class=comment></span></div></div></div>"
        f"</blockquote></form><script><div class=comment></script>{nested_html}"
    )
    page_df = make_df(spark, "fetched_pages", [(1, DAY_1, at(0), thread("a"), html)])
    nested_rows = [
        (3 + depth, 2 + depth if depth else None, depth, 299 - depth, "deep")
        for depth in range(300)
    ]
    expected = [(1, None, 0, 1, None), (2, 1, 1, 0, "\na\nb"), *nested_rows]
    assert_rows_equal(extract_reply_trees(page_df).drop("run_date", "link"), expected)


def test_only_the_latest_pages_of_listed_posts_are_parsed(spark):
    attempts = [
        (0, "a", "old"),
        (1, "a", "new"),
        (2, "a", None),
        (3, "unlisted", "page"),
    ]
    fetched_df = make_df(
        spark,
        "fetched_pages",
        [(i, DAY_1, at(i), thread(code), html) for i, code, html in attempts],
    )
    posts_df = make_df(spark, "run_date date, link string", [(DAY_1, thread("a"))] * 2)
    assert_rows_equal(get_thread_pages(fetched_df, posts_df).select("html"), [("new",)])


def test_thread_layouts(spark, data_dir, harvest):
    default_path, banner_path = (f"/html/body/div[{n}]/div[2]/div[3]" for n in (4, 5))
    counts_by_layout = defaultdict(list)
    for (day, url), html in harvest.pages.items():
        for path in (default_path, banner_path):
            if url.endswith("?sort=top") and (
                comments := plain.extract_top_level_comments(html, path)
            ):
                counts_by_layout[day, path, path == default_path].append(len(comments))
    expected = [
        (*layout, len(counts), sum(counts))
        for layout, counts in counts_by_layout.items()
    ]
    assert {path for _, path, *_ in expected} == {default_path, banner_path}
    assert_rows_equal(pages.thread_layouts(spark, data_dir), expected)


def test_listing_comment_counts(spark, data_dir, harvest):
    def parse_comment_count(caption):
        match = re.fullmatch(r"([0-9,]+) comments?", caption)
        return int(match[1].replace(",", "")) if match else {"comment": 0}.get(caption)

    expected = [(*entry, parse_comment_count(entry[-1])) for entry in harvest.entries]
    assert_rows_equal(pages.listing_comment_counts(spark, data_dir), expected)


def test_pending_fetches(spark, data_dir, harvest):
    listing_urls = [f"{SITE}/r/{forum}" for forum in harvest.forums]
    required_fetches = {
        (day, "listing", url) for day in harvest.days for url in listing_urls
    }
    for day, _, url, *_ in harvest.posts(harvest.entries + harvest.saved_entries):
        required_fetches.add((day, "thread", url))
    attempt_counts = Counter((day, url) for _, day, _, url, _ in harvest.attempts)
    expected = [
        (day, kind, url, attempt_counts[day, url])
        for day, kind, url in required_fetches
        if (day, url) not in harvest.pages
    ]
    assert_rows_equal(pages.pending_fetches(spark, data_dir), expected)


def test_harvest_links(spark, data_dir, harvest):
    assert_rows_equal(
        jobs.harvest_links(spark, data_dir), [entry[:4] for entry in harvest.entries]
    )


def test_harvest_comments(spark, data_dir, harvest):
    expected = [
        (*post[:3], post[4], len(post[4]))
        for post in harvest.posts(harvest.saved_entries)
    ]
    assert_rows_equal(jobs.harvest_comments(spark, data_dir), expected)


def test_harvest_run(spark, data_dir, harvest):
    assert_rows_equal(jobs.harvest_run(spark, data_dir), harvest.posts(harvest.entries))


def expected_report(data_dir: str, harvest: ReferenceHarvest) -> list[tuple]:
    stop_words = {term for (term,) in read_table_rows(data_dir, "stop_words")}
    lemmas = dict(collect_rows(run_sql(files_sql.LOAD_LEMMAS_SQL, data_dir)))
    lexicon = dict(
        collect_rows(run_sql(files_sql.LOAD_SENTIMENT_LEXICON_SQL, data_dir))
    )
    scored_posts = [
        (
            day,
            forum,
            url,
            keyword_score(" ".join(comments), stop_words, lemmas, lexicon),
        )
        for day, forum, url, _, comments in harvest.posts(harvest.entries)
        if "old.forum" in url
    ]
    return [post for post in scored_posts if (post[-1] or 0) > 0]


def test_daily_run(spark, data_dir, harvest):
    expected = expected_report(data_dir, harvest)
    assert expected
    assert_rows_equal(jobs.daily_run(spark, data_dir), expected)


def test_harvest_output_round_trips_through_files(spark, sample_dir):
    harvest = ReferenceHarvest(sample_dir)
    texts = {
        post[:3]: " ".join(post[4]) or None for post in harvest.posts(harvest.entries)
    }
    scores = {post[:3]: post[3] for post in expected_report(sample_dir, harvest)}
    expected = [
        (
            day,
            forum,
            pos,
            link,
            *(
                lookup.get((day, forum, link + "?sort=top"))
                for lookup in (texts, scores)
            ),
        )
        for day, forum, pos, link, _ in harvest.entries
        if link
    ]
    assert_rows_equal(jobs.reload_harvest_files(spark, sample_dir), expected)


def expected_links(web_pages):
    return [
        (page_id, pos, *anchor)
        for page_id, *_, html in web_pages
        for pos, anchor in enumerate(plain.anchors(html or ""))
    ]


def expected_paragraphs(web_pages):
    return [
        (page_id, *paragraph)
        for page_id, *_, html in web_pages
        for paragraph in enumerate(plain.extract_paragraphs(html or ""))
    ]


def test_web_page_links_and_paragraphs(spark, data_dir):
    web_pages = read_table_rows(data_dir, "pages")
    assert_rows_equal(pages.web_page_links(spark, data_dir), expected_links(web_pages))
    assert_rows_equal(
        pages.web_page_paragraphs(spark, data_dir), expected_paragraphs(web_pages)
    )


def test_random_malformed_html_matches_reference_parser(spark):
    # Synthetic, deliberately malformed markup.
    fragments = (
        "<p>|</p>|<P id='>'>|<a href=x>|<a href='a b' c>|<a>|</a>|<b>|</b>|<br>|<br/>|<div>|</div>|"
        "<script>|</script>|<style>|</style>|<!--c| -->|<!x>|<?y>|"
        " < |>|\"|'|=|text| |\n|&amp;|&#65;"
    ).split("|")
    rng = random.Random(3)
    malformed_pages = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(2000)
    ]
    pages_df = make_df(spark, "page_id bigint, html string", malformed_pages)
    assert_rows_equal(extract_links(pages_df), expected_links(malformed_pages))
    assert_rows_equal(page_paragraphs(pages_df), expected_paragraphs(malformed_pages))


def test_parses_threads_with_missing_or_stray_tags(spark):
    # Synthetic, deliberately corrupted pages.
    stray_tags = [
        "<div>",
        "</div>",
        "<DIV id='>'>x</DIV >",
        "<div/>",
        "<div:x>",
        "<!--<div>-->",
    ]
    stray_tags += ["<span>", "</span>", "</form>", "</p>", "<svg><svg:path/></svg>"]
    tags = re.findall(
        r"<p>.*?</p>|<[^>]*>", plain.make_simple_thread_page("a", "b", "c", "d")
    )
    rng = random.Random(12)

    def maybe_corrupt(tag: str) -> str:
        return rng.choices([tag, "", tag + rng.choice(stray_tags)], [96, 1, 3])[0]

    threads = [
        (i, DAY_1, at(0), thread(str(i)), "".join(map(maybe_corrupt, tags)))
        for i in range(500)
    ]
    expected = [
        (day, url, *comment)
        for _, day, _, url, html in threads
        for comment in plain.extract_top_level_comments(html).items()
    ]
    assert 500 < len(expected) < 1500
    assert_rows_equal(
        extract_thread_comments(make_df(spark, "fetched_pages", threads)), expected
    )


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    html = "<a href='?a=1&copy=2&notify&amp;b=3&copy'>?a=1&copy=2"
    links_df = extract_links(make_df(spark, "html string", [(html,)]))
    assert_rows_equal(links_df, [(0, "?a=1&copy=2&notify&b=3©", "?a=1©=2")])


def read_comments(spark, html, settings=DEFAULT_SETTINGS):
    page_df = make_df(spark, "fetched_pages", [(1, DAY_1, at(0), thread("a"), html)])
    return dict(
        collect_rows(extract_thread_comments(page_df, settings).select("pos", "body"))
    )


def test_custom_comment_list_path_parses_changed_layout(spark):
    html = plain.make_thread_page(plain.comment("<p>moved</p>"), banner="<div></div>")
    custom_settings = Settings(comment_list_path="/html/body/div[5]/div[2]/div[3]")
    assert read_comments(spark, html) == {}
    assert read_comments(spark, html, custom_settings) == {1: "moved"}


def test_unclosed_paragraph_matches_browser_parsing(spark):
    html = plain.make_thread_page(
        plain.comment("<p>first<p>second"),
        plain.comment("<p>own <sup>words</sup><blockquote>quoted</blockquote>"),
    )
    assert read_comments(spark, html) == {1: "first", 2: "own words"}


def test_large_page_is_parsed_without_truncation(spark):
    bodies = [f"comment {i}" for i in range(3000)] + [
        "<b>word</b> &amp; " * 50_000 + "end"
    ]
    comments = read_comments(spark, plain.make_simple_thread_page(*bodies))
    assert len(comments) == 3001
    assert comments[3001] == "word & " * 50_000 + "end"
