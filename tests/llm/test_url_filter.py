import random

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_colliding_columns
from tests.support.tables import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
)
from threadpulse.llm.queries import url_verdicts
from threadpulse.llm.queries_sql import URL_VERDICTS_SQL
from threadpulse.llm.url_filter import (
    parse_filter_list,
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def make_pattern_rules(spark, rows):
    return build_pattern_rules(make_df(spark, "pattern string, verdict string", rows))


def write_pages(output_dir, urls):
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)]
    pq.write_table(make_arrow_table("pages", rows), output_dir / "pages.parquet")
    return str(output_dir)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
            None,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow", None),
        "https://anexample.org/en/1": ("anexample.org", "/en/1", "org/", "allow", None),
        "https://example.org?/es/": ("example.org", "", None, "allow", None),
        "x://É.com:80/de/?u=http://a.com/de/": (
            "É.com:80",
            "/de/",
            None,
            "allow",
            None,
        ),
        "http://casino-win.com/fr/": (
            "casino-win.com",
            "/fr/",
            "com/fr/",
            "allow",
            None,
        ),
        "http://m.Casino-win.net/": (
            "m.casino-win.net",
            "/",
            None,
            "block",
            "||casino^",
        ),
        "http://roads.net/casino/": ("roads.net", "/casino/", None, "allow", None),
        "casino.com/de/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert_rows_equal(url_verdicts(spark, write_pages(tmp_path, cases)), expected)


def test_indexes_rules_by_rarest_complete_token(spark):
    pages_df = pages(
        spark,
        [
            "h://common.net/rare/",
            "h://common.net/",
            "h://common.net/rare/x",
            "h://a.net/",
        ],
    )
    rules_df = make_pattern_rules(
        spark,
        [
            (p, "block")
            for p in ("||common.net/rare/", "mmon.net/ra", "comm*are", "/x|")
        ],
    )
    assert_rows_equal(
        index_rules(rules_df, pages_df).select("rule", "token"),
        [
            ("||common.net/rare/", "rare"),
            ("mmon.net/ra", "net"),
            ("comm*are", ""),
            ("/x|", "x"),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_handles_ties_duplicates_nulls_and_long_urls(spark, broadcast_limit):
    rules_df = make_pattern_rules(
        spark,
        [
            ("tie", "allow"),
            ("tie", "block"),
            ("tie", "block"),
            ("a(*z|", "allow"),
            (None, "block"),
            ("h", None),
        ],
    )
    site_rows = [("Site", None, "allow"), (None, "/", "block")]
    rules_df = rules_df.union(
        build_site_rules(
            make_df(spark, "host string, path string, verdict string", site_rows)
        )
    )
    cases = [
        *[("h://untied", "tie", "block")] * 2,
        ("h://x.site?tie", "site", "allow"),
        ("h://x.sites", None, "unknown"),
        ("h://a(" + "b/" * 100_000 + "Z", "a(*z|", "allow"),
        (None, None, "unknown"),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        verdicts_df = apply_url_rules(
            with_colliding_columns(pages(spark, [url for url, *_ in cases])),
            rules_df,
            "unknown",
        )
        assert_rows_equal(
            verdicts_df.select("url", "rule", "verdict", "token"),
            [(*case, "extra") for case in cases],
        )


def test_filter_list_parser_keeps_only_url_rules(spark):
    lines = [
        *("[Filter list 2.0]", "! a comment", "", " \r", "|", "||", "@@", None),
        *("a.net##.banner", "||a.net^$script", " ||ads.net^\r", "@@||ads.net/about^"),
    ]
    rules_df = parse_filter_list(
        make_df(spark, "value string", [(line,) for line in lines])
    )
    cases = [
        ("h://a.net/", None, "allow"),
        ("h://ads.net/x", "||ads.net^", "block"),
        ("h://ads.net/about", "||ads.net/about^", "allow"),
    ]
    verdicts_df = apply_url_rules(pages(spark, [url for url, *_ in cases]), rules_df)
    assert_rows_equal(verdicts_df.drop("rule_kind"), cases)


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    long_url = "h://b.b.b/" + "a" * 100_000
    rule = "||b.*b.*a*a*a*a*z|"
    cases = [
        (long_url, None),
        (f"{long_url}zy", None),
        (f"{long_url}zz", rule),
        ("h://b.b/aaaaz", None),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [url for url, _ in cases]),
        make_pattern_rules(spark, [(rule, "block")]),
    )
    assert_rows_equal(verdicts_df.select("url", "rule"), cases)


def test_handles_empty_pages_or_rules(spark):
    assert_rows_equal(
        apply_url_rules(pages(spark, []), make_pattern_rules(spark, [("a", "block")])),
        [],
    )
    assert_rows_equal(
        apply_url_rules(pages(spark, ["h://a"]), make_pattern_rules(spark, [])),
        [("h://a", None, None, "allow")],
    )


def test_indexed_lookup_matches_sql_reference(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = "example .org .com /es/ /en/1 /de/ /fr/ ads Casino . - / ? # .exe /banner/ .gif".split()
    urls = [
        "http://" + "".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(5000)
    ]
    for data_dir in (sample_dir, write_pages(tmp_path, [*urls, None])):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
            expected = collect_rows(connection.sql(URL_VERDICTS_SQL).to_arrow_table())
        assert_rows_equal(url_verdicts(spark, data_dir), expected)
