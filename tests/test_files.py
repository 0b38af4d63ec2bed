import json
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support.pages import save_pages
from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    at,
    read_csv_records,
    make_df,
    collect_rows,
    session_settings,
    read_table_rows,
    write_tables,
)
from threadpulse.queries import crawl_sql, files, files_sql
from threadpulse.settings import DEFAULT_FORUMS
from threadpulse.sources import comment_files, link_sheets, text_files
from threadpulse.sources.raw_files import load_table, read_lines
from threadpulse.sources.tables import read_table


def make_adversarial_strings(count: int) -> list[str]:
    """Generate random strings from characters and tokens that are special in CSV or JSON."""
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "\0",
        "﻿",
        "#",
        "é😀",
    ]
    rng = random.Random(5)
    return [
        "".join(rng.choices([*fragments, "a", "null"], k=rng.randrange(7)))
        for _ in range(count)
    ]


def test_text_export_round_trips_arbitrary_strings(spark, tmp_path):
    strings = [
        None,
        "",
        "\\N",
        "link,text",
        "x" * 3_000_000,
        *make_adversarial_strings(5000),
    ]
    posts = [(i, DAY_1, *pair) for i, pair in enumerate(zip(strings[::-1], strings))]
    text_files.export_texts(
        make_df(spark, text_files.EXPORT_SCHEMA, posts[:3]), str(tmp_path)
    )
    text_files.export_texts(
        make_df(spark, text_files.EXPORT_SCHEMA, posts), str(tmp_path)
    )
    assert_rows_equal(text_files.read_exported_texts(spark, str(tmp_path)), posts)


def test_link_sheets_are_padded_and_round_trip(spark, tmp_path):
    entries = [
        (DAY_1, "pets", 0, "a"),
        (DAY_1, "pets", 2, "c,d"),
        (DAY_1, "food", 0, "e"),
    ]
    long_listing = [
        (DAY_2, "007", *entry)
        for entry in enumerate(["", *make_adversarial_strings(99)])
    ]
    for day, day_entries in ((DAY_1, entries), (DAY_2, long_listing)):
        links_df = make_df(
            spark, "run_date date, forum string, pos int, link string", day_entries
        )
        link_sheets.write_link_sheets(links_df, [day], str(tmp_path))

    short_sheet_path = tmp_path / "link_sheets/day=28_02_24/28_02_24_links_0.csv"
    header, *lines = short_sheet_path.read_text().split()
    assert (header, sorted(lines)) == (",0,1,2", ["food,e,,", 'pets,a,,"c,d"'])
    long_sheet = read_csv_records(
        tmp_path / "link_sheets/day=29_02_24", ["", *map(str, range(100))]
    )
    assert long_sheet == [["007", *(link for *_, link in long_listing)]]
    loaded_df = link_sheets.read_link_sheets(spark, [DAY_1, DAY_2], str(tmp_path))
    assert_rows_equal(loaded_df, entries + long_listing)


def test_link_sheets_preserve_run_date_century(spark, tmp_path):
    entries = [(date(1999, 12, 31), "pets", 0, "a"), (date(2100, 1, 1), "pets", 0, "b")]
    run_dates = [day for day, *_ in entries]
    links_df = make_df(
        spark, "run_date date, forum string, pos int, link string", entries
    )
    link_sheets.write_link_sheets(links_df, run_dates, str(tmp_path))
    assert_rows_equal(
        link_sheets.read_link_sheets(spark, run_dates, str(tmp_path)), entries
    )


def test_comment_documents_deserialize_to_source_posts(spark, data_dir):
    run_dates = {day for day, *_ in read_table_rows(data_dir, "post_links")}
    expected = {
        (day, forum): {}
        for day in run_dates
        for forum, _ in read_table_rows(data_dir, "forums")
    }
    texts = collect_rows(run_sql(crawl_sql.POST_COMMENT_TEXTS_SQL, data_dir))
    for day, forum, link, comments, _ in texts:
        expected[day, forum][link] = comments

    documents = collect_rows(files.build_comment_documents(spark, data_dir))
    assert sorted(row[:2] for row in documents) == sorted(expected)
    for day, forum, document, n_posts, n_comments in documents:
        posts = expected[day, forum]
        assert json.loads(document) == {forum: posts}
        assert (n_posts, n_comments) == (len(posts), sum(map(len, posts.values())))


def test_large_forum_is_split_into_multiple_documents(spark, tmp_path):
    texts = make_adversarial_strings(400)
    posts = [(DAY_1, "big", f"{i}{text}", [text, ""]) for i, text in enumerate(texts)]
    posts_df = make_df(
        spark, "run_date date, forum string, link string, comments array<string>", posts
    )
    forums_df = make_df(spark, "forums", [("big", 0), ("quiet", 1)])

    def write_and_load(posts_per_file: int) -> list[dict]:
        comment_files.write_documents(
            posts_df, forums_df, [DAY_1], str(tmp_path), posts_per_file
        )
        assert_rows_equal(
            comment_files.read_document_posts(spark, [DAY_1], str(tmp_path)), posts
        )
        load_table(
            spark, f"{tmp_path}/data", "comment_files", f"{tmp_path}/comments_json"
        )
        loaded_df = comment_files.file_posts(
            read_table(spark, f"{tmp_path}/data", "comment_files")
        )
        assert_rows_equal(loaded_df.select(*posts_df.columns), posts)
        return [
            json.loads(path.read_bytes())
            for path in tmp_path.glob("comments_json/*/*.json")
        ]

    documents = write_and_load(posts_per_file=101)
    assert [document["quiet"] for document in documents if "quiet" in document] == [{}]
    assert (
        len(documents) == 4
        and max(len(document["big"]) for document in documents) < 150
    )
    # A rerun that needs fewer files empties the leftover ones, so reloading drops their stale posts.
    assert write_and_load(posts_per_file=1000).count({}) == 3


def test_invalid_comment_files_are_quarantined_with_name_and_body(
    spark, awkward_dir, tmp_path
):
    audit_rows = collect_rows(run_sql(files_sql.AUDIT_COMMENT_FILES_SQL, awkward_dir))
    invalid_ids = {
        file_id for file_id, _, status, *_ in audit_rows if status == "invalid"
    }
    run_dates = sorted({day for _, day, *_ in audit_rows if day})
    invalid_df = comment_files.find_invalid_files(
        read_table(spark, awkward_dir, "comment_files")
    )
    comment_files.quarantine_files(invalid_df, run_dates, str(tmp_path))

    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("run_date")
    file_rows = read_table_rows(awkward_dir, "comment_files")
    assert_rows_equal(
        quarantined_df, [row for row in file_rows if row[0] in invalid_ids]
    )


@pytest.mark.parametrize("block_size", [1, 3])
def test_records_are_recovered_across_blocks(spark, data_dir, block_size):
    lines_df = read_table(spark, data_dir, "text_lines")
    records_df = text_files.recover_records(lines_df, block_size=block_size).drop(
        "cut_text"
    )
    assert_rows_equal(
        records_df,
        collect_rows(run_sql(files_sql.RECOVER_UNQUOTED_TEXTS_SQL, data_dir)),
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {i}\r" if i % 7 else "" for i in range(1, 500)]
    results_dir = tmp_path / "28_02_24_results"
    results_dir.mkdir()
    (results_dir / "rows.csv").write_bytes(
        "".join(line + "\n" for line in lines).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_rows(read_lines(spark, str(tmp_path)))
    assert_rows_equal(
        actual, [("28_02_24_results/rows.csv", *line) for line in enumerate(lines, 1)]
    )


def test_reload_adds_only_new_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "data")
    raw_dir.mkdir()
    for file_name in ["28_02_24.json", "29_02_24.json"]:
        (raw_dir / file_name).write_text('{"é": {}}', encoding="utf-8")
        load_table(spark, data_dir, "comment_files", str(raw_dir))
    assert_rows_equal(
        read_table(spark, data_dir, "comment_files").select("file_name", "body"),
        [("28_02_24.json", '{"é": {}}'), ("29_02_24.json", '{"é": {}}')],
    )


def test_reload_overwrites_modified_file_without_affecting_same_named_files(
    spark, tmp_path
):
    def write_and_load(source: str, **contents: str) -> list[tuple]:
        for subdir, content in contents.items():
            (tmp_path / "raw" / subdir).mkdir(parents=True, exist_ok=True)
            (tmp_path / "raw" / subdir / "28_02_24.csv").write_text(content)
        load_table(spark, f"{tmp_path}/data", "link_lines", f"{tmp_path}/{source}")
        return sorted(collect_rows(read_table(spark, f"{tmp_path}/data", "link_lines")))

    north_file = "28_02_24.csv (north)"
    south_file = "28_02_24.csv (south)"
    assert write_and_load("raw", north="a\nb\n", south="c\n") == [
        (north_file, 1, "a"),
        (north_file, 2, "b"),
        (south_file, 1, "c"),
    ]
    assert write_and_load("raw/n*/*.csv", north="d\n") == [
        (north_file, 1, "d"),
        (south_file, 1, "c"),
    ]


def test_saved_pages_load_unchanged(spark, tmp_path):
    contents = ["", " é😀\r\n<p\n", "x" * 3_000_000, None]
    fetch_attempts = [
        (i, DAY_1, at(0.5), "same", html) for i, html in enumerate(contents)
    ]
    pages_dir = save_pages(tmp_path / "saved pages", fetch_attempts)
    (tmp_path / "saved pages/unlisted.html").write_text("ignored")
    for _ in range(2):
        load_table(spark, f"{tmp_path}/data", "fetched_pages", pages_dir)
        assert_rows_equal(
            read_table(spark, f"{tmp_path}/data", "fetched_pages"), fetch_attempts
        )

    (tmp_path / "saved pages/manifest.jsonl").write_text('{"page_id": 9}')
    with pytest.raises(PySparkException, match="incomplete manifest entry"):
        load_table(spark, f"{tmp_path}/data", "fetched_pages", pages_dir)


def test_load_rejects_table_not_partitioned_by_file_name(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {})
    (tmp_path / "28_02_24.csv").write_text("a")
    with pytest.raises(ValueError, match="not divided by file_name"):
        load_table(spark, data_dir, "link_lines", f"{tmp_path}/28_02_24.csv")


def test_loads_default_forums_and_stop_words(spark, tmp_path):
    for table in ["forums", "stop_words"]:
        load_table(spark, str(tmp_path), table, None)
    forums_df = read_table(spark, str(tmp_path), "forums").select("ord", "forum")
    assert_rows_equal(forums_df, enumerate(DEFAULT_FORUMS))
    assert ("the",) in collect_rows(read_table(spark, str(tmp_path), "stop_words"))
