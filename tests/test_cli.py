import json

import pytest

from tests.support.pages import make_listing_page, save_pages, make_simple_thread_page
from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    DAY_2,
    SITE,
    assert_rows_equal,
    at,
    read_csv_records,
    get_file_mtimes,
    link,
    collect_rows,
    thread,
    write_tables,
)
from threadpulse.cli import main
from threadpulse.plans.archive import archive_table
from threadpulse.queries.jobs_sql import RERUN_OVERWRITE_REPORTS_SQL
from threadpulse.queries.learning import learned_post_sentiment
from threadpulse.queries.streams_sql import STREAM_POST_TEXTS_SQL
from threadpulse.sources.reports import REPORT_COLUMNS
from threadpulse.streaming.captures import PostTextsJob

LEXICON_LINES = [(1, "good,positive")]


def make_comment_file_row(
    file_id: int, date_label: str, url: str, *comments: str
) -> tuple:
    return (
        file_id,
        f"{date_label}.json",
        at(file_id),
        json.dumps({"pets": {url: comments}}),
    )


def test_raw_files_to_audited_report_end_to_end(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "output"
    raw_files = {
        "comment_files": (
            "28_02_24.json",
            json.dumps({"pets": {thread("a"): ["Loved", "it"]}}),
        ),
        "lemma_lines": ("lemmas.txt", "love -> loved\tloves\n"),
        "sentiment_lines": ("sentiment.txt", "love,positive\n"),
        "stop_words": ("stop.txt", "It\r\n\nthe\n"),
    }
    for table, (file_name, content) in raw_files.items():
        (tmp_path / file_name).write_text(content)
        main(["load", table, str(tmp_path / file_name), "--data", data_dir])

    # Republishing and reloading a report overwrites the previous version.
    for _ in range(2):
        main(
            [
                "insight",
                "--data",
                data_dir,
                "--output",
                str(output_dir),
                "--date",
                "2024-02-28",
            ]
        )
        main(["load", "report_lines", str(output_dir / "reports"), "--data", data_dir])
    assert read_csv_records(output_dir / "reports/day=28_02_24", REPORT_COLUMNS) == [
        [thread("a"), "1.0"]
    ]

    main(
        [
            "query",
            "audit_report_archive",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/audit",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/audit").select("n_rows", "passed"), [(1, True)]
    )


def test_saved_pages_to_report_end_to_end(spark, tmp_path):
    pages = [
        (f"{SITE}/r/memes", make_listing_page(link("a"))),
        (thread("a"), make_simple_thread_page("good")),
    ]
    fetch_attempts = [(i, DAY_1, at(i), *page) for i, page in enumerate(pages)]
    (tmp_path / "words.txt").write_text("good,positive\n")
    data_args = ["--data", f"{tmp_path}/data"]
    main(
        [
            "load",
            "fetched_pages",
            save_pages(tmp_path / "saved", fetch_attempts),
            *data_args,
        ]
    )
    for table in ["lemma_lines", "sentiment_lines"]:
        main(["load", table, f"{tmp_path}/words.txt", *data_args])
    for table in ["forums", "stop_words"]:
        main(["load", table, *data_args])
    main(["daily", *data_args, "--output", str(tmp_path)])
    assert read_csv_records(tmp_path / "reports/day=28_02_24", REPORT_COLUMNS) == [
        [thread("a"), "1.0"]
    ]


def test_extending_lexicon_rescores_published_reports(spark, tmp_path):
    post = (1, DAY_1, "pets", thread("a"), "good, lit", at(0), None)
    data_dir = write_tables(
        tmp_path / "data", {"post_texts": [post], "sentiment_lines": LEXICON_LINES}
    )
    (tmp_path / "slang.txt").write_text("lit,positive\n")
    path_args = ["--data", data_dir, "--output", str(tmp_path)]
    main(["publish", *path_args])
    main(["adopt", *path_args, "--extend", "--lexicon", f"{tmp_path}/slang.txt"])
    assert read_csv_records(tmp_path / "reports/day=28_02_24", REPORT_COLUMNS) == [
        [thread("a"), "2.0"]
    ]


def test_stream_processes_all_available_input(spark, awkward_dir, tmp_path):
    main(["stream", "post-texts", "--data", awkward_dir, "--output", str(tmp_path)])
    expected = collect_rows(run_sql(STREAM_POST_TEXTS_SQL, awkward_dir))
    assert_rows_equal(PostTextsJob(spark, str(tmp_path)).result(), expected)


def test_settings_file_applies_unless_overridden_by_cli_option(spark, tmp_path):
    url, text = "https://example.org/a", "good cat"
    tables = {
        "comment_files": [make_comment_file_row(1, "28_02_24", url, text)],
        "post_texts": [(1, DAY_1, "pets", url, text, at(0), None)],
        "sentiment_lines": LEXICON_LINES,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    (tmp_path / "data/settings.toml").write_text(
        'keyword_count = 1\nsite_marker = "example.org"\n'
    )

    main(
        [
            "query",
            "extract_keywords",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/keywords",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/keywords").select("keywords"), [([text],)]
    )

    main(
        [
            "insight",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--keyword-count",
            "5",
        ]
    )
    assert read_csv_records(tmp_path / "reports/day=28_02_24", REPORT_COLUMNS) == [
        [url, "2.0"]
    ]


def test_backfill_does_not_overwrite_existing_reports(spark, tmp_path):
    date_labels = ["28_02_24", "29_02_24", "01_03_24"]
    tables = {
        "comment_files": [
            make_comment_file_row(*id_and_label, thread("a"), "good")
            for id_and_label in enumerate(date_labels)
        ],
        "report_lines": [("01_03_24/rows.csv", 1, ",".join(REPORT_COLUMNS))],
        "sentiment_lines": LEXICON_LINES,
    }
    path_args = [
        "--data",
        write_tables(tmp_path / "data", tables),
        "--output",
        str(tmp_path),
    ]
    main(["insight", *path_args, "--date", DAY_2.isoformat()])
    report_mtimes = get_file_mtimes(tmp_path / "reports/day=29_02_24")

    main(["backfill", *path_args])
    assert get_file_mtimes(tmp_path / "reports/day=29_02_24") == report_mtimes
    partitions = sorted(path.name for path in tmp_path.glob("reports/day=*"))
    assert partitions == ["day=28_02_24", "day=29_02_24"]


def test_rescores_imported_reports(spark, awkward_dir, tmp_path):
    for command in ["import-reports", "rescore"]:
        main([command, "--data", awkward_dir, "--output", str(tmp_path)])
    archive_df = (
        archive_table(str(tmp_path))
        .read(spark)
        .select("run_date", *REPORT_COLUMNS, "origin")
    )
    assert_rows_equal(
        archive_df, collect_rows(run_sql(RERUN_OVERWRITE_REPORTS_SQL, awkward_dir))
    )


def test_saved_model_reproduces_holdout_predictions(spark, sample_dir, tmp_path):
    path_args = ["--data", sample_dir, "--output", str(tmp_path)]
    main(["learn", *path_args])
    main(["predict", *path_args, "--model", f"{tmp_path}/model"])

    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").select(
        "post_id", "probability"
    )
    holdout_df = learned_post_sentiment(spark, sample_dir).select(
        "post_id", "probability"
    )
    assert_rows_equal(
        predictions_df.join(holdout_df, "post_id", "semi"), collect_rows(holdout_df)
    )
    assert ",positive" in "".join(
        path.read_text() for path in tmp_path.glob("lexicon/part-*")
    )


@pytest.mark.parametrize(
    ("options", "saved"),
    [
        (["--date", "28_02_24"], ""),
        (["--keyword-count", "0"], ""),
        ([], "keywords = 3"),
        ([], "keyword_count = 2.5"),
        ([], "keyword_count ="),
    ],
)
def test_invalid_options_or_settings_exit_with_usage_error(
    spark, tmp_path, options, saved
):
    (tmp_path / "settings.toml").write_text(saved)
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "daily",
                "--data",
                str(tmp_path),
                "--output",
                f"{tmp_path}/output",
                *options,
            ]
        )
