"""Tests for batch job output on disk, including reruns and crash recovery."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.pages import make_listing_page, make_simple_thread_page
from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    SITE,
    assert_rows_equal,
    at,
    read_csv_records,
    get_file_mtimes,
    make_df,
    link,
    collect_rows,
    thread,
)
from threadpulse.learning.lexicon import extend_lexicon
from threadpulse.operators.calendar import MissingInputError, filter_by_run_dates
from threadpulse.plans import archive, harvest, insight, rescoring
from threadpulse.plans.daily import run_daily
from threadpulse.plans.progress import ProgressTracker
from threadpulse.plans.registry import PostRegistry
from threadpulse.queries.jobs_sql import UPSERT_POST_REGISTRY_SQL
from threadpulse.settings import Settings
from threadpulse.sources.reports import REPORT_COLUMNS
from threadpulse.sources.tables import read_table
from threadpulse.sources.text_files import get_daily_texts_dataset

JOB_FAILURES = (Py4JJavaError, PySparkException)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_stage_commit(monkeypatch: pytest.MonkeyPatch, should_crash) -> None:
    """Crash a job after a stage writes its files but before it is marked as finished."""
    original_finish = ProgressTracker.finish

    def finish_or_crash(self, stage, days):
        if should_crash(stage, days):
            raise SimulatedCrash
        original_finish(self, stage, days)

    monkeypatch.setattr(ProgressTracker, "finish", finish_or_crash)


def read_report(output_dir, date_label: str) -> list[list[str]]:
    return read_csv_records(output_dir / f"reports/day={date_label}", REPORT_COLUMNS)


def make_comment_file_row(file_id: int, date_label: str, comments: list[str]) -> tuple:
    return (
        file_id,
        f"{date_label}.json",
        at(file_id),
        json.dumps({"pets": {thread("a"): comments}}),
    )


@pytest.fixture
def forums(spark):
    return make_df(spark, "forums", [("pets", 0), ("quiet", 1)])


@pytest.fixture
def pages(spark):
    rows = [
        (1, DAY_1, at(23), f"{SITE}/r/pets", make_listing_page(link("a"), link("b"))),
        (
            2,
            DAY_1,
            at(25),
            thread("a"),
            make_simple_thread_page("good,", "it is", "the"),
        ),
        (3, DAY_2, at(30), f"{SITE}/r/pets", make_listing_page()),
    ]
    return make_df(spark, "fetched_pages", rows)


def test_harvest_writes_documents_and_counts(spark, pages, forums, tmp_path):
    harvest.run_harvest(
        pages, forums, str(tmp_path), [DAY_1], Settings(comments_per_post=2)
    )

    assert [path.name for path in tmp_path.glob("comments_json/day=*")] == [
        "day=28_02_24"
    ]
    (document_path,) = tmp_path.glob("comments_json/*/[!.]*")
    expected_posts = {thread("a"): ["good,", "it is"], thread("b"): []}
    assert document_path.name == "28_02_24_comments_0.json"
    assert json.loads(document_path.read_text()) == {
        "pets": expected_posts,
        "quiet": {},
    }
    assert_rows_equal(
        harvest.harvest_counts(str(tmp_path)).read(spark),
        [("pets", 2, 2, 2, DAY_1), ("quiet", 0, 0, 0, DAY_1)],
    )


def test_daily_run_resumes_after_last_finished_stage(
    pages, forums, dictionaries, tmp_path
):
    def run_job(pages_df=pages, **options):
        return run_daily(pages_df, forums, dictionaries, str(tmp_path), **options)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        crash_before_stage_commit(monkeypatch, lambda stage, _: stage == "comments")
        run_job()
    (tmp_path / "comments_json/day=28_02_24/part-half-written.txt").write_text(
        '{"pets": {"x'
    )
    link_sheet_mtimes = get_file_mtimes(tmp_path / "link_sheets")

    expected = [("pets", thread("a"), 3, 1.0, DAY_1)]
    assert_rows_equal(run_job(), expected)
    assert get_file_mtimes(tmp_path / "link_sheets") == link_sheet_mtimes
    assert read_report(tmp_path, "28_02_24") == [[thread("a"), "1.0"]]
    assert read_report(tmp_path, "29_02_24") == []

    all_mtimes = get_file_mtimes(tmp_path)
    assert_rows_equal(run_job(), expected)
    assert get_file_mtimes(tmp_path) == all_mtimes

    assert_rows_equal(
        run_job(pages.filter("page_id <> 2"), run_dates=[DAY_1], rerun=True), []
    )
    assert read_report(tmp_path, "28_02_24") == []


def test_run_date_without_input_raises(spark, pages, forums, dictionaries, tmp_path):
    with pytest.raises(MissingInputError, match="2024-03-01"):
        run_daily(pages, forums, dictionaries, str(tmp_path), [DAY_1, DAY_3])
    with pytest.raises(MissingInputError, match="2024-02-28"):
        insight.publish_harvested_reports(spark, dictionaries, str(tmp_path), [DAY_1])
    assert not get_file_mtimes(tmp_path)


def test_report_fails_on_corrupt_comment_document(spark, dictionaries, tmp_path):
    partition_dir = tmp_path / "comments_json/day=28_02_24"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text('{"pets": {"cut off')
    with pytest.raises(JOB_FAILURES, match="damaged comment document"):
        insight.publish_harvested_reports(spark, dictionaries, str(tmp_path), [DAY_1])


def test_rerun_overwrites_only_target_partition(spark, dictionaries, tmp_path):
    output_dir = str(tmp_path)
    file_rows = [
        make_comment_file_row(1, "28_02_24", ['the, "of"\n', "good"]),
        make_comment_file_row(2, "29_02_24", ["good"]),
        (3, "29_02_24_other.json", at(3), "{"),
    ]
    insight.run_insight(
        make_df(spark, "comment_files", file_rows), dictionaries, output_dir
    )
    assert read_report(tmp_path, "29_02_24") == [[thread("a"), "1.0"]]
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 1
    day_1_mtimes = get_file_mtimes(tmp_path / "reports/day=28_02_24")

    file_rows += [
        make_comment_file_row(4, "29_02_24", []),
        (5, "29_02_24_other.json", at(5), "{}"),
    ]
    insight.publish_latest_report(
        make_df(spark, "comment_files", file_rows), dictionaries, output_dir
    )
    assert read_report(tmp_path, "28_02_24") == [[thread("a"), "1.0"]]
    assert get_file_mtimes(tmp_path / "reports/day=28_02_24") == day_1_mtimes
    assert read_report(tmp_path, "29_02_24") == []
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 0
    assert_rows_equal(
        get_daily_texts_dataset(output_dir).read(spark),
        [(thread("a"), 'the, "of"\n good', DAY_1), (thread("a"), None, DAY_2)],
    )


def test_backfill_skips_published_and_finished_days(spark, dictionaries, tmp_path):
    date_labels = ["28_02_24", "29_02_24", "01_03_24"]
    file_rows = [
        make_comment_file_row(*id_and_label, ["good"])
        for id_and_label in enumerate(date_labels)
    ]
    files_df = make_df(spark, "comment_files", file_rows)

    def run_backfill():
        return archive.backfill(
            files_df, [DAY_2], dictionaries, str(tmp_path), days_per_step=1
        )

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        crash_before_stage_commit(monkeypatch, lambda _, days: DAY_3 in days)
        run_backfill()
    day_1_mtimes = get_file_mtimes(tmp_path / "reports/day=28_02_24")

    assert_rows_equal(
        run_backfill(),
        [(0, "pets", thread("a"), DAY_1, 1.0), (2, "pets", thread("a"), DAY_3, 1.0)],
    )
    assert get_file_mtimes(tmp_path / "reports/day=28_02_24") == day_1_mtimes
    assert not (tmp_path / "reports/day=29_02_24").exists()


def test_rescoring_clears_partition_even_when_result_is_empty(
    spark, dictionaries, tmp_path
):
    output_dir = str(tmp_path)
    report_lines = [
        (f"{label}/0.csv", 2, "old,1.0") for label in ["28_02_24", "29_02_24"]
    ]
    archive.import_reports(make_df(spark, "report_lines", report_lines), output_dir)
    day_1_mtimes = get_file_mtimes(tmp_path / "archive/run_date=2024-02-28")

    posts_df = make_df(
        spark,
        "post_id bigint, run_date date, link string, text string",
        [(1, DAY_2, thread("a"), "bad"), (2, DAY_3, thread("b"), "good")],
    )
    for _ in range(2):
        archive.rerun_days(posts_df, dictionaries, output_dir)
        assert_rows_equal(
            archive.archive_table(output_dir).read(spark),
            [("old", 1.0, "archive", DAY_1), (thread("b"), 1.0, "rerun", DAY_3)],
        )
    assert get_file_mtimes(tmp_path / "archive/run_date=2024-02-28") == day_1_mtimes


def test_new_lexicon_republishes_only_affected_days(spark, dictionaries, tmp_path):
    texts = [
        (DAY_1, "good"),
        (DAY_1, "mid"),
        (DAY_1, None),
        (DAY_2, "lit"),
        (DAY_2, "good, lit"),
    ]
    texts += [(DAY_2, "good"), (DAY_3, "good, mid")]
    rows = [(i, day, thread(str(i)), text) for i, (day, text) in enumerate(texts)]
    posts_df = make_df(
        spark, "post_id bigint, run_date date, link string, text string", rows
    )
    rescoring.publish_with_keywords(posts_df, dictionaries, str(tmp_path))
    day_1_mtimes = get_file_mtimes(tmp_path / "reports/day=28_02_24")

    slang = [("lit", "positive"), ("mid", "negative"), ("good", "negative")]
    lexicon_df = extend_lexicon(
        dictionaries.lexicon, make_df(spark, "word string, label string", slang)
    )
    changes_df = rescoring.rescore_with_lexicon(
        lexicon_df, dictionaries.lemmas, str(tmp_path)
    )
    assert_rows_equal(
        changes_df.drop("run_date", "link"),
        [
            (0, 1.0, 1.0, "kept"),
            (3, 0.0, 1.0, "added"),
            (4, 1.0, 2.0, "rescored"),
            (5, 1.0, 1.0, "kept"),
            (6, 1.0, 0.0, "withdrawn"),
        ],
    )
    assert get_file_mtimes(tmp_path / "reports/day=28_02_24") == day_1_mtimes
    assert read_report(tmp_path, "29_02_24") == [
        [thread("3"), "1.0"],
        [thread("4"), "2.0"],
        [thread("5"), "1.0"],
    ]
    assert read_report(tmp_path, "01_03_24") == []

    all_mtimes = get_file_mtimes(tmp_path)
    rerun_changes_df = rescoring.rescore_with_lexicon(
        lexicon_df, dictionaries.lemmas, str(tmp_path)
    )
    assert_rows_equal(rerun_changes_df.select("change"), [("kept",)] * 4)
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_registry_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path
):
    links_df = read_table(spark, awkward_dir, "post_links")
    for day in [DAY_3, DAY_1, DAY_3, DAY_2, DAY_1]:
        PostRegistry(spark, str(tmp_path)).merge(filter_by_run_dates(links_df, [day]))
    failing_df = links_df.withColumn(
        "caption", F.raise_error("disk failure").cast("string")
    )
    with pytest.raises(JOB_FAILURES, match="disk failure"):
        PostRegistry(spark, str(tmp_path)).merge(failing_df)

    expected = collect_rows(run_sql(UPSERT_POST_REGISTRY_SQL, awkward_dir))
    assert_rows_equal(PostRegistry(spark, str(tmp_path)).read(), expected)
