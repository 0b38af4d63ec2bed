"""Test that streaming results are independent of input order, batch boundaries and replays."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    make_arrow_table,
    assert_rows_equal,
    at,
    make_df,
    link,
    collect_rows,
    read_table_rows,
    thread,
)
from threadpulse.operators.visits import count_visits
from threadpulse.queries import streams_sql
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.tables import stream_table
from threadpulse.streaming.captures import (
    CaptureIngestJob,
    DeliveryMonitorJob,
    ForumSentimentJob,
    PostTextsJob,
)
from threadpulse.streaming.files import FileReportsJob
from threadpulse.streaming.posts import KeywordTrendsJob, PositivePostsJob
from threadpulse.streaming.visits import VisitCountsJob, union_crawl_events

# Job class -> (factory for extra arguments, source tables, SQL for the expected result).
CASES = {
    CaptureIngestJob: (
        lambda _: [],
        ["post_comments"],
        streams_sql.STREAM_COMMENT_INGEST_SQL,
    ),
    DeliveryMonitorJob: (
        lambda _: [],
        ["post_comments"],
        streams_sql.STREAM_DELIVERY_MONITOR_SQL,
    ),
    PostTextsJob: (lambda _: [], ["post_comments"], streams_sql.STREAM_POST_TEXTS_SQL),
    ForumSentimentJob: (
        lambda dictionaries: [dictionaries.lemmas, dictionaries.lexicon],
        ["post_comments"],
        streams_sql.STREAM_FORUM_MOOD_SQL,
    ),
    PositivePostsJob: (
        lambda dictionaries: [dictionaries],
        ["post_texts"],
        streams_sql.STREAM_POSITIVE_POSTS_SQL,
    ),
    KeywordTrendsJob: (
        lambda dictionaries: [dictionaries.stop_words],
        ["post_texts"],
        streams_sql.STREAM_KEYWORD_TRENDS_SQL,
    ),
    FileReportsJob: (
        lambda dictionaries: [dictionaries],
        ["comment_files"],
        streams_sql.STREAM_COMMENT_FILE_REPORTS_SQL,
    ),
    VisitCountsJob: (
        lambda _: [],
        ["post_links", "post_comments"],
        streams_sql.STREAM_LINK_COMMENT_MATCH_SQL,
    ),
}


@pytest.mark.parametrize("job_class", CASES)
def test_recovers_from_crash_with_out_of_order_batches(
    spark, awkward_dir, tmp_path, job_class
):
    make_extra_args, tables, sql = CASES[job_class]
    dictionaries = DataFolder(spark, awkward_dir).dictionaries
    job_args = [spark, str(tmp_path / "job"), *make_extra_args(dictionaries)]

    def write_input_part(part: int) -> None:
        for name in tables:
            rows = read_table_rows(awkward_dir, name)
            random.Random(4).shuffle(rows)
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows[part::3]), table_dir / f"{part}.parquet"
            )

    def read_stream():
        streams = [
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in tables
        ]
        return (
            union_crawl_events(*streams) if job_class is VisitCountsJob else streams[0]
        )

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was committed")

    write_input_part(0)
    write_input_part(1)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        CrashingJob(*job_args).catch_up(read_stream())
    write_input_part(2)
    expected = collect_rows(run_sql(sql, awkward_dir))
    assert expected
    assert_rows_equal(job_class(*job_args).catch_up(read_stream()), expected)


def test_ingest_is_idempotent_for_redelivered_file(spark, awkward_dir, tmp_path):
    table_dir = tmp_path / "post_comments.parquet"
    table_dir.mkdir()
    expected = collect_rows(run_sql(streams_sql.STREAM_COMMENT_INGEST_SQL, awkward_dir))
    for name in ["first.parquet", "again.parquet"]:
        shutil.copy(f"{awkward_dir}/post_comments.parquet", table_dir / name)
        job = CaptureIngestJob(spark, str(tmp_path / "job"))
        assert_rows_equal(
            job.catch_up(stream_table(spark, str(tmp_path), "post_comments")), expected
        )


def test_delivery_monitor_counts_late_data_and_ignores_duplicates(spark, tmp_path):
    table_dir = tmp_path / "post_comments.parquet"
    table_dir.mkdir()
    job = DeliveryMonitorJob(spark, str(tmp_path / "job"))
    for file_index, hours in enumerate([[900, 901], [0, 1, 2], [0, 900]]):
        captures = [
            (hour, DAY_1, "pets", "a", 1, "text", at(0), at(hour)) for hour in hours
        ]
        pq.write_table(
            make_arrow_table("post_comments", captures),
            table_dir / f"{file_index}.parquet",
        )
        job.catch_up(stream_table(spark, str(tmp_path), "post_comments"))
    assert_rows_equal(
        job.result(), [(at(h), 1, 0, int(h > 1), h * 3600) for h in [0, 1, 2, 900, 901]]
    )


def test_visit_counts_process_only_new_captures(spark, tmp_path, monkeypatch):
    job = VisitCountsJob(spark, str(tmp_path))
    counted_ids = []

    def apply_batch(batch_id: int, entries: list[tuple], capture_ids: range) -> None:
        captures = [
            (i, DAY_1, "pets", thread("a"), 1, None, at(0.5), at(1))
            for i in capture_ids
        ]
        tables = make_df(spark, "post_links", entries), make_df(
            spark, "post_comments", captures
        )
        job.apply(union_crawl_events(*tables), batch_id)

    def count_visits_spy(entries, captures):
        counted_ids.extend(collect_rows(captures.select("capture_id")))
        return count_visits(entries, captures)

    entry = (DAY_1, "pets", 0, link("a"), None, at(0))
    apply_batch(0, [entry], range(50))
    monkeypatch.setattr("threadpulse.streaming.visits.count_visits", count_visits_spy)
    apply_batch(1, [entry], range(49, 51))
    assert counted_ids == [(50,)]
    assert_rows_equal(job.result(), [(*entry[:4], 51, at(0.5))])


def test_only_newer_file_version_retracts_report(spark, dictionaries, tmp_path):
    job = FileReportsJob(spark, str(tmp_path), dictionaries)

    def apply_batch(batch_id: int, hour: int, body: str) -> list[tuple]:
        file_version = (hour, "28_02_24.json", at(hour), body)
        job.apply(make_df(spark, "comment_files", [file_version]), batch_id)
        return collect_rows(job.result().select("file_id"))

    positive_body = '{"pets": {"old.forum": ["good"]}}'
    assert apply_batch(0, 5, positive_body) == [(5,)]
    assert apply_batch(1, 4, positive_body) == [(5,)]
    assert apply_batch(2, 6, "{") == []
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_name", "body"
    )
    assert_rows_equal(quarantined_df, [("28_02_24.json", "{")])
