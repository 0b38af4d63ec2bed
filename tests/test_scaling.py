"""Test physical query plans and the code paths reached only by large or skewed data."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    at,
    make_df,
    link,
    collect_rows,
    session_settings,
    thread,
    write_tables,
)
from threadpulse.operators import graphs
from threadpulse.operators.calendar import filter_by_run_dates
from threadpulse.operators.comments import find_comment_gaps
from threadpulse.operators.partitioning import (
    as_lookup,
    repartition_texts,
    fits_broadcast,
    compute_num_partitions,
)
from threadpulse.operators.ranking import with_row_number
from threadpulse.operators.visits import count_visits
from threadpulse.plans import archive, insight
from threadpulse.queries import crawl, crawl_sql, keywords, sentiment, streams_sql
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.tables import read_table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(df))


def test_keyword_plan_has_one_shuffle_and_few_sorts_and_windows(spark, sample_dir):
    result_df = keywords.top_keywords(spark, sample_dir)
    assert get_shuffle_keys(result_df) == ["post_id"]
    # Three sorts for the per-term distinct counts, one for text order and one for ranking.
    assert get_executed_plan(result_df).count("- Sort ") == 5
    assert get_executed_plan(result_df).count("- Window ") == 6
    assert "ReadSchema: struct<post_id:bigint,text:string>" in get_executed_plan(
        result_df
    )


def test_scoring_adds_no_shuffle(spark, sample_dir):
    assert get_shuffle_keys(sentiment.keyword_word_polarity(spark, sample_dir)) == [
        "post_id"
    ]


def test_top_comments_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 8, Partial" in get_executed_plan(
        crawl.top_comments(spark, sample_dir)
    )


def test_post_comment_texts_pushes_down_position_filter(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(pos,8)" in get_executed_plan(
            crawl.post_comment_texts(spark, sample_dir)
        )


@pytest.mark.parametrize("job", ["dated", "latest", "backfill"])
def test_single_day_run_scans_and_validates_only_that_days_file_bodies(
    spark, dictionaries, tmp_path, monkeypatch, job
):
    file_rows = [
        (i, f"{label}.json", at(i), "{}")
        for i, label in enumerate(["29_02_24", "x", "28_02_24"])
    ]
    files_df = read_table(
        spark, write_tables(tmp_path, {"comment_files": file_rows}), "comment_files"
    )
    plans, original_write = [], type(files_df).write
    monkeypatch.setattr(
        type(files_df),
        "write",
        property(
            lambda df: plans.append(get_executed_plan(df)) or original_write.fget(df)
        ),
    )
    job_runners = {
        "dated": lambda: insight.run_insight(
            files_df, dictionaries, str(tmp_path), [DAY_1]
        ),
        "latest": lambda: insight.publish_latest_report(
            files_df, dictionaries, str(tmp_path)
        ),
        "backfill": lambda: archive.backfill(
            files_df, [DAY_2], dictionaries, str(tmp_path)
        ),
    }
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job_runners[job]()
    (scan,) = re.findall(
        r"FileScan.*ReadSchema: struct<[^>]*written_at:timestamp,body:string>",
        "\n".join(plans),
    )
    assert (
        "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,28_02_24)]"
        in scan
    )
    assert "".join(plans).count("RLIKE(body") == 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("file_name"), [("x.json",)]
    )


def test_partition_count_scales_with_filtered_text_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("threadpulse.operators.partitioning.TEXT_BYTES_PER_TASK", 100)
    posts_df = read_table(spark, sample_dir, "post_texts")
    full_df, one_day_df = (
        repartition_texts(df, "post_id")
        for df in (posts_df, filter_by_run_dates(posts_df, [DAY_1]))
    )
    assert 5 * one_day_df.rdd.getNumPartitions() <= full_df.rdd.getNumPartitions()


def test_broadcast_requires_known_size_within_threshold(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "lemma_lines")
    assert fits_broadcast(lines_df)
    assert not fits_broadcast(spark.createDataFrame([("size unknown",)], "line string"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(lines_df)


@pytest.mark.parametrize(
    ("megabytes", "cores", "tasks"),
    [(0, 8, 1), (2, 8, 8), (72, 8, 16), (2, 4000, 128), (10**8, 4000, 200_000)],
)
def test_partition_count_is_multiple_of_cores_unless_partitions_would_be_too_small(
    megabytes, cores, tasks
):
    assert compute_num_partitions(megabytes * 2**20, cores) == tasks


def test_skew_join_splits_hot_key_when_lookup_cannot_be_broadcast(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    with session_settings(spark, NO_BROADCAST | skew_conf):
        skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
            "key", F.expr("if(id % 3 = 0, -1, id)")
        )
        joined_df = skewed_df.join(as_lookup(skewed_df.groupBy("key").count()), "key")
        assert len(collect_rows(joined_df)) == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = spark.range(5000).selectExpr("id * 7919 % 5000 AS key")
        assert_rows_equal(
            with_row_number(df, ["key"], "number"), [(i, i) for i in range(5000)]
        )


def test_finds_comment_gaps_across_blocks(spark, tmp_path):
    # Use every subset of nine positions so that gaps start a block, fall inside one or span it entirely.
    captures = [
        (
            bitmask * 10 + pos,
            DAY_1,
            "pets",
            thread(str(bitmask)),
            pos,
            "text",
            at(0),
            at(0),
        )
        for bitmask in range(512)
        for pos in range(1, 10)
        if bitmask >> (pos - 1) & 1
    ]
    data_dir = write_tables(tmp_path, {"post_comments": captures})
    gaps_df = find_comment_gaps(
        read_table(spark, data_dir, "post_comments"), block_size=3
    )
    assert_rows_equal(
        gaps_df, collect_rows(run_sql(crawl_sql.COMMENT_GAPS_SQL, data_dir))
    )


def test_visit_counts_match_sql_for_repeatedly_listed_thread(spark, tmp_path):
    rng = random.Random(9)

    def random_timestamp():
        return at(0) + timedelta(
            seconds=20 * rng.randrange(900), microseconds=rng.randrange(2)
        )

    entries = [
        (DAY_1, "pets", pos, link(rng.choice("aab")), None, random_timestamp())
        for pos in range(300)
    ]
    captures = [
        (
            i,
            DAY_1,
            "pets",
            thread("b" if i < 4 else "a"),
            1,
            None,
            random_timestamp(),
            at(9),
        )
        for i in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, {"post_links": entries, "post_comments": captures * 2}
    )
    visits_df = count_visits(
        *DataFolder(spark, data_dir).tables("post_links", "post_comments")
    )
    assert_rows_equal(
        visits_df,
        collect_rows(run_sql(streams_sql.STREAM_LINK_COMMENT_MATCH_SQL, data_dir)),
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(10).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 999))]
    edges += [(1000, 1001), (1001, 1002), (1002, 1000)]
    with session_settings(spark, NO_BROADCAST):
        components = collect_rows(
            graphs.connected_components(make_df(spark, "a int, b int", edges))
        )
    assert_rows_equal(
        components, [(i, i // 500 * 500, 500 if i < 1000 else 3) for i in range(1003)]
    )


def test_page_rank_without_broadcast_joins(spark):
    edges_df = make_df(
        spark, "a string, b string, weight bigint", [("hub", "x", 3), ("y", "hub", 1)]
    )
    hub = x = y = 1 / 3
    for _ in range(7):
        hub, x, y = (
            0.05 + 0.85 * (x + y),
            0.05 + 0.85 * hub * 3 / 4,
            0.05 + 0.85 * hub / 4,
        )
    with session_settings(spark, NO_BROADCAST):
        assert_rows_equal(
            graphs.page_rank(edges_df, steps=7),
            [("hub", 4, hub), ("x", 3, x), ("y", 1, y)],
        )
    assert hub + x + y == pytest.approx(1)


def test_label_propagation_without_broadcast_joins(spark):
    edges = [("good", "x", 3), ("x", "y", 1), ("far", "off", 1)]
    edges_df = make_df(spark, "a string, b string, weight bigint", edges)
    seeds_df = make_df(
        spark, "node string, mass double", [("good", 1.0), ("unused", 1.0)]
    )
    x = y = 0.0
    for _ in range(7):
        x, y = (3 + y) / 4, x
    with session_settings(spark, NO_BROADCAST):
        propagated_df = graphs.propagate_labels(edges_df, seeds_df, steps=7)
        assert_rows_equal(
            propagated_df, [("x", x), ("y", y), ("far", 0.0), ("off", 0.0)]
        )
