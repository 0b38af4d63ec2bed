"""Test scan counts and edge-case rows in keyword extraction for large threads."""

import pytest

from tests.support.scoring import reference_keywords
from tests.support.tables import (
    DAY_1,
    STOP_WORDS,
    assert_rows_equal,
    at,
    session_settings,
    write_tables,
)
from threadpulse.queries.keywords import whole_thread_keywords
from threadpulse.storage import materialize

# Synthetic (link, pos, body) comments. The large position gaps span separate blocks.
COMMENTS = [
    ("large", 1, "King of Spain is the King"),
    ("large", 2, None),
    ("large", None, "No place"),
    ("large", 2000, ""),
    ("large", 4000, "NASA and 42 cats. The King of Spain, King Kong"),
    ("wordless", 1, "the of"),
    ("wordless", 2000, "?!"),
    ("small", 1, "good cats"),
    (None, 1, "Lost cats"),
    (None, 2000, "Lost dogs"),
]


@pytest.fixture(scope="module")
def threads_dir(spark, tmp_path_factory) -> str:
    captures = [
        (i, DAY_1, "pets", *comment, at(0), at(0)) for i, comment in enumerate(COMMENTS)
    ]
    tables = {
        "post_comments": captures * 2,
        "stop_words": [(term,) for term in STOP_WORDS],
    }
    return write_tables(tmp_path_factory.mktemp("threads"), tables)


def test_limits_size_and_scans_of_materialized_counts(spark, threads_dir, monkeypatch):
    plans, materialized_dfs = [], []

    def record_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(
        "threadpulse.operators.thread_keywords.materialize", record_and_materialize
    )
    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, full_plan_conf):
        whole_thread_keywords(spark, threads_dir)

    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    (block_counts_df,) = (df for df in materialized_dfs if "sent_ids" in df.columns)
    block_counts_dir = block_counts_df.inputFiles()[0].split("/")[-2]
    assert sum(block_counts_dir in scan for scan in scans) == 2
    assert sum("link:string,block:bigint,text:string" in scan for scan in scans) == 1
    (phrases_df,) = (df for df in materialized_dfs if "keyword" in df.columns)
    assert_rows_equal(
        phrases_df.filter("n_words = 3").select("keyword", "tf"), [("king of spain", 2)]
    )


def test_handles_null_empty_and_duplicate_rows(spark, threads_dir):
    texts = [
        (
            "large",
            "King of Spain is the King\n\nNASA and 42 cats. The King of Spain, King Kong",
        ),
        ("small", "good cats"),
        # Blocks with a null link cannot be attributed to the same thread.
        (None, "Lost cats"),
        (None, "Lost dogs"),
    ]
    expected = [
        (DAY_1, "pets", link, rank, *keyword)
        for link, text in texts
        for rank, keyword in enumerate(reference_keywords(text), start=1)
    ]
    assert_rows_equal(whole_thread_keywords(spark, threads_dir), expected)
