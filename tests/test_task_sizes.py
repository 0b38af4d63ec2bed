"""Test that partitions stay small for tasks that sort tokens, regardless of the post count."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support.scoring import random_text
from tests.support.tables import DAY_1, STOP_WORDS, at, link, thread, write_tables
from threadpulse.operators import partitioning
from threadpulse.operators.tokens import tokenize
from threadpulse.queries.catalog import get_all_queries

POSTS_PER_CORE = 200

QUERIES = [
    "distinct_keywords",
    "post_key_sentences",
    "keyword_annotations",
    "top_attention_posts",
    "backfill_missing_reports",
    "report_from_comment_rows",
    "evaluate_score_variants",
    "natural_keywords",
    "annotate_posts",
]


@pytest.fixture(scope="module")
def texts(spark) -> list[str]:
    """Generate synthetic post texts."""
    rng = random.Random(5)
    count = POSTS_PER_CORE * spark.sparkContext.defaultParallelism
    return [random_text(rng, 20) for _ in range(count)]


@pytest.fixture(scope="module")
def busy_dir(texts, tmp_path_factory) -> str:
    """Write the same posts in every input format and return the data directory."""
    posts, now = list(enumerate(texts)), at(1)
    document = json.dumps({"pets": {thread(f"p{i}"): [text] for i, text in posts}})
    tables = {
        "forums": [("pets", 1)],
        "stop_words": [(term,) for term in STOP_WORDS],
        "post_texts": [
            (i, DAY_1, "pets", thread(f"p{i}"), text, now, i % 2) for i, text in posts
        ],
        "post_links": [
            (DAY_1, "pets", i, link(f"p{i}"), "1 comment", now) for i, _ in posts
        ],
        "post_comments": [
            (i, DAY_1, "pets", thread(f"p{i}"), 1, text, now, now) for i, text in posts
        ],
        "comment_files": [(1, "28_02_24.json", now, document)],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize("name", QUERIES)
def test_partition_size_lets_sorts_share_task_budget(
    spark, texts, busy_dir, monkeypatch, name
):
    budget_bytes = (
        sum(len(text.encode()) for text in texts)
        / spark.sparkContext.defaultParallelism
    )
    max_partition_sizes = []

    def measure_and_tokenize(posts, *args):
        partition_sizes = posts.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("text"))
        )
        max_partition_sizes.append(max(size for _, size in partition_sizes.collect()))
        return tokenize(posts, *args)

    compressed_bytes = budget_bytes / partitioning.TEXT_COMPRESSION
    monkeypatch.setattr(partitioning, "TEXT_BYTES_PER_TASK", compressed_bytes)
    monkeypatch.setattr(partitioning, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr("threadpulse.operators.keywords.tokenize", measure_and_tokenize)
    get_all_queries()[name](spark, busy_dir)
    assert max_partition_sizes and max(max_partition_sizes) < budget_bytes / 4
