import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import random_prose, with_colliding_columns, words
from tests.support.tables import (
    make_arrow_table,
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    collect_rows,
)
from threadpulse.llm.tables import SCHEMAS
from threadpulse.storage import materialize

BENCHMARK_ITEM = random_prose(999, 25)
CLEAN_DOCS = {n: random_prose(n) for n in range(40)}
# The corrupted texts and the password below are synthetic test data.
JUNK_DOCS = {n: " | ".join(words(n, 80)) for n in range(40, 60)}
PLANTED_DOCS = {
    60: CLEAN_DOCS[1],
    61: random_prose(61, 20_000),
    62: random_prose(61, 20_000) + " more",
    63: f"{random_prose(63)} {BENCHMARK_ITEM} {random_prose(64)}",
    64: f"{random_prose(65)} password=made-up-word",
}


def documents(texts):
    return [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]


def write_corpus(directory, **tables):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in range(0, 60, 2)]
    rows = documents(CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS)
    return write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, corpus_dir):
    texts = CLEAN_DOCS | JUNK_DOCS | PLANTED_DOCS
    docs_df = input_df = with_colliding_columns(
        make_df(spark, SCHEMAS["documents"], documents(texts))
    )
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK_DOCS, (60, 62), (63,), ()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "secret_scan":
            texts[64] = f"{random_prose(65)} [REDACTED]"
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal([row[:5] for row in collect_rows(docs_df)], documents(texts))


def test_run_packs_remaining_docs_and_skips_completed_stages(
    spark, corpus_dir, tmp_path
):
    corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/output")
    mtimes_before = get_file_mtimes(tmp_path)
    packed_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/output")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [(n,) for n in (*CLEAN_DOCS, 61, 64)],
    )
    assert packed_df.filter(
        "sequence_id IS NULL OR length(ids) <> 4 * length"
    ).isEmpty()


def test_run_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (None, "x", "en", "web", 1),
    ]
    input_dir = write_corpus(
        tmp_path, documents=[*rows, *documents({3: "ka"}) * 2], benchmark=[(None, None)]
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "length"),
        [(1, 1), (3, 2)],
    )


def test_run_handles_empty_corpus(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])
