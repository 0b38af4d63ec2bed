from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_rows_equal, make_df, session_settings
from threadpulse.sources.merged_table import UpsertTable
from threadpulse.storage import (
    JsonStateStore,
    exists,
    materialize,
    get_checkpoint_dir,
    staging_scope,
)


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), staging_scope():
        staged_files = materialize(spark.range(2)).inputFiles()
        assert all(exists(spark, path) for path in staged_files)
        raise ZeroDivisionError
    assert not any(exists(spark, path) for path in staged_files)
    assert_rows_equal(outer_df.union(materialize(spark.range(1))), [(0,), (0,)])


def test_state_store_rejects_stale_write(spark, tmp_path):
    store = JsonStateStore(spark, str(tmp_path))
    stale_store = JsonStateStore(spark, str(tmp_path))
    assert store.read() == stale_store.read() == {}
    store.write({"step": 1})
    with pytest.raises(RuntimeError, match="another job"):
        stale_store.write({"step": 2})
    assert (
        stale_store.read() == JsonStateStore(spark, str(tmp_path)).read() == {"step": 1}
    )


def test_upsert_table_skips_replayed_batches_and_compacts_parts(spark, tmp_path):
    schema = "key int, total bigint"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    assert_rows_equal(table.read(), [])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch_id in [0, 1, 1, 2, 3, 4, 5, 5, 6]:
            table.merge(make_df(spark, schema, [(-1, 1), (batch_id, 1)]), batch_id)
    assert_rows_equal(table.read(), [(-1, 7), *((key, 1) for key in range(7))])
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3
    superseded = table.superseded_parts()
    assert len(superseded) == 4
    assert not any(
        part in path for part in superseded for path in table.read().inputFiles()
    )
