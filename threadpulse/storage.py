"""Helpers for the shared checkpoint directory and file operations that Spark's readers lack."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadpulse-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, allows downstream column
    pruning, and gives the planner accurate size statistics. The files are deleted when the
    enclosing `staging_scope` exits or, if there is none, when the application ends.
    """
    spark = df.sparkSession
    staging_dir = make_scratch_path(spark, "staged")
    df.write.parquet(staging_dir)
    file_system, path = _resolve_hadoop_path(spark, staging_dir)
    if (scope := _staging_scope.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scope.callback(file_system.delete, path, True)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the files `materialize` wrote in the block, so they don't accumulate."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_staging_scope.reset, _staging_scope.set(cleanup_stack))
        yield


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_small_file(spark: SparkSession, location: str) -> str:
    """Read a small config or state file on the driver, avoiding the overhead of a Spark job."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file from the driver, without a Spark job. Fails if the file exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def list_file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` matching a glob, or ``[]`` if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(path, glob_filter)
    )


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a file. Fails if the destination already exists."""
    file_system, path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise RuntimeError(f"another job is writing {destination}")


def get_relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a file URI reported by Spark to a path relative to ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    encoded_path = F.replace(
        F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
    )
    return F.substr(F.url_decode(encoded_path), F.lit(len(prefix) + 1))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files.

    Spark's readers skip empty files. This reuses Spark's existing file listing, which never leaves
    the JVM.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    to_scala_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray
    uris = to_scala_seq(df._jdf.inputFiles())
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


class JsonStateStore:
    """A single-writer store for small JSON state, with atomic updates.

    Each update is committed by renaming a temporary file to the next version number, so an
    interrupted write leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        file_names = list_file_names(spark, folder, "*.json")
        self._number = max(
            (int(name.removesuffix(".json")) for name in file_names), default=0
        )

    def read(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been written."""
        while exists(self._spark, self._entry(self._number + 1)):
            self._number += 1
        if not self._number:
            return {}
        return json.loads(read_small_file(self._spark, self._entry(self._number)))

    def write(self, state: dict[str, Any]) -> None:
        """Commit a new state version. Fails if another writer has committed since the last read."""
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_small_file(
            self._spark, temp_path, json.dumps(state, indent=1, sort_keys=True)
        )
        rename(self._spark, temp_path, self._entry(self._number + 1))
        self._number += 1

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage Spark supports."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
