"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.tables import SCHEMAS

DAY_1 = date(2024, 2, 28)
DAY_2 = date(2024, 2, 29)
DAY_3 = date(2024, 3, 1)
SITE = "https://old.forum.example"

STOP_WORDS = ("the", "a", "of", "and", "is", "not", "very", "t", "don", "it", "don't")
LEMMAS = {"loved": "love", "better": "good", "cats": "cat"}
LEXICON = {
    "good": "positive",
    "love": "positive",
    "bad": "negative",
    "really": "increment",
    "very": "increment",
    "slightly": "decrement",
    "never": "revert",
    "not": "revert",
}


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on ``DAY_1``."""
    return datetime(2024, 2, 28, tzinfo=UTC) + timedelta(hours=hours)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY_1``."""
    return DAY_1 + timedelta(days=offset)


def link(code: str, forum: str = "pets") -> str:
    return f"{SITE}/r/{forum}/comments/{code}/title/"


def thread(code: str, forum: str = "pets") -> str:
    return link(code, forum) + "?sort=top"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "post_id bigint, text string", enumerate(texts))


def make_dictionaries(spark: SparkSession) -> Dictionaries:
    return Dictionaries(
        make_df(spark, "stop_words", [(term,) for term in STOP_WORDS]),
        make_df(spark, "form string, lemma string", LEMMAS.items()),
        make_df(spark, "word string, label string", LEXICON.items()),
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a table's rows without using Spark."""
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.5e-12)
        return left == right

    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file in ``directory``, including the header."""
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records.append(list(csv.reader(file)))
    return records


def read_csv_records(directory: Path, header: Sequence[str]) -> list[list[str]]:
    """Return the sorted data records, asserting that CSV files exist and all have ``header``."""
    files = read_csv_files(directory)
    assert files and all(records[0] == list(header) for records in files)
    return sorted(record for records in files for record in records[1:])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
