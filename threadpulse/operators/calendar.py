"""Run date helpers. The number of dates is small and bounded, so they are held in a list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.days import (
    date_array_literal,
    parse_date_prefix,
    run_date_in,
    format_day_label,
)


class MissingInputError(RuntimeError):
    """Raised when a requested run date has no input data."""

    def __init__(self, input_name: str, days: Sequence[date]) -> None:
        super().__init__(
            f"no {input_name} for {', '.join(day.isoformat() for day in days)}"
        )


def with_run_date_from_file_name(files: DataFrame) -> DataFrame:
    """Add ``run_date``, parsed from the ``file_name`` prefix, or null if there is no date prefix."""
    return files.withColumn("run_date", parse_date_prefix(F.col("file_name")))


def filter_files_by_dates(files: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep files whose name starts with one of ``days``, allowing Parquet predicate pushdown."""
    return files.filter(
        " OR ".join(f"startswith(file_name, '{format_day_label(d)}')" for d in days)
        or "false"
    )


def get_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null run dates of ``df`` in ascending order."""
    return sorted(day for (day,) in df.select("run_date").distinct().collect() if day)


def filter_by_run_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep rows whose ``run_date`` is in ``days``."""
    return df.filter(run_date_in(days))


def resolve_run_dates(
    df: DataFrame, run_dates: Sequence[date] | None, input_name: str
) -> list[date]:
    """Return the requested run dates, or all run dates in ``df`` if ``run_dates`` is None.

    Raises `MissingInputError` if a requested date has no rows, since an empty report would hide
    the outage.
    """
    if run_dates is None:
        return get_run_dates(df)
    available_dates = get_run_dates(filter_by_run_dates(df, run_dates))
    if missing := sorted(set(run_dates) - set(available_dates)):
        raise MissingInputError(input_name, missing)
    return available_dates


def cross_join_forum_dates(forums: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return a ``(run_date, forum)`` row for every combination of date and forum."""
    return forums.select(F.explode(date_array_literal(days)).alias("run_date"), "forum")
