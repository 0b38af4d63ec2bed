"""Daily vocabulary sketches per forum, which can be merged to query any date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from threadpulse.operators.calendar import resolve_run_dates, filter_by_run_dates
from threadpulse.operators.sketches import build_vocabulary_sketches
from threadpulse.sources.day_folders import DailyPartitionedDataset


def sketch_table(output_dir: str) -> DailyPartitionedDataset:
    """Return the sketch table in ``<output_dir>/vocabulary`` (up to about 32 KB per forum and day)."""
    return DailyPartitionedDataset(
        f"{output_dir}/vocabulary",
        "parquet",
        "forum string, terms binary, links binary",
    )


def write_daily_sketches(
    captures: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    run_dates: Sequence[date] | None = None,
) -> None:
    """Write vocabulary sketches to `sketch_table` for ``run_dates`` or all dates in ``captures``."""
    dates = resolve_run_dates(captures, run_dates, "captured comments")
    sketch_table(output_dir).replace(
        build_vocabulary_sketches(filter_by_run_dates(captures, dates), stop_words),
        dates,
    )
