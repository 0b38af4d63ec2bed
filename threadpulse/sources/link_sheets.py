"""Link sheets: CSV files with header ``,0,1,...``, one row per forum, one column per position."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F

from threadpulse.functions.delimited import parse_csv_fields
from threadpulse.operators.calendar import with_run_date_from_file_name
from threadpulse.operators.listings import link_columns
from threadpulse.sources.day_folders import DailyPartitionedDataset, NumberedFileDataset
from threadpulse.storage import materialize


def write_link_sheets(
    entries: DataFrame, days: Sequence[date], output_dir: str
) -> DataFrame:
    """Overwrite the sheets for ``days`` in ``<output_dir>/link_sheets`` and read back the entries.

    Each listing comes from a single page, so it is written as one row regardless of its length.
    Shorter rows are padded.
    """
    links_by_pos = F.map_from_entries(F.collect_list(F.struct("pos", "link"))).alias(
        "links"
    )
    listings = entries.groupBy("run_date", "forum").agg(
        links_by_pos, F.max("pos").alias("last_pos")
    )
    observation = Observation()
    listings = materialize(
        listings.observe(observation, F.max("last_pos").alias("pos"))
    )
    width = (observation.get["pos"] or 0) + 1
    link_exprs = (
        f"links[{pos}] AS {name}" for pos, name in enumerate(link_columns(width))
    )
    _get_link_sheets_dataset(output_dir, width).replace(
        listings.selectExpr("run_date", "forum", *link_exprs), days
    )
    return _read_entries(entries.sparkSession, days, output_dir, width)


def read_link_sheets(
    spark: SparkSession, days: Sequence[date], output_dir: str
) -> DataFrame:
    """Read the entries that `write_link_sheets` wrote for ``days``. Sheet widths may differ."""
    lines = DailyPartitionedDataset(
        f"{output_dir}/link_sheets", "text", "line string"
    ).read(spark, days)
    headers = lines.filter(F.col("line").rlike(r"^,[,\d]++$"))
    width = headers.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0] or 1
    return _read_entries(spark, days, output_dir, width)


def banded_sheets(output_dir: str, width: int) -> DailyPartitionedDataset:
    """Return the dataset of human-readable sheets with ``width`` links per row.

    The layout matches the output of `listings.pivot_links`.
    """
    schema = f"forum string, band int, {_build_link_columns_ddl(width)}"
    return DailyPartitionedDataset(f"{output_dir}/banded_sheets", "csv", schema)


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of link sheets from a crawler or a harvest run into one row per link.

    The number of columns can vary by file. Lines with no forum or with malformed quoting are
    skipped, as are files with no date in their name.
    """
    df = with_run_date_from_file_name(lines.filter("line_no > 1")).filter(
        F.col("run_date").isNotNull()
    )
    return (
        df.withColumn("fields", parse_csv_fields(F.col("line")))
        .selectExpr("*", "nullif(fields[0], '') AS forum")
        .selectExpr("*", "posexplode(if(forum IS NULL, NULL, fields)) AS (field, link)")
        .filter("field > 0 AND link <> ''")
        .selectExpr(
            "file_name", "line_no", "field - 1 AS pos", "run_date", "forum", "link"
        )
    )


class _LinkSheetDataset(NumberedFileDataset):
    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return super()._reader(spark).option("maxColumns", self.schema.count(",") + 2)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that quotes empty links but not the first header cell or the padding.

        Spark writes an empty column name the same way as an empty string, so empty strings and
        nulls are swapped before writing.
        """
        swap_exprs = (
            f"CASE WHEN {name} IS NULL THEN '' WHEN {name} <> '' THEN {name} END"
            for name in df.columns
        )
        header_names = (
            "" if name == "forum" else name.removeprefix("link_") for name in df.columns
        )
        writer = super()._writer(df.selectExpr(*swap_exprs).toDF(*header_names))
        return writer.options(emptyValue="", nullValue='""')


def _read_entries(
    spark: SparkSession, days: Sequence[date], output_dir: str, width: int
) -> DataFrame:
    unpivot_expr = f"posexplode(array({', '.join(link_columns(width))})) AS (pos, link)"
    df = _get_link_sheets_dataset(output_dir, width).read(spark, days)
    return df.selectExpr("run_date", "forum", unpivot_expr).filter("link IS NOT NULL")


def _get_link_sheets_dataset(output_dir: str, width: int) -> DailyPartitionedDataset:
    schema = f"forum string, {_build_link_columns_ddl(width)}"
    return _LinkSheetDataset(
        f"{output_dir}/link_sheets", "csv", schema, "links_{}.csv", blank=",0\n"
    )


def _build_link_columns_ddl(width: int) -> str:
    return ", ".join(f"{name} string" for name in link_columns(width))
