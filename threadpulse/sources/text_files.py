"""Write post texts as quoted ``link,text`` CSV, and parse legacy unquoted files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import collect_in_order
from threadpulse.functions.links import SORT_BY_TOP_QUERY, is_internal_link
from threadpulse.functions.text import null_if_empty
from threadpulse.operators.calendar import with_run_date_from_file_name
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.day_folders import (
    CSV_OPTIONS,
    DailyPartitionedDataset,
    csv_read_options,
)

EXPORT_SCHEMA = "post_id bigint, run_date date, link string, text string"

_RECORD_START_PATTERN = rf"^(https://[^ \t]*?\Q{SORT_BY_TOP_QUERY}\E),"


def get_daily_texts_dataset(output_dir: str) -> DailyPartitionedDataset:
    """Return the dataset of ``link,text`` CSV files in ``<output_dir>/texts``."""
    return DailyPartitionedDataset(
        f"{output_dir}/texts", "csv", "link string, text string"
    )


def export_texts(posts: DataFrame, output_dir: str) -> None:
    """Export posts as CSV to ``<output_dir>/text_export``, overwriting any previous export."""
    df = posts.select("post_id", "run_date", "link", "text")
    df.write.options(**CSV_OPTIONS).mode("overwrite").csv(f"{output_dir}/text_export")


def read_exported_texts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back the rows written by `export_texts`. The round trip is lossless."""
    reader = spark.read.options(**csv_read_options()).schema(EXPORT_SCHEMA)
    return reader.csv(f"{output_dir}/text_export")


def parse_unquoted_lines(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Naively parse unquoted files as one record per line, truncating each text at its first comma.

    Continuation lines are dropped unless they happen to start like a link.
    """
    df = with_run_date_from_file_name(lines.filter("line_no > 1")).select(
        "file_name",
        "line_no",
        "run_date",
        _extract_field(F.col("line"), 1).alias("link"),
        null_if_empty(_extract_field(F.col("line"), 2)).alias("text"),
    )
    return df.filter(is_internal_link(F.col("link"), settings))


def recover_records(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS, block_size: int = 65536
) -> DataFrame:
    """Reassemble multiline records from unquoted files, preserving embedded commas and newlines.

    A record starts at a line that begins with a thread URL and a comma, and runs up to the next
    such line. ``cut_text`` is the truncated text that `parse_unquoted_lines` returns for it.
    """
    records = (
        _assign_lines_to_records(lines.filter("line_no > 1"), block_size)
        .groupBy("file_name", "start")
        .agg(collect_in_order(F.col("line"), F.col("line_no")).alias("lines"))
    )
    first_line = F.col("lines")[0]
    link = F.regexp_extract(first_line, _RECORD_START_PATTERN, 1)
    has_internal_link = is_internal_link(_extract_field(first_line, 1), settings)
    return with_run_date_from_file_name(records).select(
        "file_name",
        F.col("start").alias("line_no"),
        "run_date",
        link.alias("link"),
        null_if_empty(F.substr(F.array_join("lines", "\n"), F.length(link) + 2)).alias(
            "text"
        ),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.when(has_internal_link, null_if_empty(_extract_field(first_line, 2))).alias(
            "cut_text"
        ),
    )


def _assign_lines_to_records(lines: DataFrame, block_size: int) -> DataFrame:
    """Add the line at which each line's record starts, and drop lines before the first record.

    A large file is not put into one task: lines look back within their block, and a summary with
    one row per block carries an open record over from the blocks before.
    """
    block_keys = ["file_name", "block"]
    tagged_lines = lines.withColumns(
        {
            "block": F.expr(f"line_no div {block_size}"),
            "own_start": F.when(
                F.col("line").rlike(_RECORD_START_PATTERN), F.col("line_no")
            ),
        }
    )
    preceding_blocks_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_starts = (
        tagged_lines.groupBy(*block_keys)
        .agg(F.max("own_start").alias("last_start"))
        .select(
            *block_keys,
            F.max("last_start").over(preceding_blocks_window).alias("carried_start"),
        )
    )
    start_in_block = F.max("own_start").over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    return (
        tagged_lines.join(preceding_starts, block_keys)
        .withColumn("start", F.coalesce(start_in_block, "carried_start"))
        .filter(F.col("start").isNotNull())
    )


def _extract_field(line: Column, position: int) -> Column:
    return F.split_part(line, F.lit(","), F.lit(position))
