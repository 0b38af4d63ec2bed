"""Ingest raw files from a crawler or from previous runs into the input tables."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import strip
from threadpulse.operators.ranking import with_row_number
from threadpulse.settings import DEFAULT_FORUMS
from threadpulse.sources.dictionaries import build_stop_words_df
from threadpulse.sources.saved_pages import read_saved_pages
from threadpulse.sources.tables import read_table, table_path
from threadpulse.storage import exists, list_file_names, get_relative_path

LINE_TABLES = ("link_lines", "text_lines", "report_lines")
DICTIONARY_TABLES = ("lemma_lines", "sentiment_lines")
LIST_TABLES = ("forums", "stop_words")
LOADABLE_TABLES = (
    "fetched_pages",
    "comment_files",
    *LINE_TABLES,
    *DICTIONARY_TABLES,
    *LIST_TABLES,
)


def load_table(
    spark: SparkSession, data_dir: str, name: str, source: str | None
) -> None:
    """Load one of the `LOADABLE_TABLES` from a file, directory or glob pattern.

    Reloading the same files is idempotent. A modified file replaces its previous lines, or in
    ``comment_files`` is appended as the latest version. Dictionary and list tables are write-once;
    without a ``source``, list tables get the default forums and stop words. For the page input
    format, see `saved_pages`.
    """
    path = table_path(data_dir, name)
    if name in LIST_TABLES:
        _read_list_table(spark, name, source).write.parquet(path)
    elif source is None:
        raise ValueError(f"{name} has no default content, so it needs files to load")
    elif name in DICTIONARY_TABLES:
        read_concatenated_lines(spark, source).write.parquet(path)
    elif name in LINE_TABLES:
        _write_partitioned(read_lines(spark, source), path, "file_name", "overwrite")
    elif name == "comment_files":
        new_df = _filter_new_rows(
            read_whole_files(spark, source), data_dir, name, "file_id"
        )
        new_df.write.mode("append").parquet(path)
    elif name == "fetched_pages":
        new_df = _filter_new_rows(
            read_saved_pages(spark, source), data_dir, name, "page_id"
        )
        _write_partitioned(new_df, path, "run_date", "append")
    else:
        raise ValueError(f"{name} is not among {', '.join(LOADABLE_TABLES)}")


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` rows.

    A large file is read in multiple splits. Lines are numbered within each split, then offset by
    the total line count of the preceding splits.
    """
    split_keys = ["file_name", "split"]
    lines = spark.read.text(source, lineSep="\n", recursiveFileLookup=True).select(
        _derive_file_name(spark, source).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line"),
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .withColumn("shift", running_total - F.col("count"))
    )
    line_no = F.col("shift") + F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("order")
    )
    return lines.join(offsets, split_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def read_concatenated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read all files as one sequence of numbered lines, concatenated in file name order."""
    indexed_df = with_row_number(
        read_lines(spark, source), ["file_name", "line_no"], "index"
    )
    return indexed_df.select((F.col("index") + 1).alias("line_no"), "line")


def read_whole_files(spark: SparkSession, source: str) -> DataFrame:
    """Read files as ``(file_id, file_name, written_at, body)``. A modified file gets a new ID."""
    return spark.read.load(
        source, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        _derive_file_name(spark, source).alias("file_name"),
        F.col("modificationTime").alias("written_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def _derive_file_name(spark: SparkSession, source: str) -> Column:
    """Return the file path starting at the last ``dd_mm_yy`` label in a file or directory name.

    Directories between ``source`` and that label are appended in parentheses to disambiguate files
    with the same name: ``north/28_02_24.json`` becomes ``28_02_24.json (north)``.
    """
    date_pattern = r"\d\d_\d\d_\d\d"
    uri = F.col("_metadata.file_path")
    path_suffix = F.regexp_replace(uri, f"^.*[/=](?={date_pattern})", "")
    relative_path = get_relative_path(
        spark, re.sub(r"[^/]*[*?\[{].*", "", source) or ".", uri
    )
    parent_dirs = F.regexp_extract(
        relative_path, f"^(?:(.*?)/)??(?:[^/]*=)?{date_pattern}", 1
    )
    return F.when(parent_dirs == "", path_suffix).otherwise(
        F.format_string("%s (%s)", path_suffix, parent_dirs)
    )


def _filter_new_rows(
    df: DataFrame, data_dir: str, name: str, join_key: str
) -> DataFrame:
    """Return the rows whose ``join_key`` is not yet in the target table."""
    if not exists(df.sparkSession, table_path(data_dir, name)):
        return df
    return df.join(read_table(df.sparkSession, data_dir, name), join_key, "anti")


def _write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str) -> None:
    """Append to or overwrite only the partitions present in ``df``."""
    if list_file_names(df.sparkSession, path, "*.parquet"):
        raise ValueError(
            f"{path} is not divided by {partition_col}; load into a new data folder"
        )
    writer = (
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).mode(mode)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _read_list_table(spark: SparkSession, name: str, source: str | None) -> DataFrame:
    """Read forums or stop words, one per line, or return the defaults if ``source`` is None."""
    if source is None:
        forums = spark.range(1).select(F.posexplode(F.lit(list(DEFAULT_FORUMS))))
        default_forums = forums.selectExpr("col AS forum", "bigint(pos) AS ord")
        return default_forums if name == "forums" else build_stop_words_df(spark)
    lines = read_concatenated_lines(spark, source).withColumn(
        "line", strip(F.col("line"))
    )
    entries = lines.filter("line <> ''")
    if name == "forums":
        return entries.groupBy("line").agg(F.min("line_no")).toDF("forum", "ord")
    return entries.select(F.lower("line").alias("term")).distinct()
