"""Schemas and readers for the input tables. Each table is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

# One row per line of a text file; ``line_no`` is 1-based within each file.
_FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_DICTIONARY_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "forums": "forum string, ord bigint",
    "stop_words": "term string",
    "lemma_lines": _DICTIONARY_LINES_SCHEMA,
    "sentiment_lines": _DICTIONARY_LINES_SCHEMA,
    "fetched_pages": "page_id bigint, run_date date, fetched_at timestamp, url string, html string",
    "link_lines": _FILE_LINES_SCHEMA,
    "post_links": (
        "run_date date, forum string, pos int, link string, caption string, seen_at timestamp"
    ),
    "post_comments": (
        "capture_id bigint, run_date date, forum string, link string, pos int, body string, "
        "fetched_at timestamp, arrived_at timestamp"
    ),
    "comment_files": "file_id bigint, file_name string, written_at timestamp, body string",
    "text_lines": _FILE_LINES_SCHEMA,
    "post_texts": (
        "post_id bigint, run_date date, forum string, link string, text string, "
        "written_at timestamp, verdict int"
    ),
    "prose_posts": "post_id bigint, text string",
    "report_lines": _FILE_LINES_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and column order, even if it is partitioned."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(
        *(column_ddl.split()[0] for column_ddl in SCHEMAS[name].split(","))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The braces make the path a glob, which unlike a plain path can also match a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_struct_df = spark.range(1).selectExpr(
        f"CAST(NULL AS struct<{schema}>) AS nothing"
    )
    return null_struct_df.select("nothing.*").limit(0)
