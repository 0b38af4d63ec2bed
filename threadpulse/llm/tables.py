"""Schemas and readers for the training corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from threadpulse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id``, ``embedding`` and ``label`` from ``embeddings`` at the stored precision."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embeddings.select("vec_id", "embedding", "label")
