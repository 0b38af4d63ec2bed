"""Report queries that run each operator on its full input table with the `recipe` settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import recipe
from threadpulse.llm.decontamination import with_benchmark_leaks
from threadpulse.llm.embeddings import find_near_duplicate_vectors
from threadpulse.llm.licenses import with_licenses
from threadpulse.llm.packing import pack_pieces
from threadpulse.llm.quality import MIN_SCORE, with_quality_scores
from threadpulse.llm.repeats import remove_duplicate_substrings
from threadpulse.llm.secret_scan import PLAIN_KINDS, with_secrets
from threadpulse.llm.simhash import group_near_duplicates
from threadpulse.llm.tables import read_embeddings, read_table
from threadpulse.llm.url_filter import apply_url_rules, url_host, url_path
from threadpulse.operators.partitioning import repartition_if_small


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and their highest similarity score."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_benchmark_leaks(
        _read_document_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the first document in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed training sequences and its checksum."""
    pieces = recipe.tokenize_documents(read_table(spark, data_dir, "documents"))
    checksummed_pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed_pieces, recipe.SEQUENCE_TOKENS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts for `PLAIN_KINDS` and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return with_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's allow/block verdict and the deciding site ``rule`` or URL ``pattern``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, recipe.build_url_rules(spark)).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.expr("if(rule_kind = 'site', rule, NULL) AS rule"),
        "verdict",
        F.expr("if(rule_kind = 'pattern', rule, NULL) AS pattern"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed by 50-byte substring dedup and a hash of the rest."""
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score from a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_scores(
        _read_document_texts(spark, data_dir), recipe.train_quality_model(docs, labels)
    ).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count and the first vector in its group."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir)).selectExpr(
        "vec_id",
        "n_links",
        "component_id",
        "vec_id = component_id AS kept",
        "beam",
        "audited_recall",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document declares and the matching license sentences."""
    return with_licenses(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("license_sentences", ",").alias("sentences"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
