"""Read and write comment files: nested JSON that maps forums to thread URLs to comments.

Delivered files are rows of ``(file_id, file_name, written_at, body)``. Rerunning the crawl delivers
the same file name again, and the latest version supersedes earlier ones, even if it is invalid.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.comment_json import parse_document_entries, is_valid_document
from threadpulse.functions.days import date_array_literal
from threadpulse.operators.calendar import (
    cross_join_forum_dates,
    filter_files_by_dates,
    with_run_date_from_file_name,
)
from threadpulse.operators.ranking import latest_per_key
from threadpulse.sources.day_folders import DailyPartitionedDataset, NumberedFileDataset
from threadpulse.sources.tables import SCHEMAS

VERSION_COLUMNS = ["written_at", "file_id"]

POSTS_PER_FILE = 5000


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest version of each file, with ``run_date`` parsed from the file name."""
    return with_run_date_from_file_name(
        latest_per_key(files, ["file_name"], VERSION_COLUMNS)
    )


def explode_posts(files: DataFrame, keep_empty_forums: bool = False) -> DataFrame:
    """Explode the ``body`` of each valid file into one ``(forum, link, comments)`` row per post."""
    inline_fn = F.inline_outer if keep_empty_forums else F.inline
    return (
        files.filter(_is_valid_file())
        .select(
            "*", F.inline(parse_document_entries(F.col("body"))).alias("forum", "posts")
        )
        .select("*", inline_fn("posts").alias("link", "comments"))
        .drop("body", "posts")
    )


def file_posts(files: DataFrame) -> DataFrame:
    """Return ``(file_id, forum, link, run_date, comments)`` per post of the valid latest versions."""
    posts = explode_posts(get_latest_versions(files))
    return posts.select("file_id", "forum", "link", "run_date", "comments")


def parse_files_for_days(files: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Parse the latest files for ``run_dates`` into one ``(forum, link, comments)`` row per post.

    A file without posts yields one row with a null ``link``. If ``is_valid`` is false, that row
    retains the raw ``body``. Each body is validated once, and bodies for other dates are not read.
    """
    is_valid, body = F.col("is_valid"), F.col("body")
    return (
        get_latest_versions(filter_files_by_dates(files, run_dates))
        .withColumn("is_valid", _is_valid_file())
        .withColumn("forums", F.when(is_valid, parse_document_entries(body)))
        .withColumn("body", F.when(~is_valid, body))
        .select("*", F.inline_outer("forums").alias("forum", "posts"))
        .select("*", F.inline_outer("posts").alias("link", "comments"))
        .drop("forums", "posts")
    )


def find_undated_files(files: DataFrame) -> DataFrame:
    """Return the latest versions with no date in their name; ``body`` is not read and is null."""
    file_metadata = files.withColumn("body", F.lit(None).cast("string"))
    return get_latest_versions(file_metadata).filter(F.col("run_date").isNull())


def file_comments(files: DataFrame) -> DataFrame:
    """Return one row per comment of the valid latest versions.

    An empty post or forum yields one row with nulls.
    """
    posts = explode_posts(get_latest_versions(files), keep_empty_forums=True)
    comment_cols = F.posexplode_outer("comments").alias("pos", "body")
    comments = posts.select("file_id", "run_date", "forum", "link", comment_cols)
    return comments.withColumn("pos", F.col("pos") + 1)


def find_invalid_files(files: DataFrame) -> DataFrame:
    """Return the latest versions that fail validation, without shuffling valid files' bodies."""
    latest_versions = latest_per_key(files.drop("body"), ["file_name"], VERSION_COLUMNS)
    return (
        with_run_date_from_file_name(files)
        .filter(~_is_valid_file())
        .join(latest_versions, "file_id", "semi")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Classify each file as 'ok', 'invalid' or 'superseded', with record counts for 'ok' files."""
    forums = F.when(_is_valid_file(), parse_document_entries(F.col("body"))).alias(
        "forums"
    )
    counts = (
        get_latest_versions(files)
        .select("file_id", forums)
        .selectExpr(
            "file_id",
            "if(forums IS NULL, 'invalid', 'ok') AS status",
            "bigint(array_size(forums)) AS n_forums",
            "bigint(array_size(flatten(forums.value))) AS n_posts",
            "bigint(array_size(flatten(flatten(forums.value).value))) AS n_comments",
        )
    )
    all_files = with_run_date_from_file_name(files).select("file_id", "run_date")
    return all_files.join(counts, "file_id", "left").fillna("superseded", ["status"])


def quarantine_files(
    invalid_files: DataFrame, run_dates: Sequence[date], output_dir: str
) -> None:
    """Write invalid files to ``<output_dir>/quarantine``, overwriting the ``run_dates`` partitions.

    Files with no date in their name are written to a separate directory.
    """
    dataset = DailyPartitionedDataset(
        f"{output_dir}/quarantine", "parquet", SCHEMAS["comment_files"]
    )
    dataset.replace(invalid_files, run_dates, keep_empty=False)


def build_forum_documents(
    posts: DataFrame, forums: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build one JSON ``document`` per followed forum and date, with post and comment counts.

    A forum without posts gets an empty object.
    """
    return (
        _add_empty_forums(posts, forums, run_dates)
        .groupBy("run_date", "forum")
        .agg(
            F.to_json(
                F.create_map("forum", _collect_sorted_map("link", "comments"))
            ).alias("document"),
            F.count("link").alias("n_posts"),
            F.coalesce(F.sum(F.array_size("comments")), F.lit(0)).alias("n_comments"),
        )
    )


def write_documents(
    posts: DataFrame,
    forums: DataFrame,
    run_dates: Sequence[date],
    output_dir: str,
    posts_per_file: int = POSTS_PER_FILE,
) -> None:
    """Replace the comment files of ``days`` in ``<output>/comments_json``.

    Each is one JSON document with a name of its own, as a crawler would deliver it. A day has as
    many as it takes for each to hold about ``posts_per_file``, and every post is in exactly one.
    """
    # Safe to broadcast: there is only one row per date.
    file_counts = (
        posts.select("run_date")
        .union(cross_join_forum_dates(forums, run_dates).select("run_date"))
        .groupBy("run_date")
        .agg(F.ceil(F.count("*") / posts_per_file).alias("n_files"))
    )
    forum_entries = (
        _add_empty_forums(posts, forums, run_dates)
        .join(F.broadcast(file_counts), "run_date")
        .groupBy(
            "run_date", F.expr("pmod(xxhash64(forum, link), n_files) AS file"), "forum"
        )
        .agg(_collect_sorted_map("link", "comments").alias("posts"))
    )
    date_spine = posts.sparkSession.range(1).select(
        F.explode(date_array_literal(run_dates)).alias("run_date"),
        F.col("id").alias("file"),
    )
    documents = (
        forum_entries.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_date", "file")
        .agg(F.to_json(_collect_sorted_map("forum", "posts")).alias("document"))
    )
    _get_documents_dataset(output_dir).replace(documents, run_dates)


def read_document_posts(
    spark: SparkSession, run_dates: Sequence[date], output_dir: str
) -> DataFrame:
    """Read the posts `write_documents` wrote for ``run_dates``. A corrupt document fails the job."""
    body = F.col("document")
    corrupt_error = F.raise_error(
        F.concat(F.lit("damaged comment document on "), "run_date")
    )
    documents = _get_documents_dataset(output_dir).read(spark, run_dates)
    validated_body = (
        F.when(is_valid_document(body), body).otherwise(corrupt_error).alias("body")
    )
    return explode_posts(documents.select("run_date", validated_body))


def _is_valid_file() -> Column:
    return F.col("run_date").isNotNull() & is_valid_document(F.col("body"))


def _add_empty_forums(
    posts: DataFrame, forums: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Append a row with a null ``link`` for each followed forum and date that has no posts."""
    join_keys = ["run_date", "forum"]
    empty_forums = cross_join_forum_dates(forums, run_dates).join(
        posts.select(*join_keys).distinct(), join_keys, "anti"
    )
    return posts.unionByName(empty_forums, allowMissingColumns=True)


def _collect_sorted_map(key_col: str, value_col: str) -> Column:
    """Aggregate a group into a map, skipping null keys and sorting by key for deterministic output."""
    entries = f"collect_list(if({key_col} IS NULL, NULL, struct({key_col} AS key, {value_col})))"
    return F.expr(
        f"map_from_entries(array_sort({entries}, (a, b) -> if(a.key < b.key, -1, 1)))"
    )


class _JsonDocumentDataset(NumberedFileDataset):
    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("maxRecordsPerFile", 1)


def _get_documents_dataset(output_dir: str) -> DailyPartitionedDataset:
    path = f"{output_dir}/comments_json"
    return _JsonDocumentDataset(
        path, "text", "document string", "comments_{}.json", blank="{}\n"
    )
