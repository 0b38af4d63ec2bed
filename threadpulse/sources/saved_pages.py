"""Read HTML pages saved by a crawler, along with its manifest of fetch attempts.

The source directory contains ``manifest.jsonl`` (a file or a directory of files), with one line per
fetch attempt::

    {"page_id": 7, "run_date": "2024-02-28", "fetched_at": "2024-02-28T23:59:01Z",
     "url": "https://old.forum.example/r/pets", "path": "listings/7.html"}

``path`` is relative to the source directory. As usual in Spark, names that start with ``_`` or
``.`` are treated as hidden.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.storage import list_input_files, get_relative_path

MANIFEST_FILE = "manifest.jsonl"
MANIFEST_SCHEMA = (
    "page_id bigint, run_date date, fetched_at timestamp, url string, path string"
)

_FETCH_ATTEMPT_COLUMNS = ("page_id", "run_date", "fetched_at", "url")


def read_saved_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one ``fetched_pages`` row per distinct manifest entry, with its file as ``html``.

    An entry with no matching file is a failed fetch and has null ``html``. Files not listed in the
    manifest are ignored. An entry that is malformed, or is missing any field other than ``path``,
    fails the job.
    """
    manifest = spark.read.json(
        f"{source_dir}/{MANIFEST_FILE}", MANIFEST_SCHEMA, mode="FAILFAST"
    ).distinct()
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _FETCH_ATTEMPT_COLUMNS)
    )
    error_message = F.concat(
        F.lit("incomplete manifest entry "), F.to_json(F.struct(*manifest.columns))
    )
    entries = manifest.filter(F.assert_true(is_complete, error_message).isNull())

    files = spark.read.load(source_dir, format="binaryFile", recursiveFileLookup=True)
    file_paths = list_input_files(files).select(
        get_relative_path(spark, source_dir, F.col("uri")).alias("path"),
        F.lit("").alias("blank"),
    )
    contents = files.filter(
        ~F.col("_metadata.file_path").contains(f"/{MANIFEST_FILE}")
    ).select(
        get_relative_path(spark, source_dir, F.col("_metadata.file_path")).alias(
            "path"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )
    pages = entries.join(file_paths, "path", "left").join(contents, "path", "left")
    return pages.select(
        *_FETCH_ATTEMPT_COLUMNS, F.coalesce("html", "blank").alias("html")
    )
