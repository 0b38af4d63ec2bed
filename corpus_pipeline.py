"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the documents from the previous stage, and the directory of the
input tables. All stages except the last preserve the input columns.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import recipe
from threadpulse.llm.decontamination import drop_contaminated
from threadpulse.llm.packing import pack_pieces
from threadpulse.llm.quality import drop_low_quality
from threadpulse.llm.secret_scan import redact_secrets
from threadpulse.llm.simhash import drop_near_duplicates
from threadpulse.llm.tables import read_table
from threadpulse.session import build_session
from threadpulse.storage import JsonStateStore, make_scratch_path, staging_scope

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``; keep all if there are none.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, recipe.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Null texts and texts without words form one group. Rows with a null id cannot represent a
    group and are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars``, preserving all rows and nulls."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a packed sequence.

    A null or empty text yields one piece containing only the end-of-document token.
    """
    return pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    Each stage is checkpointed as Parquet in a new directory under ``<output>/<name>`` and read
    back. ``output`` defaults to a new scratch path in the shared directory. Rerunning with the same
    ``output`` resumes after the last completed stage, using the paths in ``<output>/_progress``.
    """
    output = output or make_scratch_path(spark, "corpus")
    progress_store = JsonStateStore(spark, f"{output}/_progress")
    checkpoint_paths = progress_store.read()
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in checkpoint_paths:
            checkpoint_paths[name] = f"{name}/{uuid.uuid4().hex}"
            with staging_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output}/{checkpoint_paths[name]}"
                )
            progress_store.write(checkpoint_paths)
        log.info("stage %s is in %s/%s", name, output, checkpoint_paths[name])
        docs = spark.read.parquet(f"{output}/{checkpoint_paths[name]}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that the stages write to"
    )
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data, args.output)
