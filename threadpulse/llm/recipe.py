"""Production operator settings shared by the queries and the corpus pipeline."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.nbsvm import Model
from threadpulse.llm.quality import fit_quality_model
from threadpulse.llm.tokenization import tokenize_pieces
from threadpulse.llm.url_filter import build_pattern_rules, build_site_rules

SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 0

# Each rule is (host, path, verdict).
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Gambling, adult content, drug spam, link farms, advertising, and pages without prose.
BLOCKED_PATTERNS = (
    "||casino^",
    "^online-casino^",
    "^free-bets^",
    "||poker^",
    "||adult-x^",
    "^porn^",
    "^xxx^",
    "^cheap-pills^",
    "^buy-viagra^",
    "||spam^",
    "^link-farm^",
    "||ads^",
    "||adserver^",
    "/banner/*.gif^",
    "/wp-login.php^",
    "/wp-admin/",
    "^add-to-cart=",
    ".exe|",
    ".apk|",
)
ALLOWED_PATTERNS = (".wikipedia.*/wiki/",)


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return the union of the site rules and the pattern rules."""
    sites = pa.table(list(zip(*SITE_RULES)), ["host", "path", "verdict"])
    verdicts = dict.fromkeys(BLOCKED_PATTERNS, "block") | dict.fromkeys(
        ALLOWED_PATTERNS, "allow"
    )
    patterns = pa.table({"pattern": list(verdicts), "verdict": list(verdicts.values())})
    return build_site_rules(spark.createDataFrame(sites)).union(
        build_pattern_rules(spark.createDataFrame(patterns))
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Train a model on the ``quality`` labels, excluding the held-out split."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_model(docs, train_labels)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_word=True
    )
