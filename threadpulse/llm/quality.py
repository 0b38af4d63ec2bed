"""Train a document quality classifier on labelled examples and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.arrays import (
    to_binary_array,
    flatten_string_bytes,
    sizes_to_parent_indices,
    find_run_offsets,
)
from threadpulse.llm.hashing import hash_ngrams, hash_spans, mix64
from threadpulse.llm.nbsvm import Model, fit_calibrated, sigmoid
from threadpulse.llm.tasks import map_texts, cache_per_worker
from threadpulse.operators.partitioning import repartition_if_small

FEATURE_BITS = 20
MIN_SCORE = 0.3
MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_FEATURES = 32_000_000

_SPACE, _LINE_FEED, _MARK, _LOWER, _UPPER, _DIGIT = range(6)
# Byte-to-character-class lookup table. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.full(256, _LOWER, np.uint8)
_BYTE_CLASSES[:128] = _MARK
_BYTE_CLASSES[list(b" \t\r\v\f")] = _SPACE
_BYTE_CLASSES[ord("\n")] = _LINE_FEED
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _LOWER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    penalty: float = 1.0,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_features: int = MAX_SAMPLE_FEATURES,
) -> Model:
    """Train a classifier that predicts ``label`` from ``text``, joining the inputs on ``doc_id``.

    A single task fits the model (see `nbsvm`) on a bounded sample. Labelled documents are sampled
    without truncation, in a deterministic pseudo-random order, until the sample reaches
    ``max_rows`` documents or ``max_features`` total features from `ngram_indicators`. The corpus
    is not shuffled.

    Label 1 means high quality and 0 low quality. Other labels, null ids and ids with conflicting
    labels are ignored, and rows are deduplicated. Null text is treated as empty. With no training
    examples every text scores 0.5; with only one class, scores are close to that class's label.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.expr("every(label = 1) AS is_good"),
            F.expr("some(label = 1) AS may_be_good"),
        )
        .filter("is_good = may_be_good")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    hashed_labels = valid_labels.select(
        "doc_id", "is_good", F.xxhash64("doc_id").alias("draw")
    )
    sample = repartition_if_small(docs.select("doc_id", "text")).join(
        F.broadcast(hashed_labels.orderBy("draw").limit(max_rows)), "doc_id"
    )
    features = map_texts(
        lambda texts: to_binary_array(*ngram_indicators(texts)), sample.text, "binary"
    )

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = _collect_training_examples(batches, max_rows, max_features)
        ratios, weights, bias = fit_calibrated(
            examples, targets, 1 << FEATURE_BITS, penalty
        )
        yield pa.record_batch(
            {
                "ratios": [ratios.tobytes()],
                "weights": [weights.tobytes()],
                "bias": [bias],
            }
        )

    model_params = (
        sample.distinct()
        .select("draw", "is_good", features.alias("features"))
        .repartition(1)
        .sortWithinPartitions("draw", "features")
        .mapInArrow(fit_sample, "ratios binary, weights binary, bias double")
    )
    # Spark may skip the training task if it detects that the input is empty.
    zeros = np.zeros(1 << FEATURE_BITS, np.float32).tobytes()
    ratios, weights, bias = (model_params.collect() or [(zeros, zeros, 0.0)])[0]
    return Model(
        np.frombuffer(ratios, np.float32), np.frombuffer(weights, np.float32), bias
    )


def with_quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` column with the predicted probability that ``text`` is high quality.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as empty. An existing ``score`` column is replaced and all other columns are preserved.
    The model has a fixed size of 8 MB.
    """
    get_model = cache_per_worker(docs.sparkSession, Model, *model)

    def score_texts(texts: pa.Array) -> pa.Array:
        features, offsets = ngram_indicators(texts)
        return pa.array(sigmoid(get_model().margins(features, np.diff(offsets))))

    return docs.withColumn("score", map_texts(score_texts, F.col("text"), "double"))


def drop_low_quality(
    docs: DataFrame, model: Model, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that `with_quality_scores` scores at least ``min_score``, preserving the schema."""
    scored = with_quality_scores(
        docs.select("text", F.struct(docs["*"]).alias("row")), model
    )
    return scored.filter(scored.score >= min_score).select("row.*")


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-gram features as a flat array with per-text offsets.

    A token is a word, a run of punctuation, or a run of line feeds. The features are token
    unigrams, token bigrams and *word shape* trigrams. A word's shape encodes its capitalisation
    and digits, its bucketed length, and whether it repeats either of the previous two tokens.
    Shapes distinguish lists, all-caps text and keyword stuffing from prose even when every word is
    out of vocabulary. One additional feature encodes the log-scaled token count.
    """
    data, offsets = flatten_string_bytes(texts)
    char_classes = _BYTE_CLASSES.take(data)
    token_types = np.minimum(char_classes, _LOWER)
    is_boundary = np.append(np.diff(token_types, prepend=token_types[:1]) != 0, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = token_types[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    tokens = hash_spans(data, starts, ends)
    token_counts = np.diff(np.searchsorted(starts, offsets))
    token_rows = sizes_to_parent_indices(token_counts)

    shapes = (
        np.minimum(ends - starts, 12) // 4 * 8 + char_classes[starts]
    ) * 8 + char_classes[ends - 1]
    for lag in (1, 2):
        is_repeat = (tokens[lag:] == tokens[:-lag]) & (
            token_rows[lag:] == token_rows[:-lag]
        )
        shapes[lag:] += is_repeat * (256 * lag)
    shapes = np.where(token_types[starts] == _LOWER, shapes.view(np.uint64), tokens)

    feature_groups = [(np.arange(len(texts)), mix64(np.log2(token_counts + 1) * 2))]
    for sequence, ngram_size in ((tokens, 1), (tokens, 2), (shapes, 3)):
        hashes = hash_ngrams(sequence, ngram_size)
        is_within_text = token_rows[: len(hashes)] == token_rows[ngram_size - 1 :]
        feature_groups.append(
            (token_rows[ngram_size - 1 :][is_within_text], hashes[is_within_text])
        )
    feature_rows, hashes = map(np.concatenate, zip(*feature_groups))
    keys = np.sort(
        feature_rows << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    keys = keys[find_run_offsets(keys)[:-1]]
    features = (keys & (1 << FEATURE_BITS) - 1).astype("<u4")
    return features, np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)


def _collect_training_examples(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    examples, labels, total_features = [], [], 0
    for batch in batches:
        for features, label in zip(batch["features"], batch["is_good"]):
            if len(examples) < max_rows and total_features < max_features:
                examples.append(np.frombuffer(features.as_py(), "<u4"))
                labels.append(label.as_py())
                total_features += len(examples[-1])
    return examples, np.array(labels, bool)
