import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_docs_df, random_prose, with_colliding_columns, words
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)
from threadpulse.llm import nbsvm, recipe
from threadpulse.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    ngram_indicators,
    with_quality_scores,
)
from threadpulse.llm.queries import quality_scores
from threadpulse.llm.tables import read_table

LABELS_SCHEMA = "doc_id bigint, label int"


def make_junk_text(seed):
    """Generate deliberately corrupted synthetic text."""
    tokens = words(seed, 60)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), f"w{seed}x " * 60][seed % 3]


def make_labelled_data(count):
    texts = [(n, random_prose(n) if n % 2 else make_junk_text(n)) for n in range(count)]
    return texts, [(n, n % 2) for n in range(count)]


def assert_same_model(left, right):
    assert all(np.array_equal(a, b) for a, b in zip(left, right))


def test_log_count_ratios_use_smoothed_frequencies():
    examples = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False]), 4)
    assert ratios == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_fit_approximately_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    indicators = rng.random((200, 12)) < 0.4
    labels = indicators @ rng.normal(size=12) + rng.normal(size=200) > 0
    model = nbsvm.fit([np.flatnonzero(row) for row in indicators], labels, 12, 1.0)
    vectors = indicators * model.ratios
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    signed_vectors = (
        np.column_stack([vectors, np.ones(200)]) * np.where(labels, 1, -1)[:, None]
    )

    def loss(weights):
        return weights @ weights / 2 + np.maximum(1 - signed_vectors @ weights, 0).sum()

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - signed_vectors[signed_vectors @ reference_weights < 1].sum(axis=0)
        ) / step
    assert loss(np.append(model.weights, model.bias)) <= 1.02 * loss(reference_weights)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["ab ab", "ab c d", "d e f", "ab!", "!", "", " ", "é\n\nX", "X"]
    features, offsets = ngram_indicators(pa.array(texts))
    expected = [ngram_indicators(pa.array([text]))[0].tolist() for text in texts]
    assert [
        text_features.tolist() for text_features in np.split(features, offsets[1:-1])
    ] == expected


def test_edge_case_rows_do_not_affect_training_or_break_scoring(spark):
    texts, labels = make_labelled_data(90)
    model = fit_quality_model(
        make_docs_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    dirty_texts = [*texts, *texts[:5], (None, "a"), (100, "b"), (101, "c"), (102, "d")]
    dirty_labels = [
        *labels,
        *labels[:9],
        (None, 1),
        (100, None),
        (101, 0),
        (101, 1),
        (102, 7),
        (103, 1),
    ]
    dirty_docs_df = with_colliding_columns(make_docs_df(spark, dirty_texts[::-1]))
    assert_same_model(
        model,
        fit_quality_model(
            dirty_docs_df,
            with_colliding_columns(make_df(spark, LABELS_SCHEMA, dirty_labels)),
        ),
    )

    good_rows = [
        (None, random_prose(200)),
        (1, random_prose(201)),
        (1, random_prose(201)),
        (2, random_prose(202, 200_000)),
    ]
    docs_df = with_colliding_columns(
        make_docs_df(
            spark, [*good_rows, *((n, make_junk_text(n)) for n in (300, 301, 302))]
        )
    )
    assert_rows_equal(
        drop_low_quality(docs_df, model),
        collect_rows(with_colliding_columns(make_docs_df(spark, good_rows))),
    )
    (*_, null_text_score), (*_, empty_text_score) = collect_rows(
        with_quality_scores(make_docs_df(spark, [(1, None), (2, "")]), model)
    )
    assert 0 <= null_text_score == empty_text_score <= 1
    assert_rows_equal(with_quality_scores(make_docs_df(spark, []), model), [])


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.8, 1), (0, 0, 0.2)]
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, label, low, high):
    docs_df = make_docs_df(spark, [*make_labelled_data(20)[0], (20, None)])
    model = fit_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, label) for n in range(10, 21)])
    )
    assert all(
        low <= score <= high
        for *_, score in collect_rows(with_quality_scores(docs_df, model))
    )


@pytest.mark.parametrize("bound", [{"max_rows": 4}, {"max_features": 500}])
def test_training_sample_respects_size_limits(spark, bound):
    texts, labels = make_labelled_data(200)
    model = fit_quality_model(
        make_docs_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels), **bound
    )
    assert 0 < np.count_nonzero(model.ratios) < 1200


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(
    spark, sample_dir
):
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
    }
    rows = collect_rows(quality_scores(spark, sample_dir))
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in true_labels
    ]
    assert (
        len(rows) == len(read_table_rows(sample_dir, "documents"))
        and np.mean(is_correct) >= 0.97
    )

    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert_same_model(
        recipe.train_quality_model(docs_df, labels_df),
        recipe.train_quality_model(docs_df, labels_df.filter(~recipe.is_held_out())),
    )
