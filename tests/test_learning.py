"""Test that the models recover patterns in synthetic text and generalize to held-out days."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.sql import run_sql
from tests.support.tables import (
    DAY_1,
    DAY_2,
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
    make_texts_df,
)
from threadpulse.learning import synonyms
from threadpulse.learning.lexicon import (
    to_sentiment_lexicon,
    learn_lexicon_from_verdicts,
)
from threadpulse.learning.topics import fit_daily_topics
from threadpulse.learning.verdicts import VerdictModel, train_and_evaluate
from threadpulse.operators.comments import get_distinct_texts
from threadpulse.queries import learning
from threadpulse.queries.keywords_sql import TOP_KEYWORDS_SQL
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.dictionaries import write_lexicon
from threadpulse.sources.raw_files import load_table
from threadpulse.sources.tables import read_table


def make_labelled_posts_df(spark, texts_and_verdicts):
    rows = [(i, *post) for i, post in enumerate(texts_and_verdicts)]
    return make_df(spark, "post_id bigint, text string, verdict int", rows)


def area_under_roc(predictions: list[tuple]) -> float:
    positives = [
        probability for _, verdict, probability, _ in predictions if verdict == 1
    ]
    negatives = [
        probability for _, verdict, probability, _ in predictions if verdict == 0
    ]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / len(positives) / len(negatives)


def test_predicts_every_post_from_the_latest_days(spark, data_dir):
    posts = read_table_rows(data_dir, "post_texts")
    latest_days = sorted({day for _, day, *_ in posts})[-3:]
    predictions = collect_rows(learning.learned_post_sentiment(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(p[0], p[-1]) for p in posts if p[1] in latest_days],
    )

    text_by_post_id = {post[0]: post[4] for post in posts}
    probability_by_text = {}
    for post_id, _, probability, predicted in predictions:
        assert 0 <= probability <= 1 and predicted == (probability >= 0.5)
        assert (
            probability_by_text.setdefault(text_by_post_id[post_id], probability)
            == probability
        )


def test_holdout_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    posts_df = read_table(spark, sample_dir, "post_texts")
    predictions = collect_rows(train_and_evaluate(posts_df, f"{tmp_path}/honest"))
    assert area_under_roc(predictions) >= 0.7
    (report_path,) = (tmp_path / "honest/quality").glob("*.json")
    reported_auc = json.loads(report_path.read_text())["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(predictions))

    is_holdout = F.col("post_id").isin([post_id for post_id, *_ in predictions])
    flipped_verdict = F.when(is_holdout, 1 - F.col("verdict")).otherwise(
        F.col("verdict")
    )
    flipped_df = train_and_evaluate(
        posts_df.withColumn("verdict", flipped_verdict), f"{tmp_path}/flipped"
    )
    assert_rows_equal(
        flipped_df.select("post_id", "probability"),
        [(row[0], row[2]) for row in predictions],
    )


def test_saved_model_handles_negation(spark, tmp_path):
    train_df = make_labelled_posts_df(
        spark, [("so good", 1), ("isn't good", 0), ("Not good!", 0)] * 9
    )
    VerdictModel.train(train_df).save(str(tmp_path))
    test_df = make_texts_df(spark, ["good", "never good", "no, good"])
    predictions_df = VerdictModel.load(spark, str(tmp_path)).predict(test_df)
    assert_rows_equal(
        predictions_df.select("post_id", "predicted"), [(0, 1), (1, 0), (2, 1)]
    )


@pytest.mark.parametrize("verdict", [0, 1, None])
def test_probability_is_one_half_when_a_class_is_missing(spark, verdict):
    model = VerdictModel.train(
        make_labelled_posts_df(spark, [("good", verdict), ("bad", verdict)] * 5)
    )
    assert_rows_equal(
        model.predict(make_texts_df(spark, ["good", None])), [(0, 0.5, 1), (1, 0.5, 1)]
    )


def test_learned_lexicon_can_be_loaded_for_scoring(spark, dictionaries, tmp_path):
    posts_df = make_labelled_posts_df(
        spark, [("the cats, lit", 1), ("the cat is mid", 0)] * 5
    )
    learned_df = learn_lexicon_from_verdicts(
        posts_df, dictionaries.stop_words, dictionaries.lemmas
    )
    assert_rows_equal(
        learned_df,
        [
            ("cat", 5, 5, 1.0, None),
            ("lit", 5, 0, 6.0, "positive"),
            ("mid", 0, 5, 1 / 6, "negative"),
        ],
    )
    write_lexicon(to_sentiment_lexicon(learned_df), f"{tmp_path}/learned")
    load_table(spark, str(tmp_path), "sentiment_lines", f"{tmp_path}/learned")
    lexicon_df = DataFolder(spark, str(tmp_path)).lexicon
    assert_rows_equal(lexicon_df, [("lit", "positive"), ("mid", "negative")])


def collect_topics(spark, rows: list[tuple], dictionaries) -> list[tuple]:
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    posts_df = make_df(
        spark, "post_id bigint, run_date date, text string", rows_with_ids
    )
    return collect_rows(fit_daily_topics(posts_df, dictionaries.stop_words, n_topics=2))


def test_recovers_synthetic_topics_and_their_daily_shares(spark, dictionaries):
    topic_words = [
        "oven flour dough yeast crust".split(),
        "comet orbit rocket moon probe".split(),
    ]
    rng = random.Random(6)
    assignments = (
        [(DAY_1, 0)] * 80 + [(DAY_1, 1)] * 20 + [(DAY_2, 0)] * 30 + [(DAY_2, 1)] * 70
    )
    rows = [
        (day, " the ".join(rng.choices(topic_words[topic], k=20)))
        for day, topic in assignments
    ]
    rows += [(DAY_1, None), (DAY_1, "the of"), (DAY_2, ""), (DAY_2, "42")]

    post_counts = {}
    for day, _, name, n_posts, share in collect_topics(spark, rows, dictionaries):
        topic = name and [set(words) for words in topic_words].index(
            set(name.split(", "))
        )
        post_counts[day, topic] = n_posts
        assert share == pytest.approx(n_posts / 102, abs=0.03)
    assert post_counts == Counter(assignments + [(DAY_1, None), (DAY_2, None)] * 2)


def test_finds_rare_word_topic_in_large_vocabulary(spark, dictionaries):
    rows = [(DAY_1, " ".join(f"common{i}" for i in range(21_000)))] * 2
    rows += [(DAY_2, " ".join(f"rare{i}" for i in range(9000)))]
    topics = [row for row in collect_topics(spark, rows, dictionaries) if row[3]]
    assert sorted((day, n_posts) for day, _, _, n_posts, _ in topics) == [
        (DAY_1, 2),
        (DAY_2, 1),
    ]
    assert all(name.count("rare") == 5 * (day == DAY_2) for day, _, name, *_ in topics)


def test_topic_shares_sum_to_one_per_day(spark, awkward_dir):
    shares, counts = defaultdict(float), Counter()
    for day, *_, n_posts, share in collect_rows(
        learning.post_topic_model(spark, awkward_dir)
    ):
        shares[day] += share
        counts[day] += n_posts
    assert counts == Counter(
        day for _, day, *_ in read_table_rows(awkward_dir, "post_texts")
    )
    assert shares == pytest.approx(dict.fromkeys(counts, 1.0))


def test_similar_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = rng.exponential(size=(25, 30)) * (
        rng.random((25, 30)) < 0.3
    ) + np.eye(25, 30)
    vectors = base_vectors.repeat(6, axis=0) * rng.exponential(size=(150, 30))
    # The most frequent word shares contexts with every other word but is similar to few of them.
    vectors = np.vstack([vectors, np.ones(30)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (f"w{i}", i, f"c{j}", vectors[i, j]) for i, j in np.argwhere(vectors).tolist()
    ]
    vectors_df = make_df(
        spark, "term string, uses bigint, context string, weight double", rows
    )
    similarities = np.triu(vectors @ vectors.T, 1)
    expected = [
        (f"w{i}", f"w{j}", round(float(similarities[i, j]), 9))
        for i, j in np.argwhere(similarities >= 0.7)
    ]
    assert len(expected) > 100
    assert_rows_equal(
        synonyms.find_similar_pairs(vectors_df, words_per_task=4), expected
    )


def test_synonymous_keywords_share_a_canonical_form(spark, dictionaries):
    rng = random.Random(8)
    synonym_groups = [["film", "movie", "flick"], ["sofa", "couch"], ["river"], ["tax"]]
    comments = [
        f"before{group_id}x{rng.randrange(6)} {rng.choice(words)} after{group_id}x{rng.randrange(6)}"
        for group_id, words in enumerate(synonym_groups)
        for _ in range(400)
    ]
    texts_df = make_texts_df(spark, [*comments, None, "", "rare"])
    vectors_df = synonyms.build_context_vectors(texts_df, dictionaries.stop_words)
    keywords = [
        "good film",
        "good movie",
        "good movie",
        "good flick",
        "bad film",
        "film",
    ]
    keywords += ["sofa", "couch", "river", "tax", "rare"]
    mentions_df = make_df(spark, "keyword string", [(keyword,) for keyword in keywords])
    assert_rows_equal(
        synonyms.canonicalize_keywords(
            mentions_df, synonyms.find_nearest_synonyms(vectors_df)
        ),
        [
            ("good movie", 2, "good movie", 3),
            ("good film", 1, "good movie", 3),
            ("good flick", 1, "good movie", 3),
            ("couch", 1, "couch", 2),
            ("sofa", 1, "couch", 2),
            *(
                (singleton, 1, singleton, 1)
                for singleton in ["bad film", "film", "river", "tax", "rare"]
            ),
        ],
    )


def test_random_text_and_boilerplate_produce_no_synonyms(spark):
    rng = random.Random(11)
    common_words = "the a of and is it".split()
    rare_words = [f"word{i}" for i in range(300)]
    random_texts = [
        " ".join(rng.choices(common_words * 50 + rare_words, k=20)) for _ in range(2000)
    ]
    boilerplate = [
        ", ".join(f"ask{i} {word} now{i}" for i in range(3))
        for word in ("mods", "rules")
    ]
    stop_words_df = make_df(spark, "stop_words", [(word,) for word in common_words])
    captures_df = make_df(
        spark,
        "capture_id bigint, body string",
        enumerate(random_texts + boilerplate * 50),
    )
    vectors_df = synonyms.build_context_vectors(
        get_distinct_texts(captures_df), stop_words_df
    )
    assert_rows_equal(synonyms.find_nearest_synonyms(vectors_df), [])


def test_deduplicates_short_and_long_texts(spark):
    texts = ["short", "long " * 50]
    captures_df = make_df(
        spark, "capture_id bigint, body string", enumerate([*texts, None] * 3)
    )
    assert_rows_equal(get_distinct_texts(captures_df), [(text,) for text in texts])


def test_every_keyword_is_in_exactly_one_group(spark, awkward_dir):
    groups = collect_rows(learning.learned_keyword_synonyms(spark, awkward_dir))
    mention_counts = Counter(
        row[2] for row in collect_rows(run_sql(TOP_KEYWORDS_SQL, awkward_dir))
    )
    assert_rows_equal([row[:2] for row in groups], mention_counts.items())
    group_sizes = Counter(canonical for _, _, canonical, _ in groups)
    assert all(size == group_sizes[canonical] for _, _, canonical, size in groups)
