import random

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.scoring import keyword_score, reference_keywords, random_text
from tests.support.tables import (
    LEMMAS,
    LEXICON,
    STOP_WORDS,
    assert_rows_equal,
    make_df,
    session_settings,
    make_texts_df,
)
from threadpulse.queries.sentiment import annotate_posts
from threadpulse.stages import (
    KeywordExtractor,
    Lemmatizer,
    SentenceSplitter,
    SentimentScorer,
    WordTokenizer,
)
from threadpulse.storage import materialize


@pytest.fixture
def dictionary_paths(tmp_path) -> dict[str, str]:
    lemma_path = tmp_path / "lemmas.txt"
    lexicon_path = tmp_path / "sentiment.txt"
    lemma_path.write_text(
        "".join(f"{lemma} -> {form}\n" for form, lemma in LEMMAS.items())
    )
    lexicon_path.write_text(
        "".join(f"{word},{label}\n" for word, label in LEXICON.items())
    )
    return {"lemmaPath": str(lemma_path), "lexiconPath": str(lexicon_path)}


def test_saved_pipeline_scores_rows_without_unique_id(
    spark, dictionary_paths, tmp_path
):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 40) for _ in range(30)),
    ]
    df = make_df(
        spark, "post_id string, body string", [("same", text) for text in texts]
    )
    stages = [
        KeywordExtractor(
            inputCol="body", outputCol="keywords", stopWords=list(STOP_WORDS)
        ),
        SentimentScorer(inputCol="keywords", outputCol="score", **dictionary_paths),
    ]
    Pipeline(stages=stages).fit(df).save(f"{tmp_path}/pipeline")
    # The saved pipeline has its own copy of the dictionaries, so this change must not affect it.
    (tmp_path / "sentiment.txt").write_text("good,negative\n")

    assert_rows_equal(
        PipelineModel.load(f"{tmp_path}/pipeline").transform(df.repartition(3)),
        [
            (
                "same",
                text,
                [keyword for keyword, _ in reference_keywords(text)],
                keyword_score(text),
            )
            for text in texts
        ],
    )


def test_stage_params_take_effect(spark, dictionary_paths):
    df = make_texts_df(spark, ["The very good cats", None])
    common_params = {"inputCol": "text", "outputCol": "value", "idCol": "post_id"}
    bigram_extractor = KeywordExtractor(minWords=2, maxWords=2, **common_params)
    assert_rows_equal(
        bigram_extractor.transform(df).drop("text"), [(0, ["good cats"]), (1, [])]
    )
    scorer = SentimentScorer(increment=5, **common_params, **dictionary_paths)
    assert_rows_equal(scorer.transform(df).drop("text"), [(0, 5.0), (1, None)])


def test_stages_compose_and_preserve_params_after_save_and_load(
    spark, dictionaries, tmp_path
):
    tokenization_params = {"tokenization": "natural"}
    lemmas_df = dictionaries.lemmas
    stages = [
        SentenceSplitter(inputCol="text", outputCol="parts", **tokenization_params),
        WordTokenizer(inputCol="parts", outputCol="words", **tokenization_params),
        Lemmatizer(inputCol="words", outputCol="roots", lemmas=lemmas_df),
        SentimentScorer(
            inputCol="roots",
            outputCol="mood",
            asLabel=True,
            lemmas=lemmas_df,
            lexicon=dictionaries.lexicon,
        ),
    ]
    df = make_texts_df(spark, ["Dr. Who's Cats. Bad 3.5", None])
    pipeline_model = Pipeline(stages=stages).fit(df)
    pipeline_model.save(f"{tmp_path}/chain")
    tokens = ["Dr", "Who's", "Cats", "Bad", "3.5"]
    lemmas = ["dr", "who's", "cat", "bad", "3.5"]
    expected = [
        (0, ["Dr. Who's Cats.", "Bad 3.5"], tokens, lemmas, "negative"),
        (1, [], [], [], None),
    ]
    for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/chain")):
        assert_rows_equal(model.transform(df).drop("text"), expected)


def get_shuffled_columns(plan) -> set[str]:
    columns = (
        set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
    )
    children = plan.children()
    return columns.union(
        *(get_shuffled_columns(children.apply(i)) for i in range(children.size()))
    )


def test_pipeline_does_not_materialize_or_shuffle_large_array_columns(
    spark, awkward_dir, monkeypatch
):
    materialized_columns = set()
    monkeypatch.setattr(
        "threadpulse.stages.materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )
    # Force the plan for a large posts table and small dictionaries, where only the dictionaries are broadcast.
    monkeypatch.setattr(
        "threadpulse.operators.partitioning.fits_broadcast", lambda df: True
    )
    monkeypatch.setattr("threadpulse.operators.partitioning.MIN_BYTES_PER_TASK", 1)
    large_input_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, large_input_conf):
        plan = annotate_posts(spark, awkward_dir)._jdf.queryExecution().executedPlan()
    materialized_or_shuffled = materialized_columns | get_shuffled_columns(plan)
    assert "text" in materialized_or_shuffled
    assert not materialized_or_shuffled & {"sentences", "tokens", "lemmas"}
