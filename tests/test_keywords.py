import random

import pytest
import regex

from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.scoring import keyword_score, reference_keywords, random_text
from tests.support.tables import (
    DAY_1,
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
    make_texts_df,
)
from threadpulse.operators.annotations import annotate_keywords
from threadpulse.operators.keywords import extract_top_keywords
from threadpulse.operators.sentiment import SCORE_COLUMN, score_posts, score_texts
from threadpulse.operators.thread_keywords import thread_keywords
from threadpulse.operators.tokens import split_at_context_chars, tokenize
from threadpulse.settings import DEFAULT_SETTINGS, Settings

# Unicode case-mapping edge cases: final sigma, dotted capital I, capitals with no lowercase form,
# and a title-case digraph.
UNICODE_EDGE_CASES = "ΟΔΟΣ οδος ΟΔΟΣ. x İstanbul istanbul, x ℂℕ ℂ 𝐀b ǅa A1 1A A"

NON_DEFAULT_SETTINGS = [
    Settings(keyword_count=3, max_words=1),
    Settings(keyword_count=12, min_words=2, max_words=5),
]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        UNICODE_EDGE_CASES,
        *(random_text(rng, rng.randrange(150)) for _ in range(200)),
    ]


def expected_keywords(texts, settings=DEFAULT_SETTINGS):
    return [
        (post_id, rank, *keyword)
        for post_id, text in enumerate(texts)
        for rank, keyword in enumerate(
            reference_keywords(text, settings=settings), start=1
        )
    ]


@pytest.mark.parametrize("settings", [DEFAULT_SETTINGS, *NON_DEFAULT_SETTINGS])
def test_keywords_match_brute_force_reference(spark, dictionaries, texts, settings):
    keywords_df = extract_top_keywords(
        make_texts_df(spark, texts), dictionaries.stop_words, settings
    )
    assert_rows_equal(keywords_df, expected_keywords(texts, settings))


def test_long_texts_are_not_truncated(spark, dictionaries):
    long_sentence = (
        " ".join(f"w{i % 5000} of" for i in range(40_000)) + " Grand FINALE" * 50
    )
    texts = [long_sentence, random_text(random.Random(2), 40_000)]
    keywords_df = extract_top_keywords(
        make_texts_df(spark, texts), dictionaries.stop_words
    )
    expected = expected_keywords(texts)
    assert (0, "grand finale") in {
        (post_id, keyword) for post_id, _, keyword, _ in expected
    }
    assert_rows_equal(keywords_df, expected)


@pytest.mark.parametrize("partitions", [1, 3])
def test_post_scores_are_independent_of_partitioning(
    spark, dictionaries, texts, partitions
):
    posts_df = make_texts_df(spark, texts).repartition(partitions)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf if partitions > 1 else {}):
        scores_df = score_posts(posts_df, dictionaries).select("post_id", SCORE_COLUMN)
        assert_rows_equal(scores_df, enumerate(map(keyword_score, texts)))


def test_modifiers_apply_only_to_next_word(spark, dictionaries):
    expected = {
        "really good": 3.0,
        "Slightly BAD": -0.25,
        "not loved": -0.5,
        "not really good": 3.0,
        "really, good": 1.0,
        "really a good": 1.0,
        "cats": 0.0,
        "...": None,
    }
    settings = Settings(increment=3.0, decrement=0.25, revert=-0.5)
    scores_df = score_texts(
        make_texts_df(spark, expected),
        ["post_id"],
        dictionaries.lemmas,
        dictionaries.lexicon,
        settings,
    )
    assert_rows_equal(
        scores_df.select("post_id", "score"), enumerate(expected.values())
    )


@pytest.mark.parametrize("settings", [DEFAULT_SETTINGS, NON_DEFAULT_SETTINGS[1]])
def test_blockwise_thread_keywords_match_full_text_keywords(
    spark, dictionaries, settings
):
    rng = random.Random(3)
    threads = [
        {
            pos: random_text(rng, rng.randrange(12))
            for pos in rng.sample(range(1, 900), 600)
        },
        {1: "", 50: "the of", 2**31 - 1: "?!"},
        {1: "King of Spain", 20: "", 21: "King of Spain."},
        {1: "small", 2: "good thread"},
    ]
    comments_df = make_df(
        spark,
        "run_date date, forum string, link string, pos int, body string",
        [
            (DAY_1, "pets", str(i), pos, body)
            for i, bodies in enumerate(threads)
            for pos, body in bodies.items()
        ],
    )
    keywords_df = thread_keywords(
        comments_df, dictionaries.stop_words, settings, block_size=16
    )
    full_texts = [
        "\n".join(body for _, body in sorted(bodies.items())) for bodies in threads
    ]
    assert_rows_equal(
        keywords_df.selectExpr("int(link)", "rank", "keyword", "score"),
        expected_keywords(full_texts, settings),
    )


def test_annotation_offsets_match_keywords(spark, dictionaries, texts):
    annotated_rows = collect_rows(
        annotate_keywords(make_texts_df(spark, texts), dictionaries.stop_words)
    )
    assert len(annotated_rows) == len(texts)
    for post_id, annotations, unique_keywords in annotated_rows:
        assert set(unique_keywords) == {
            keyword for keyword, _ in reference_keywords(texts[post_id])
        }
        for annotation in annotations:
            span_text = texts[post_id][
                annotation["first_char"] : annotation["last_char"] + 1
            ]
            words = regex.split(r"[^\p{L}\p{N}]+", span_text)
            assert " ".join(word.lower() for word in words) == annotation["result"]


def test_token_neighbours_do_not_cross_chunk_boundaries(spark):
    tokens_df = tokenize(make_texts_df(spark, ["(A b, c) d. E"]))
    assert_rows_equal(
        tokens_df.select("sent_id", "pos", "chunk_id", "previous", "term", "next_1"),
        [
            (0, 0, 1, None, "a", "b"),
            (0, 1, 1, "a", "b", None),
            (0, 2, 2, None, "c", None),
            (0, 3, 3, None, "d", None),
            (1, 0, 0, None, "e", None),
        ],
    )


def test_context_characters_are_configurable(spark):
    tokens_df = split_at_context_chars(make_texts_df(spark, ["[a-b]. ^-^"]), "[]^-")
    assert_rows_equal(
        tokens_df, [(0, 0, "[", True), (0, 1, "a-b].", False), (0, 2, "^-^", True)]
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"keyword_count": 0},
        {"min_words": 4},
        {"comments_per_post": 0},
        {"comment_list_path": "//p"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
