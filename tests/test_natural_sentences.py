import random
from collections import defaultdict

from tests.support.scoring import reference_keywords, split_sentence_into_chunks
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
    make_texts_df,
)
from threadpulse.functions import prose
from threadpulse.operators.keywords import extract_top_keywords
from threadpulse.operators.tokens import split_natural_sentences, tokenize
from threadpulse.queries.keywords import natural_keywords, natural_sentences
from threadpulse.settings import Settings

# In each example, "|" replaces the space at an expected sentence boundary.
EXAMPLES = [
    "One.|Two!|Three?!|four",
    "Dr. Smith met Mrs. Jones, e.g. on Mt. Hood.|They left.",
    "Cats, dogs, etc. are fine.|So are birds etc.|Next topic.",
    "We met at 5 p.m. in the U.S. embassy.|It closed at 6 p.m.|We left.",
    "J. R. R. Tolkien wrote it.|So did I.|Really.",
    "It costs 3.50 or .5 of that.|Version 1.2.3 came in 2024.|Nice.",
    "See https://example.org/a.png?x=1.|Or mail me@example.org!|Or not.",
    "No. 5 is on p. 7.|I said no.|Fine.",
    "1. Mix 2. Bake 3. Eat.|Then rest.",
    "Do this: 1. mix well; 2. bake.|I ate 2.|Good.",
    "The steps are 1. mix and 2. bake.|Easy.",
    'She said "Stop. Now!" and left.|He said "Why? Stay."|Nobody did.',
    "“Is it? Yes.” he asked.|It is (I checked. Twice.) true.",
    'It is 5" wide.|The other is 7" wide.',
    'An "open quote.|And an (open bracket.|End',
    "Well... maybe not...|Or yes…",
    "I don't.|It's the 1st.|Yes.",
    "?!|...",
    "Buy eggs, milk, etc.|1. Mix.|2. Ask R&D.|Done.",
    "Ping was 20 ms.|That is fine.|Ask Ms. Lee.",
    "I live on Main St.|It is nice.|Visit St. Louis or go to St. Paul.",
    "We need plan B.|Nobody agrees with John F. Kennedy.",
]


def group_by_post(sentences_df) -> dict[int, list[str]]:
    grouped = defaultdict(list)
    for post_id, sent_id, sentence in sorted(collect_rows(sentences_df)):
        assert sent_id == len(grouped[post_id])
        grouped[post_id].append(sentence)
    return grouped


def read_all_texts(data_dir: str) -> list[tuple]:
    posts = [(post[0], post[4]) for post in read_table_rows(data_dir, "post_texts")]
    return posts + read_table_rows(data_dir, "prose_posts")


def make_fuzz_texts() -> list[str]:
    """Generate random combinations of words, abbreviations and punctuation."""
    rng = random.Random(11)
    words = "Dr e.g etc ms St No plan B I a 1 20 Word word 𝐀 😀 é 猫".split()
    fragments = [*words, *'....!?…。,,()"“”:;/\n\t\xa0', *[" ", " ", ". "] * 6]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]


def test_splits_examples_at_expected_boundaries(spark):
    texts_df = make_texts_df(spark, [example.replace("|", " ") for example in EXAMPLES])
    sentences_by_post = group_by_post(split_natural_sentences(texts_df))
    assert ["|".join(sentences) for sentences in sentences_by_post.values()] == EXAMPLES


def test_newlines_and_cjk_punctuation_end_sentences(spark):
    texts_df = make_texts_df(
        spark, ["Steps:\r\n 1. Mix\n\n2. Bake \n", "猫です。雲！", None, " \n"]
    )
    sentences_by_post = group_by_post(split_natural_sentences(texts_df))
    assert sentences_by_post == {
        0: ["Steps:", "1. Mix", "2. Bake"],
        1: ["猫です。", "雲！"],
    }


def test_splitting_preserves_all_non_whitespace_characters(spark, data_dir):
    sentences_by_post = group_by_post(natural_sentences(spark, data_dir))
    for post_id, text in read_all_texts(data_dir):
        assert all(sentence.strip() for sentence in sentences_by_post[post_id])
        assert "".join("".join(sentences_by_post[post_id]).split()) == "".join(
            (text or "").split()
        )


def test_natural_keywords_match_reference_implementation(spark, data_dir):
    stop_words = {term for (term,) in read_table_rows(data_dir, "stop_words")}
    expected = [
        (post_id, rank, *keyword)
        for post_id, sentences in group_by_post(
            natural_sentences(spark, data_dir)
        ).items()
        for rank, keyword in enumerate(
            reference_keywords(sentences, stop_words), start=1
        )
    ]
    assert_rows_equal(natural_keywords(spark, data_dir), expected)


def test_keywords_keep_contractions_decimals_and_urls_intact(spark, dictionaries):
    texts_df = make_texts_df(spark, ["Don't, won't (pi 3.14 a.org/x?y)!"])
    keywords_df = extract_top_keywords(
        texts_df, dictionaries.stop_words, Settings(tokenization="natural")
    )
    expected = ["won't", "pi", "a.org/x?y", "pi 3.14 a.org/x?y"]
    assert_rows_equal(
        keywords_df.select("keyword"), [(keyword,) for keyword in expected]
    )


def test_regex_fast_path_for_ordinary_words_does_not_change_results(
    spark, dictionaries, monkeypatch
):
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "No id. Cats"),
        *[(-3, "Dr. Who, twice. Who?")] * 2,
    ]
    texts_df = make_df(
        spark, "prose_posts", [*enumerate(make_fuzz_texts()), *edge_cases]
    )
    settings = Settings(tokenization="natural")
    sentences_df = split_natural_sentences(texts_df)
    keywords_df = extract_top_keywords(texts_df, dictionaries.stop_words, settings)
    fast_path = f"(?:{prose._ORDINARY}|"
    assert fast_path in keywords_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(prose, "_SENTENCE", prose._SENTENCE.replace(fast_path, "(?:"))
    assert_rows_equal(sentences_df, collect_rows(split_natural_sentences(texts_df)))
    assert_rows_equal(
        keywords_df,
        collect_rows(extract_top_keywords(texts_df, dictionaries.stop_words, settings)),
    )


def test_only_leading_and_trailing_punctuation_splits_chunks(spark):
    texts_df = make_texts_df(spark, [None, "", *make_fuzz_texts()])
    expected = [
        (post_id, *token, i == 0)
        for post_id, sent_id, sentence in collect_rows(
            split_natural_sentences(texts_df)
        )
        for chunk in split_sentence_into_chunks(sent_id, sentence)
        for i, token in enumerate(chunk)
    ]
    tokens_df = tokenize(texts_df, tokenization="natural").selectExpr(
        "post_id", "sent_id", "pos", "token", "previous IS NULL"
    )
    assert_rows_equal(tokens_df, expected)
