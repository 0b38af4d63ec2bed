"""Lexicon-based sentiment scoring for keywords and full texts.

A positive word scores +1 and a negative word -1, multiplied by a factor set by the preceding word
("very", "slightly", "not"), following Taboada et al., "Lexicon-based methods for sentiment
analysis", Computational Linguistics 37 (2011). Words are looked up by lemma.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import collect_in_order
from threadpulse.functions.links import is_internal_link
from threadpulse.functions.text import tokenize_with_chunk_breaks
from threadpulse.operators.keywords import extract_top_keywords
from threadpulse.operators.partitioning import as_lookup
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import Dictionaries

SCORE_COLUMN = "result_score_double"


def lemmatize(
    rows: DataFrame, lemmas: DataFrame, word: str, name: str = "lemma"
) -> DataFrame:
    """Add the lemma of column ``word`` as ``name``, falling back to the word if it is not in ``lemmas``."""
    lookup = as_lookup(lemmas.selectExpr(f"form AS {word}", f"lemma AS {name}"))
    return rows.join(lookup, word, "left").withColumn(name, F.coalesce(name, word))


def compute_keyword_polarity(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per word of each post's keywords, with its lemma, label, factor and ``contribution``."""
    keywords = extract_top_keywords(posts, dictionaries.stop_words, settings).drop(
        "score"
    )
    return compute_phrase_polarity(
        keywords, dictionaries.lemmas, dictionaries.lexicon, settings
    )


def compute_phrase_polarity(
    keywords: DataFrame,
    lemmas: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like `compute_keyword_polarity`, but for an existing ``keyword`` column; other columns are kept."""
    words = (
        keywords.withColumn("words", F.split("keyword", " "))
        .selectExpr("*", "posexplode_outer(words) AS (word_pos, word)")
        .selectExpr("* EXCEPT (words)", "get(words, word_pos - 1) AS previous_word")
    )
    return _with_contribution(
        _with_lemma_and_label(words, lemmas, lexicon), lemmas, lexicon, settings
    )


def score_posts(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace each post's text with its ``keywords`` and their sentiment scores.

    ``result_score_double`` sums over all keywords and ``first_keyword_score`` over the top-ranked
    one. All three columns are null for a post without keywords. Scores are joined on ``post_id``
    rather than matched by row order, so the result does not depend on partitioning.
    """
    contribution = F.col("contribution")
    keyword_at_first_word = F.when(F.col("word_pos") == 0, F.col("keyword"))
    scores = (
        compute_keyword_polarity(posts, dictionaries, settings)
        .groupBy("post_id")
        .agg(
            collect_in_order(keyword_at_first_word, F.col("rank")).alias("keywords"),
            F.sum(F.when(F.col("rank") == 1, contribution)).alias(
                "first_keyword_score"
            ),
            F.sum(contribution).alias(SCORE_COLUMN),
        )
    )
    return posts.drop("text").join(scores, "post_id", "left")


def site_posts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the posts with an internal link; only these are included in reports."""
    return posts.filter(is_internal_link(F.col("link"), settings))


def positive_posts(
    posts: DataFrame, dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the site's posts whose keywords score above 0, with the schema of `score_posts`."""
    return score_posts(site_posts(posts, settings), dictionaries, settings).filter(
        F.col(SCORE_COLUMN) > 0
    )


def sentiment_label(score: Column) -> Column:
    """Label scores of 0 or more as 'positive' and scores below 0 as 'negative'.

    Reports use the score rather than this label, because 0 indicates no sentiment.
    """
    return F.when(score >= 0, "positive").when(score < 0, "negative")


def score_texts(
    texts: DataFrame,
    key_cols: Sequence[str],
    lemmas: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score the sentiment of each ``text`` over all its words; ``key_cols`` must form a unique key.

    Returns ``n_tokens``, ``n_positive``, ``n_negative`` and ``score``, which is null if there are no
    tokens. Modifiers do not apply across punctuation. The full texts are never shuffled.
    """
    words = (
        texts.select(
            *key_cols, tokenize_with_chunk_breaks(F.col("text")).alias("words")
        )
        .withColumn("n_tokens", F.size(F.array_remove("words", "")).cast("bigint"))
        .selectExpr("*", "posexplode_outer(words) AS (word_pos, token)")
        .selectExpr("* EXCEPT (words)", "get(words, word_pos - 1) AS previous_token")
    )
    # Always keep each text's first row so that texts without sentiment words stay in the output.
    sentiment_words = (
        _with_lemma_and_label(
            words.withColumn("word", F.lower("token")), lemmas, lexicon
        )
        .filter("label IN ('positive', 'negative') OR coalesce(word_pos, 0) = 0")
        .withColumn("previous_word", F.lower("previous_token"))
    )
    contribution = F.col("contribution")
    return (
        _with_contribution(sentiment_words, lemmas, lexicon, settings)
        .groupBy(*key_cols, "n_tokens")
        .agg(
            F.count_if(contribution > 0).alias("n_positive"),
            F.count_if(contribution < 0).alias("n_negative"),
            F.when(F.col("n_tokens") > 0, F.sum(contribution)).alias("score"),
        )
    )


def _with_lemma_and_label(
    words: DataFrame, lemmas: DataFrame, lexicon: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``<prefix>lemma`` and ``<prefix>label`` for ``<prefix>word``."""
    lemma_col = f"{prefix}lemma"
    labels = as_lookup(
        lexicon.selectExpr(f"word AS {lemma_col}", f"label AS {prefix}label")
    )
    return lemmatize(words, lemmas, f"{prefix}word", lemma_col).join(
        labels, lemma_col, "left"
    )


def _with_contribution(
    words: DataFrame, lemmas: DataFrame, lexicon: DataFrame, settings: Settings
) -> DataFrame:
    """Add the modifier ``factor`` derived from ``previous_word`` and the word's ``contribution``."""
    modifier = F.col("previous_label")
    label = F.col("label")
    factor = F.col("factor")
    return (
        _with_lemma_and_label(words, lemmas, lexicon, "previous_")
        .withColumn(
            "factor",
            F.when(modifier == "increment", settings.increment)
            .when(modifier == "decrement", settings.decrement)
            .when(modifier == "revert", settings.revert)
            .otherwise(1.0),
        )
        .withColumn(
            "contribution",
            F.when(label == "positive", factor)
            .when(label == "negative", -factor)
            .otherwise(0.0),
        )
        .drop("previous_word", "previous_lemma", "previous_label")
    )
