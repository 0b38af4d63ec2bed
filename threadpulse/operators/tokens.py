"""Split texts into sentence and token rows. Columns other than ``text`` are passed through.

Computed arrays are exploded with the ``_outer`` functions and filtered afterwards. With a plain
explode, Spark would infer a non-empty filter and compute the array two more times to evaluate it.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions import text
from threadpulse.functions.prose import natural_sentences
from threadpulse.operators.partitioning import as_lookup, coalesce_if_small

_PUNCTUATION = text.CONTEXT_CHARS


class Tokenization(NamedTuple):
    """A sentence splitter with the regex patterns for words and chunk delimiters."""

    sentences: Callable[[Column], Column]
    word: str
    chunk_break: str


TOKENIZATIONS = {
    "plain": Tokenization(text.sentences, text.WORD_PATTERN, text.CHUNK_BREAK_PATTERN),
    # Matches the same words as `split_at_context_chars`, whose punctuation tokens delimit chunks.
    "natural": Tokenization(
        natural_sentences,
        rf"[^\s{_PUNCTUATION}](?:\S*[^\s{_PUNCTUATION}])?",
        # The leading lookahead avoids both lookbehinds for non-punctuation characters.
        rf"(?=[{_PUNCTUATION}])(?:(?<!\S)[{_PUNCTUATION}]++|(?<![{_PUNCTUATION}])[{_PUNCTUATION}]++(?=\s))",
    ),
}


def _passthrough_columns(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name != "text"]


def phrase_columns(length: int) -> list[str]:
    """Return the `tokenize` columns that hold the phrase of ``length`` words starting at a token."""
    return ["term", *(f"next_{offset}" for offset in range(1, length))]


def split_sentences(texts: DataFrame, tokenization: str = "plain") -> DataFrame:
    """Return one row per ``sentence``, with a 0-based ``sent_id`` and the text's ``n_sentences``."""
    passthrough_cols = _passthrough_columns(texts)
    sentences = TOKENIZATIONS[tokenization].sentences(F.col("text"))
    return (
        texts.select(*passthrough_cols, sentences.alias("sentences"))
        .selectExpr(
            *passthrough_cols,
            "size(sentences) AS n_sentences",
            "posexplode_outer(sentences) AS (sent_id, sentence)",
        )
        .filter("sentence IS NOT NULL")
        .withColumn("sentence", F.trim("sentence"))
    )


def split_natural_sentences(texts: DataFrame) -> DataFrame:
    """Return one row per ``sentence`` using natural-language boundaries, with a 0-based ``sent_id``."""
    return split_sentences(texts, "natural").drop("n_sentences")


def tokenize(
    texts: DataFrame, lookahead: int = 1, tokenization: str = "plain"
) -> DataFrame:
    """Return one row per ``token``, with its lowercase ``term``, position and neighbouring terms.

    ``pos`` and ``chunk_id`` index tokens and chunks within sentence ``sent_id``. ``previous`` and
    ``next_1`` to ``next_<lookahead>`` are the surrounding terms, null across a chunk boundary. They
    are read from the sentence's term array, so no shuffle or sort is needed.
    """
    passthrough_cols = [*_passthrough_columns(texts), "n_sentences", "sent_id"]

    def neighbour_sql(offset: int) -> str:
        same_chunk = f"get(chunk_ids, pos + {offset}) <=> chunk_ids[pos]"
        return f"if({same_chunk}, get(terms, pos + {offset}), NULL)"

    _, word_pattern, chunk_break_pattern = TOKENIZATIONS[tokenization]
    array_cols = [
        text.find_all_matches(F.col("sentence"), word_pattern).alias("tokens"),
        text.chunk_ids(F.col("sentence"), word_pattern, chunk_break_pattern).alias(
            "chunk_ids"
        ),
    ]
    return (
        split_sentences(texts, tokenization)
        .select(*passthrough_cols, *array_cols)
        .withColumn("terms", text.lowercase_tokens(F.col("tokens")))
        .selectExpr(
            *passthrough_cols,
            "chunk_ids",
            "terms",
            "posexplode_outer(tokens) AS (pos, token)",
        )
        .filter("token IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "pos",
            "coalesce(chunk_ids[pos], 0) AS chunk_id",
            "token",
            "terms[pos] AS term",
            f"{neighbour_sql(-1)} AS previous",
            *(
                f"{neighbour_sql(offset)} AS next_{offset}"
                for offset in range(1, lookahead + 1)
            ),
        )
    )


def split_terms(texts: DataFrame) -> DataFrame:
    """Return one row per token with only its ``term``; cheaper than `tokenize` for word counts."""
    tokens = texts.select(
        *_passthrough_columns(texts), F.explode(text.words(F.col("text"))).alias("term")
    )
    return tokens.withColumn("term", F.lower("term"))


def mark_content(
    tokens: DataFrame,
    stop_words: DataFrame,
    term_col: str = "term",
    flag_col: str = "is_content",
) -> DataFrame:
    """Add ``flag_col``, which is true if the term in ``term_col`` has a letter and is not a stop word.

    Any columns of ``stop_words`` besides ``term``, such as a language, are additional join keys, so
    each stop word applies only to tokens with matching values.
    """
    rename_map = {name: f"stop_{name}" for name in stop_words.columns}
    stop_word_lookup = as_lookup(
        coalesce_if_small(stop_words).distinct().withColumnsRenamed(rename_map)
    )
    scope_conditions = [
        f"{name} <=> stop_{name}" for name in stop_words.columns if name != "term"
    ]
    join_condition = " AND ".join([f"{term_col} = stop_term", *scope_conditions])
    # Most terms start with an ASCII letter, so the range check usually short-circuits the regex.
    has_letter = rf"({term_col} BETWEEN 'a' AND 'z' OR {term_col} RLIKE r'\p{{L}}')"
    return tokens.join(stop_word_lookup, F.expr(join_condition), "left").selectExpr(
        *tokens.columns, f"stop_term IS NULL AND {has_letter} AS {flag_col}"
    )


def extract_content_terms(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one ``term`` row per token, excluding stop words and numbers."""
    return (
        mark_content(split_terms(texts), stop_words)
        .filter("is_content")
        .drop("is_content")
    )


def extract_content_phrases(
    texts: DataFrame, stop_words: DataFrame, lengths: Iterable[int]
) -> DataFrame:
    """Return one row per occurrence of a ``phrase`` that starts and ends with a content word."""
    spans = [phrase_columns(length) for length in lengths]
    passthrough_cols = _passthrough_columns(texts)
    start_tokens = mark_content(
        tokenize(texts, max(map(len, spans)) - 1), stop_words
    ).filter("is_content")
    stack_args = ", ".join(
        f"concat_ws(' ', {', '.join(span)}), {span[-1]}" for span in spans
    )
    ngrams = start_tokens.selectExpr(
        *passthrough_cols, f"stack({len(spans)}, {stack_args}) AS (phrase, term)"
    )
    flagged_ngrams = mark_content(ngrams.filter("term IS NOT NULL"), stop_words)
    return flagged_ngrams.filter("is_content").select(*passthrough_cols, "phrase")


def split_at_context_chars(
    texts: DataFrame, context_chars: str = text.CONTEXT_CHARS
) -> DataFrame:
    """Return one row per whitespace-delimited token, with surrounding punctuation as separate tokens."""
    tokens = F.posexplode(
        text.tokenize_with_context_chars(F.col("text"), context_chars)
    ).alias("pos", "token")
    is_context = F.lit(context_chars).contains(F.substring("token", 1, 1))
    return texts.select(*_passthrough_columns(texts), tokens).withColumn(
        "is_context", is_context
    )
