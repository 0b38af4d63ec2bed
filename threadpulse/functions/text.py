"""Column expressions for splitting text into sentences, chunks and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing punctuation that is not part of a word.
CONTEXT_CHARS = "()?!.,"

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Trailing spaces on a line are not a sentence, so they leave the capture group empty.
_SENTENCE = r" ++(?![^\n])|([^.!?\n]+[.!?]*)"
CHUNK_BREAK_PATTERN = "[(),]"
CHUNK_END_PATTERN = r"[.!?\n(),]"


def find_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def null_if_empty(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column) -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def join_comments(comments: Column) -> Column:
    """Join a post's comments with spaces, returning null if the result is empty."""
    return null_if_empty(F.array_join(comments, " "))


def sentences(text: Column) -> Column:
    """Split text into sentences for keyword scoring, preserving surrounding spaces.

    Any ``.``, ``!``, ``?`` or newline ends a sentence.
    """
    return F.array_remove(find_all_matches(text, _SENTENCE, 1), "")


def words(text: Column) -> Column:
    """Extract runs of Unicode letters and numbers."""
    return find_all_matches(text, WORD_PATTERN)


def chunk_ids(sentence: Column, word_pattern: str, break_pattern: str) -> Column:
    """Return each word's chunk index: the number of ``break_pattern`` matches before it.

    Returns null for sentences without a break, which skips the work in the common case.
    """
    chunks = F.split(sentence, break_pattern)
    ids = F.transform(
        chunks,
        lambda chunk, i: F.array_repeat(
            i, F.size(find_all_matches(chunk, word_pattern))
        ),
    )
    return F.when(sentence.rlike(break_pattern), F.flatten(ids))


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase a non-empty array of words; unlike a lambda, this supports code generation."""
    return F.split(F.lower(F.array_join(tokens, " ")), " ")


def tokenize_with_chunk_breaks(text: Column) -> Column:
    """Split text into words, with an empty string at each chunk boundary. Never returns null."""
    return find_all_matches(
        F.coalesce(text, F.lit("")), f"({WORD_PATTERN})|{CHUNK_END_PATTERN}+", 1
    )


def tokenize_with_context_chars(
    text: Column, context_chars: str = CONTEXT_CHARS
) -> Column:
    """Split on whitespace, emitting leading and trailing ``context_chars`` as separate tokens.

    Those inside a token are preserved, which keeps ``3.14`` and ``example.org/a?b`` intact.
    """
    escaped_chars = "".join(rf"\x{{{ord(char):x}}}" for char in context_chars)
    return find_all_matches(
        text, rf"[{escaped_chars}]++|[^\s{escaped_chars}](?:\S*[^\s{escaped_chars}])?"
    )
