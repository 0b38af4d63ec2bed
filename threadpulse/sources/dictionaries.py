"""Lookup tables used for scoring, and parsers for their text formats."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.text import strip
from threadpulse.operators.partitioning import coalesce_if_small

SENTIMENT_LABELS = ("positive", "negative", "increment", "decrement", "revert")


@dataclass(frozen=True)
class Dictionaries:
    """The lookup tables needed to score a text.

    Attributes:
        stop_words: Words that cannot start or end a keyword, in a ``term`` column.
        lemmas: The ``lemma`` for each word ``form``, one row per form.
        lexicon: The sentiment ``label`` for each ``word``, one row per word.
    """

    stop_words: DataFrame
    lemmas: DataFrame
    lexicon: DataFrame


def parse_lemma_entries(lines: DataFrame) -> DataFrame:
    """Parse ``lemma -> form<TAB>form`` lines into one ``(line_no, lemma, form)`` row per form."""
    fields = F.split("line", "->", 2)
    entries = coalesce_if_small(lines).select(
        "line_no",
        _normalize_field(fields[0]).alias("lemma"),
        F.explode(F.split(F.get(fields, 1), "\t")).alias("form"),
    )
    return entries.withColumn("form", _normalize_field(F.col("form"))).filter(
        "lemma <> '' AND form <> ''"
    )


def parse_lexicon_entries(lines: DataFrame) -> DataFrame:
    """Parse ``word,label`` lines into ``(line_no, word, label)`` rows, dropping malformed lines."""
    fields = F.split("line", ",", 2)
    entries = coalesce_if_small(lines).select(
        "line_no",
        _normalize_field(fields[0]).alias("word"),
        _normalize_field(F.get(fields, 1)).alias("label"),
    )
    return entries.filter(
        (F.col("word") != "") & F.col("label").isin(*SENTIMENT_LABELS)
    )


def parse_lemmas(lines: DataFrame) -> DataFrame:
    """Deduplicate `parse_lemma_entries` by ``form``, keeping the last entry's ``lemma``."""
    return (
        parse_lemma_entries(lines)
        .groupBy("form")
        .agg(F.max_by("lemma", "line_no").alias("lemma"))
    )


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Deduplicate `parse_lexicon_entries` by ``word``, keeping the last entry's ``label``."""
    return (
        parse_lexicon_entries(lines)
        .groupBy("word")
        .agg(F.max_by("label", "line_no").alias("label"))
    )


def write_lexicon(lexicon: DataFrame, path: str) -> None:
    """Write ``(word, label)`` rows to a new directory, in the format `parse_lexicon` reads."""
    lexicon.select(F.concat_ws(",", "word", "label")).write.text(path)


def build_stop_words_df(
    spark: SparkSession, terms: Sequence[str] | None = None
) -> DataFrame:
    """Build a DataFrame of lowercased stop words, defaulting to Spark's English list."""
    if terms is None:
        terms = StopWordsRemover.loadDefaultStopWords("english")
    terms_array = F.from_json(F.lit(json.dumps(list(terms))), "array<string>")
    df = spark.range(1).select(F.explode(terms_array).alias("term"))
    return df.withColumn("term", F.lower("term"))


def _normalize_field(field: Column) -> Column:
    return F.lower(strip(field))
