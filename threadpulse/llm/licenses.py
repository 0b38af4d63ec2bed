"""Single-pass licence detection by sentence matching (German, Manabe and Inoue, 2010)."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import bind
from threadpulse.functions.text import empty_if_null
from threadpulse.llm.license_rules import (
    NORMALIZATION_RULES,
    LEGAL_STEMS,
    PREAMBLE_SENTENCE_IDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

_COMMENT_PREFIX_PATTERN = r"(?m)^[ \t]*+(?:[#*/;%>!]++|--++)"
# A sentence ends at a blank line, or at punctuation plus whitespace except after an abbreviation.
_SENTENCE_END_PATTERN = (
    r"[.!?:](?<!\b(?:v|ver|inc|ltd|co|corp|no)\.|licen[sc]e:|identifier:)\s|\n\h*+\r?\n"
)
# A full licence text never contains another licence's title, and has far fewer than 400 legal sentences.
_SENTENCE_GAP_PATTERN = "(?:<(?!title:)[^>]++>){0,400}?"
_SPDX_TAG_PATTERN = r"(?i)spdx-license-identifier:[ (]*+((?:[\w.+-]++[ )]++(?:or|and)[ (]++){0,9}[\w.+-]++)"


def with_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENSE_RULES,
    legal_stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Add ``licenses`` and ``license_sentences`` columns detected from each row's full ``text``.

    The text is split into sentences. Those containing a legal stem are normalised and mapped to a
    sentence ID, or ``unknown``, to produce ``license_sentences``. The rules are then applied to
    this sequence in order. Each consumes its matches, so a licence is not also reported as a
    shorter one that it contains. ``licenses`` holds the matching rule names and the IDs from SPDX
    tags, sorted and deduplicated. See `license_rules`.

    Both arrays are empty for null or empty text. Rows, including duplicates, are processed
    independently. Existing columns with either output name are overwritten; others are preserved.
    """
    text = empty_if_null(F.col("text"))
    sentence_ids = F.transform(
        _extract_legal_sentences(text, legal_stems),
        lambda sentence: bind(
            _normalize_sentence(sentence),
            lambda normalized: _classify_sentence(normalized, sentence_patterns),
        ),
    )
    classified_df = docs.withColumn("license_sentences", sentence_ids)
    license_names = F.array_union(
        _apply_rules(F.col("license_sentences"), rules), _extract_spdx_licenses(text)
    )
    empty_array = F.array().cast("array<string>")
    return classified_df.withColumn(
        "licenses",
        F.when(F.size("license_sentences") > 0, F.sort_array(license_names)).otherwise(
            empty_array
        ),
    )


def _extract_legal_sentences(text: Column, stems: Sequence[str]) -> Column:
    """Return the lowercased sentences containing a stem. Most texts have none and are not split."""

    def has_legal_stem(lowered: Column) -> Column:
        return reduce(or_, (lowered.contains(stem) for stem in stems))

    def split_and_filter(lowered: Column) -> Column:
        legal_text = F.when(has_legal_stem(lowered), lowered).otherwise("")
        uncommented = F.regexp_replace(legal_text, _COMMENT_PREFIX_PATTERN, "")
        return F.filter(F.split(uncommented, _SENTENCE_END_PATTERN), has_legal_stem)

    return bind(F.lower(text), split_and_filter)


def _normalize_sentence(sentence: Column) -> Column:
    expanded = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    expanded = F.regexp_replace(expanded, r"(?<=\d)\+", " or later")
    cleaned = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    return reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), NORMALIZATION_RULES, cleaned
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    matches = (
        F.when(sentence.rlike(pattern), sentence_id)
        for sentence_id, pattern in sentence_patterns.items()
    )
    return F.coalesce(*matches, F.lit("unknown"))


def _apply_rules(sentence_ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Return the names of the rules that match the sentence IDs, serialised as ``<id1><id2>``."""

    def make_state(sequence: Column, names: Column) -> Column:
        return F.struct(sequence.alias("sequence"), names.alias("names"))

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = make_state(
            F.regexp_replace(state.sequence, rule[1], "<>"),
            F.array_append(state.names, rule[0]),
        )
        return F.when(F.regexp_like(state.sequence, rule[1]), next_state).otherwise(
            state
        )

    rule_array = F.array(
        *(F.lit([name, _rule_to_regex(rule_spec)]) for name, rule_spec in rules)
    )
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    return F.aggregate(
        rule_array, make_state(sequence, F.array().cast("array<string>")), apply_rule
    ).names


def _rule_to_regex(rule_spec: str) -> str:
    def build_alternation(sentence_ids: Sequence[str]) -> str:
        return f"(?:<(?:{'|'.join(map(re.escape, sentence_ids))})>)"

    def token_to_regex(token: str) -> str:
        if token == "...":
            return _SENTENCE_GAP_PATTERN
        return build_alternation(token.rstrip("?").split("|")) + "?" * token.endswith(
            "?"
        )

    return f"{build_alternation(PREAMBLE_SENTENCE_IDS)}{{0,20}}{''.join(map(token_to_regex, rule_spec.split()))}"


def _extract_spdx_licenses(text: Column) -> Column:
    expressions = F.array_join(
        F.regexp_extract_all(text, F.lit(_SPDX_TAG_PATTERN)), " "
    )
    return F.regexp_extract_all(
        expressions, F.lit(r"(?i)(?<![^ (])(?!or |and )[\w.+-]*[\w+]"), 0
    )
