"""Validate and parse comment file JSON: ``{forum: {thread URL: [comments in rank order]}}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import bind

DOCUMENT_SCHEMA = "map<string, map<string, array<string>>>"

_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?>[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def _comma_separated_pattern(item: str) -> str:
    return f"{_JSON_WHITESPACE}(?:{item}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{item}{_JSON_WHITESPACE})*+)?+"


def _object_pattern(value: str) -> str:
    return (
        r"\{"
        + _comma_separated_pattern(
            f"{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}{value}"
        )
        + r"\}"
    )


_COMMENTS_PATTERN = rf"\[{_comma_separated_pattern(_JSON_STRING)}\]"
_DOCUMENT_PATTERN = rf"^{_JSON_WHITESPACE}{_object_pattern(_object_pattern(_COMMENTS_PATTERN))}{_JSON_WHITESPACE}\z"


def is_valid_document(body: Column) -> Column:
    """Check that ``body`` is strictly a JSON object of objects of string arrays; never null.

    ``from_json`` alone would accept nulls, numbers in place of strings and trailing garbage.
    """
    return body.isNotNull() & body.rlike(_DOCUMENT_PATTERN)


def parse_document_entries(body: Column) -> Column:
    """Parse a valid document into ``[(key: forum, value: [(key: link, value: comments)])]``.

    If an object has duplicate keys, the last occurrence is kept.
    """
    forums = F.transform_values(
        F.from_json(body, DOCUMENT_SCHEMA),
        lambda _, posts: bind(F.map_entries(posts), _deduplicate_keys),
    )
    return bind(F.map_entries(forums), _deduplicate_keys)


def _deduplicate_keys(entries: Column) -> Column:
    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry.key.eqNullSafe(F.get(sorted_entries, i + 1).key),
        )

    indexed_entries = F.transform(
        entries,
        lambda entry, i: F.struct(entry.key.alias("key"), i, entry.alias("entry")),
    )
    has_unique_keys = F.size(F.array_distinct(entries.key)) == F.size(entries)
    deduplicated = bind(F.sort_array(indexed_entries), keep_last_per_key).entry
    return F.when(has_unique_keys, entries).otherwise(deduplicated)
