"""Decode HTML entities such as ``&amp;`` and ``&#233;``, matching browser behavior."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import bind
from threadpulse.functions.text import find_all_matches

# Spark map lookups are linear scans, so put the entities for common characters first.
_NAMED_ENTITIES = dict(sorted(html5.items(), key=lambda entry: entry[1]))
# Numeric references that do not map to their own code point: zero and the Windows-1252 range.
_NUMERIC_OVERRIDES = {
    str(number): unescape(f"&#{number};") for number in (0, *range(0x80, 0xA0))
}
# Legacy entity names, such as "copy", that are valid without a semicolon; longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)

_NUMERIC_ENTITY_PATTERN = r"&#(?:\d++|[xX]\p{XDigit}++);?"
_TOKEN_PATTERN = rf"[^&]++|{_NUMERIC_ENTITY_PATTERN}|&\p{{Alnum}}*+[;=]?"


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Replace HTML entities with their characters, leaving unknown entities unchanged.

    In an attribute, a name without a semicolon is not decoded if ``=`` or an alphanumeric
    character follows it. This keeps URLs like ``?a=1&copy=2`` intact.
    """

    def decode_token(token: Column) -> Column:
        named_match = F.try_element_at(
            _map_literal(_NAMED_ENTITIES), F.substr(token, F.lit(2))
        )
        candidates = (
            [named_match, token]
            if in_attribute
            else [named_match, _decode_legacy_entity(token), token]
        )
        return (
            F.when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(F.coalesce(*candidates))
        )

    def decode_text(raw_text: Column) -> Column:
        decoded = F.array_join(
            F.transform(find_all_matches(raw_text, _TOKEN_PATTERN), decode_token), ""
        )
        return F.when(raw_text.contains("&"), decoded).otherwise(raw_text)

    return bind(text, decode_text)


def _map_literal(entries: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), "map<string, string>")


def _decode_legacy_entity(token: Column) -> Column:
    legacy_entities = {
        name: char for name, char in _NAMED_ENTITIES.items() if name[-1] != ";"
    }
    name = F.regexp_extract(token, f"^&({_LEGACY_ENTITY_NAMES})", 1)
    suffix = F.substr(token, F.length(name) + 2)
    return F.concat(F.try_element_at(_map_literal(legacy_entities), name), suffix)


def _decode_numeric_entity(token: Column) -> Column:
    digits = F.regexp_extract(token, r"^&#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    decimal_digits = F.when(token.rlike("[xX]"), F.conv(digits, 16, 10)).otherwise(
        digits
    )
    code_point = decimal_digits.try_cast("int")
    is_valid_code_point = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark (BOM) so the decoder cannot mistake the character itself for one.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
    return F.coalesce(
        F.try_element_at(_map_literal(_NUMERIC_OVERRIDES), decimal_digits),
        F.when(is_valid_code_point, F.decode(utf32, "UTF-32")),
        F.lit("\N{REPLACEMENT CHARACTER}"),
    )
