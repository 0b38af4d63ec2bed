"""Detect and redact credentials in text, in a single pass with no shuffle.

Matches of the three plain regex patterns are always reported. Base64 and hex data is usually
benign, so it is decoded first and reported only if `key_formats` validates it as a private key or
a signed token.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.key_formats import (
    has_key_header,
    decode_base64,
    is_signed_jwt,
    parse_private_key,
)
from threadpulse.llm.tasks import map_texts

PLAIN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Separators between lines of encoded data: line breaks (literal, escaped or flattened to spaces),
# quote and comment markers, and string concatenation operators.
_LINE_WRAP = r"""(?:\\[rn]|[\s"'>#*]|\+\s*["']|// )+"""
_FULL_LINE = r"[\w+/-]{40,}"
_ENCODED = re.compile(
    rf"(?:\\n)?{_FULL_LINE}(?:{_LINE_WRAP}{_FULL_LINE})*(?:{_LINE_WRAP}[\w+/-]+)?=*",
    re.ASCII,
)
_ENCODED_LINE = re.compile(rf"(?:{_LINE_WRAP})?([\w+/=-]+)", re.ASCII)
# PEM boundary dashes, which would be mistaken for URL-safe base64 when adjacent to encoded data.
_PEM_DASHES = "-----"
_HEX_BYTES = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})*+)")
_JWT_CANDIDATE = re.compile(r"ey[\w.-]{60,}", re.ASCII)
_MAX_NESTING = 2
# Encoded lines longer than this may be standalone values rather than wrapped data.
_MAX_WRAP_WIDTH = 76
_KEY_HEADER_CHARS = 16
# Several times the encoded length of a 16,384-bit RSA key.
_MAX_KEY_CHARS = 65_536

_SECRETS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Secret(NamedTuple):
    """A detected secret's kind and span, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column listing every `Secret` found in each row's full ``text``.

    Secrets are sorted by start offset, then by kind in this order:

    - ``assign``: a password, secret, token or API key assignment with a value of 6+ characters
    - ``access``: a cloud access key id
    - ``hex``: 24 or more lowercase hex digits
    - ``signed_token``: a JSON Web Token whose signature length is consistent with its header
    - ``rsa_key``, ``ec_key``, ``openssh_key``, etc.: a base64 or hex private key, with or without
      PEM armour, even if its lines are joined, quoted or commented out; also encoded text that
      contains such a key or token

    Secrets of different kinds may overlap. Null or empty text yields no secrets. Rows are scanned
    independently, including duplicates. An existing ``secrets`` column is replaced and all other
    columns are preserved.
    """
    secrets = map_texts(
        lambda texts: pa.array(_scan_texts(texts), _SECRETS_ARROW_TYPE),
        F.col("text"),
        _SECRETS_TYPE,
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each span of ``text`` that `with_secrets` detects with ``placeholder``.

    All rows are kept. Other columns and texts without secrets, including nulls, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _scan_texts(texts))
        redacted = [
            _redact_text(text.as_py(), secrets, placeholder) if secrets else None
            for text, secrets in pairs
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact, F.col("text"), "string"), "text")
    )


def _scan_texts(texts: pa.Array) -> list[list[Secret]]:
    """Find each text's secrets, prefiltering with Arrow regexes to limit slower Python scans."""
    secrets_by_row: list[list[Secret]] = [[] for _ in range(len(texts))]
    for pattern, detector in (
        (_ASSIGNMENT, _find_assignments),
        (_ACCESS_KEY, partial(_matches, "access", _ACCESS_KEY)),
        (_HEX, partial(_matches, "hex", _HEX)),
        (_JWT_CANDIDATE, _find_jwts),
        (_ENCODED, _find_encoded_secrets),
    ):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            secrets_by_row[row] += detector(texts[row].as_py())
    return [
        sorted(secrets, key=lambda secret: secret.start) for secrets in secrets_by_row
    ]


def _matches(kind: str, pattern: re.Pattern, text: str) -> Iterator[Secret]:
    return (Secret(kind, *match.span()) for match in pattern.finditer(text))


def _find_assignments(text: str) -> Iterator[Secret]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield Secret("assign", *match.span())


def _find_jwts(text: str) -> Iterator[Secret]:
    for match in _JWT_CANDIDATE.finditer(text):
        segments = match[0].split(".")
        payload_start = match.start()
        for header_segment, payload, signature in zip(
            segments, segments[1:], segments[2:]
        ):
            header = header_segment[max(header_segment.find("eyJ"), 0) :]
            payload_start += len(header_segment) + 1
            if is_signed_jwt(header, signature):
                start = payload_start - 1 - len(header)
                yield Secret(
                    "signed_token",
                    start,
                    payload_start + len(payload) + 1 + len(signature),
                )


def _find_encoded_secrets(text: str, nesting: int = 0) -> Iterator[Secret]:
    """Find base64 or hex secrets, testing each encoded line as the start of a multi-line value."""
    text = text.replace(_PEM_DASHES, "." * len(_PEM_DASHES))
    for match in _ENCODED.finditer(text):
        lines = list(_ENCODED_LINE.finditer(text, *match.span()))
        encoded = "".join(line[1] for line in lines)
        secret_end = 0
        line_ends = list(accumulate(len(line[1]) for line in lines))
        for line, line_start in zip(lines, [0, *line_ends]):
            if line_start < secret_end:
                continue
            secret = _match_private_key(encoded, line_start)
            if not secret and len(line[1]) > _MAX_WRAP_WIDTH:
                secret = _match_nested_secret(line[1], nesting)
            if not secret and line_start == 0 and len(lines) > 1:
                secret = _match_nested_secret(encoded, nesting)
            if secret:
                kind, length = secret
                secret_end = line_start + length
                last_line = bisect_left(line_ends, secret_end)
                yield Secret(
                    kind,
                    line.start(1),
                    lines[last_line].end(1) - (line_ends[last_line] - secret_end),
                )


def _match_private_key(encoded: str, start: int) -> tuple[str, int] | None:
    """Return the kind and encoded length of the private key at ``start``, or None."""
    prefix = encoded[start : start + _KEY_HEADER_CHARS]
    if has_key_header(bytes.fromhex(_HEX_BYTES.match(prefix)[1])):
        match = _HEX_BYTES.match(encoded, start, start + _MAX_KEY_CHARS)
        if key := parse_private_key(bytes.fromhex(match[1])):
            return key[0], match.start(1) - start + 2 * key[1]
    if has_key_header(decode_base64(prefix)):
        if key := parse_private_key(
            decode_base64(encoded[start : start + _MAX_KEY_CHARS])
        ):
            return key[0], _length_with_padding(
                encoded, start, math.ceil(key[1] * 4 / 3)
            )
    return None


def _match_nested_secret(encoded: str, nesting: int) -> tuple[str, int] | None:
    """Return the kind of key or token nested in ``encoded`` and the full input length, or None."""
    if nesting < _MAX_NESTING:
        for decoded in (
            decode_base64(encoded),
            bytes.fromhex(_HEX_BYTES.match(encoded)[1]),
        ):
            decoded_text = decoded.decode("latin-1")
            for secret in chain(
                _find_jwts(decoded_text),
                _find_encoded_secrets(decoded_text, nesting + 1),
            ):
                return secret.kind, len(encoded)
    return None


def _length_with_padding(encoded: str, start: int, length: int) -> int:
    """Return the length of a base64 substring including its trailing ``=`` padding."""
    suffix = encoded[start + length : start + length + 2]
    return length + len(suffix) - len(suffix.lstrip("="))


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    """Replace each group of overlapping secrets with a single placeholder."""
    segments, position = [], 0
    for secret in secrets:
        if secret.start >= position:
            segments.append(text[position : secret.start])
        position = max(position, secret.end)
    return placeholder.join([*segments, text[position:]])
