"""Structural validation of private keys and signed JSON Web Tokens."""

import base64
import binascii
import json
import re
from contextlib import suppress
from typing import NamedTuple

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# Hex-encoded object identifiers (OIDs) of key algorithms.
_KEY_ALGORITHM_OIDS = {
    "2a864886f70d010101": "rsa",
    "2a864886f70d01010a": "rsa",
    "2a8648ce380401": "dsa",
    "2a8648ce3d0201": "ec",
    "2b656e": "x25519",
    "2b656f": "x448",
    "2b6570": "ed25519",
    "2b6571": "ed448",
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_KEY_ENCRYPTION_OIDS = ("2a864886f70d0105", "2a864886f70d010c01")
# OIDs of a PKCS #12 bundle's content type and of its plain and encrypted key bags.
_PKCS7_DATA_OID = "2a864886f70d010701"
_KEY_BAG_OIDS = ("2a864886f70d010c0a0101", "2a864886f70d010c0a0102")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP packet types (RFC 9580): secret keys and subkeys, then the other packets in a key export.
_PGP_SECRET_PACKETS = (5, 7)
_PGP_OTHER_PACKETS = (2, 12, 13, 14, 17)
# Public field layout per OpenPGP algorithm. A "number" is prefixed with its length in bits, a
# "string" is prefixed with its length in bytes, and an integer is a fixed size in bytes.
_PGP_PUBLIC_FIELDS = {
    **dict.fromkeys((1, 2, 3), ("number",) * 2),
    16: ("number",) * 3,
    17: ("number",) * 4,
    18: ("string", "number", "string"),
    19: ("string", "number"),
    22: ("string", "number"),
    25: (32,),
    26: (56,),
    27: (32,),
    28: (57,),
}
# String-to-key (S2K) usage values that mark OpenPGP secret key material as passphrase-protected.
_PGP_S2K_USAGES = (253, 254, 255)

# Matches the leading bytes of a DER sequence, an OpenSSH key or an OpenPGP secret key packet.
_KEY_HEADER_PATTERN = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82..)[\x02\x30]"
    rb"|openssh"
    rb"|(?:\x94.|\x95..|\x96....|\xc5(?:..?|\xff....))[\x04\x06]",
    re.DOTALL,
)

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class _Element(NamedTuple):
    tag: int
    content: bytes


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, dropping any partial byte. Return ``b""`` if invalid."""
    unpadded = text.rstrip("=")
    unpadded = unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def has_key_header(prefix: bytes) -> bool:
    """Check whether the first seven bytes look like a key, as a prefilter for `parse_private_key`."""
    return _KEY_HEADER_PATTERN.match(prefix) is not None


def parse_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size in bytes of the private key at the start of ``data``, or None.

    Supports PKCS #1, SEC 1, plain and encrypted PKCS #8, DSA, OpenSSH and OpenPGP keys, and
    PKCS #12 bundles that contain a key. Returns None for public keys, certificates, and keys with
    inconsistent lengths or parameters.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _parse_openssh_size(data)
        if _read_bytes(data, 0, 1)[0] != _SEQUENCE:
            return "pgp_key", _parse_pgp_size(data)
        root, size = _read_der_element(data, 0)
        key_type = _detect_key_type(_read_der_sequence(root))
    except ValueError:
        return None
    return (f"{key_type}_key", size) if key_type else None


def is_signed_jwt(header: str, signature: str) -> bool:
    """Check whether a JWT's signature length is valid for the algorithm named in its header."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(algorithm, ())


def _detect_key_type(fields: list[_Element]) -> str | None:
    tags = [field.tag for field in fields]
    integers = [
        int.from_bytes(field.content) for field in fields if field.tag == _INTEGER
    ]
    if tags == [_INTEGER] * 9:
        version, modulus, _, _, p, q, *_ = integers
        return "rsa" if version == 0 and 1 < p < modulus == p * q else None
    if tags == [_INTEGER] * 6:
        version, p, q, _, _, private_key = integers
        return "dsa" if version == 0 and 0 < private_key < q and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec" if integers == [1] and 20 <= len(fields[1].content) <= 66 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        _, size = _read_der_element(fields[2].content, 0)
        is_well_formed = integers[0] <= 1 and size == len(fields[2].content)
        return (
            _KEY_ALGORITHM_OIDS.get(_parse_algorithm_oid(fields[1]))
            if is_well_formed
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(fields[0]).startswith(
        _KEY_ENCRYPTION_OIDS
    ):
        return "encrypted"
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and _parse_algorithm_oid(fields[1]) == _PKCS7_DATA_OID
    ):
        has_key = any(
            bytes.fromhex(bag_oid) in fields[1].content for bag_oid in _KEY_BAG_OIDS
        )
        return "pkcs12" if integers == [3] and has_key else None
    return None


def _parse_algorithm_oid(identifier: _Element) -> str:
    oid, _ = _read_der_element(identifier.content, 0)
    return oid.content.hex() if oid.tag == _OBJECT_ID else ""


def _read_der_element(data: bytes, offset: int) -> tuple[_Element, int]:
    """Read the DER element at ``offset`` and return it with its end offset."""
    tag, length = _read_bytes(data, offset, 2)
    offset += 2
    if length >= 0x80:
        length_bytes = length - 0x80
        length = int.from_bytes(_read_bytes(data, offset, length_bytes))
        offset = offset + length_bytes
    return _Element(tag, _read_bytes(data, offset, length)), offset + length


def _read_der_sequence(sequence: _Element) -> list[_Element]:
    """Read the elements of a DER sequence. Their lengths must sum to the sequence length."""
    elements, offset = [], 0
    while sequence.tag == _SEQUENCE and offset < len(sequence.content):
        element, offset = _read_der_element(sequence.content, offset)
        elements.append(element)
    return elements


def _parse_openssh_size(data: bytes) -> int:
    """Validate the length-prefixed fields of an OpenSSH key and return its size in bytes."""

    def read_field(offset: int) -> tuple[bytes, int]:
        length = int.from_bytes(_read_bytes(data, offset, 4))
        return _read_bytes(data, offset + 4, length), offset + 4 + length

    cipher, offset = read_field(len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, offset = read_field(offset)
    key_count = int.from_bytes(_read_bytes(data, offset, 4))
    _, offset = read_field(offset + 4)
    private_section, offset = read_field(offset)
    if (
        key_count != 1
        or cipher == b"none"
        and private_section[:4] != _read_bytes(private_section, 4, 4)
    ):
        raise ValueError("not one key with matching check numbers")
    return offset


def _parse_pgp_size(data: bytes) -> int:
    """Validate an OpenPGP secret key and return its size with trailing keys, IDs and signatures."""
    packet, offset = _read_pgp_packet(data, 0)
    if packet.tag not in _PGP_SECRET_PACKETS or not _has_pgp_secret(packet.content):
        raise ValueError("not a secret key packet")
    with suppress(ValueError):
        packet, end = _read_pgp_packet(data, offset)
        while packet.tag in _PGP_SECRET_PACKETS + _PGP_OTHER_PACKETS:
            offset = end
            packet, end = _read_pgp_packet(data, offset)
    return offset


def _read_pgp_packet(data: bytes, offset: int) -> tuple[_Element, int]:
    """Read the old- or new-format OpenPGP packet at ``offset`` and return it with its end offset."""
    tag_byte, first_length_byte = _read_bytes(data, offset, 2)
    if tag_byte >> 6 == 0b10 and tag_byte & 3 < 3:
        tag = tag_byte >> 2 & 0x0F
        length_bytes = 1 << (tag_byte & 3)
        length = int.from_bytes(_read_bytes(data, offset + 1, length_bytes))
    elif tag_byte >> 6 == 0b11 and first_length_byte < 192:
        tag = tag_byte & 0x3F
        length_bytes = 1
        length = first_length_byte
    elif tag_byte >> 6 == 0b11 and first_length_byte < 224:
        tag, length_bytes = tag_byte & 0x3F, 2
        length = (
            (first_length_byte - 192) * 256 + _read_bytes(data, offset + 2, 1)[0] + 192
        )
    elif tag_byte >> 6 == 0b11 and first_length_byte == 255:
        tag = tag_byte & 0x3F
        length_bytes = 5
        length = int.from_bytes(_read_bytes(data, offset + 2, 4))
    else:
        raise ValueError("not a packet of a stated length")
    return (
        _Element(tag, _read_bytes(data, offset + 1 + length_bytes, length)),
        offset + 1 + length_bytes + length,
    )


def _has_pgp_secret(key: bytes) -> bool:
    """Check whether a key's public fields are followed by encrypted or valid plaintext secret data."""
    version, *_, algorithm = _read_bytes(key, 0, 6)
    if version not in (4, 6) or algorithm not in _PGP_PUBLIC_FIELDS:
        return False
    fields_start = offset = 6 if version == 4 else 10
    for field in _PGP_PUBLIC_FIELDS[algorithm]:
        if field == "number":
            offset += 2 + (int.from_bytes(_read_bytes(key, offset, 2)) + 7) // 8
        else:
            offset += 1 + _read_bytes(key, offset, 1)[0] if field == "string" else field
    s2k_usage = _read_bytes(key, offset, 1)[0]
    secret = key[offset + 1 :]
    if version == 6:
        return int.from_bytes(
            key[6:fields_start]
        ) == offset - fields_start and s2k_usage in (0, *_PGP_S2K_USAGES)
    has_valid_checksum = any(secret) and sum(secret[:-2]) % 65_536 == int.from_bytes(
        secret[-2:]
    )
    return s2k_usage in _PGP_S2K_USAGES or s2k_usage == 0 and has_valid_checksum


def _read_bytes(data: bytes, offset: int, count: int) -> bytes:
    if offset + count > len(data):
        raise ValueError("a length reaches beyond its container")
    return data[offset : offset + count]
