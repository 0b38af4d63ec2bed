import base64
import hashlib
import json
import random
import re
import textwrap

from tests.llm.support import make_docs_df, random_prose, with_colliding_columns
from tests.support.tables import assert_rows_equal, collect_rows, read_table_rows
from threadpulse.llm.queries import secret_report
from threadpulse.llm.secret_scan import redact_secrets, with_secrets

# All keys, tokens and passwords in this file are synthetic test data, not real credentials.
FILLER = bytes(range(100, 228))
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def encode_der(tag, *contents):
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*numbers):
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def rsa_key(error=0):
    p, q = 3**200 + 2, 5**180 + 2
    return encode_der(
        0x30, integers(0, p * q + error, 65537, q - 2, p, q, p - 2, p - 4, p - 6)
    )


def openssh_key(check_ints=b"samesame"):
    def encode_fields(*values):
        return b"".join(len(value).to_bytes(4) + value for value in values)

    header = (
        b"openssh-key-v1\0" + encode_fields(b"none", b"none", b"") + (1).to_bytes(4)
    )
    return header + encode_fields(
        encode_fields(b"ssh-ed25519", FILLER[:32]), check_ints + FILLER
    )


def pgp_key(packet_head=b"\x94", error=0):
    """Build a v4 PGP key with user ID and signature packets, using three length encodings."""
    public = b"\x04date\x16" + b"\x05curve" + b"\x01\x07" + FILLER[:33]
    secret = b"\x00\xff" + FILLER[:32]
    key = public + b"\0" + secret + (sum(secret) + error).to_bytes(2)
    return (
        packet_head
        + bytes([len(key)])
        + key
        + b"\xcd\x06nobody"
        + b"\xc2\xc0\x40"
        + FILLER * 2
    )


def make_protected_pgp_key(public_bytes=32):
    key = b"\x06date\x1b" + public_bytes.to_bytes(4) + FILLER[:32] + b"\xfd" + FILLER
    return b"\xc5\xff" + len(key).to_bytes(4) + key


def make_pkcs12_bundle(bag_oid):
    content = encode_der(
        0xA0, encode_der(4, encode_algorithm_identifier(bag_oid), FILLER)
    )
    return encode_der(
        0x30,
        integers(3),
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d010701")), content),
    )


def token(header, signature_bytes):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', FILLER[:signature_bytes]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def wrapped(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


KEYS = {
    "rsa_key": rsa_key(),
    "dsa_key": encode_der(
        0x30, integers(0, 6 * (2**255 - 19) + 1, 2**255 - 19, 2, 3, 4)
    ),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, FILLER[:32])),
    "ed25519_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, FILLER[:32])),
    ),
    "encrypted_key": encode_der(
        0x30, encode_algorithm_identifier("2a864886f70d01050d"), encode_der(4, FILLER)
    ),
    "openssh_key": openssh_key(),
    "pgp_key": pgp_key(),
    "pkcs12_key": make_pkcs12_bundle("2a864886f70d010c0a0102"),
}


def secrets(spark, texts):
    secrets_by_doc = dict(
        collect_rows(
            with_secrets(make_docs_df(spark, enumerate(texts))).select(
                "doc_id", "secrets"
            )
        )
    )
    return [
        [
            (secret["kind"], text[secret["start"] : secret["end"]])
            for secret in secrets_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_detects_plaintext_patterns(spark):
    digits = "0123456789abcdef01234567"
    cases = {
        f'😀 Api_Key" : "{digits}"': [
            ("assign", f'Api_Key" : "{digits}'),
            ("hex", digits),
        ],
        "passwd=short, secret=longer": [("assign", "secret=longer")],
        "token=token: unseen paſſword=ignored": [],
        f"{ACCESS_KEY[:-1]} x{ACCESS_KEY}y {digits[1:]}": [("access", ACCESS_KEY)],
        f"{random_prose(1, 200_000)} {ACCESS_KEY}": [("access", ACCESS_KEY)],
        "": [],
        None: [],
    }
    assert secrets(spark, list(cases)) == list(cases.values())


def test_detects_private_keys_in_every_encoding(spark):
    encoders = (
        wrapped,
        lambda key: wrapped(key, "\\n"),
        lambda key: wrapped(key, "\r\n  "),
        lambda key: wrapped(key, " "),
        lambda key: wrapped(key, ""),
        lambda key: wrapped(key, "\n> "),
        lambda key: wrapped(key, "\n// "),
        lambda key: wrapped(key, '\\n" +\n  "'),
        lambda key: key.hex().upper(),
    )
    cases = [(kind, encode(key)) for kind, key in KEYS.items() for encode in encoders]
    templates = (
        "é -----BEGIN KEY-----\n{}\n-----END KEY-----",
        "-----BEGIN KEY-----{}-----END KEY-----",
        "A" * 64 + "\n{}\nand more",
        '"\\n{}"',
    )
    texts = [template.format(encoded) for template in templates for _, encoded in cases]
    expected = [
        {
            (kind, encoded),
            *(("hex", digits) for digits in re.findall("[0-9]{24,}", encoded)),
        }
        for kind, encoded in cases
    ]
    assert list(map(set, secrets(spark, texts))) == expected * len(templates)


def test_detects_jwts_and_base64_encoded_secrets(spark):
    jwt = token({"alg": "HS256", "typ": "JWT"}, 32)
    base64_pem = wrapped(f"-----BEGIN KEY-----\n{wrapped(rsa_key())}\n".encode(), "")
    base64_token = wrapped(f"Bearer {jwt}".encode())
    texts = [f"Bearer {jwt}.", f"key_{jwt}", f"tls: {base64_pem}", base64_token]
    assert secrets(spark, texts) == [
        [("signed_token", jwt)],
        [("signed_token", jwt)],
        [("rsa_key", base64_pem)],
        [("signed_token", base64_token)],
    ]


def test_detects_encoded_secrets_within_surrounding_text(spark):
    jwt = token({"alg": "HS256"}, 32)
    base64_jwt = wrapped(f"{jwt:99}".encode(), "")
    hex_jwt = jwt.encode().hex().upper()
    protected_key = wrapped(make_protected_pgp_key())
    keyring = wrapped(make_protected_pgp_key() + pgp_key())
    texts = [
        f"{'Q' * 81} {base64_jwt} and more",
        f"0x{hex_jwt} and more",
        f"{protected_key} and {keyring}",
    ]
    assert [
        [secret for secret in doc_secrets if secret[0] != "hex"]
        for doc_secrets in secrets(spark, texts)
    ] == [
        [("signed_token", base64_jwt)],
        [("signed_token", f"0x{hex_jwt}")],
        [("pgp_key", protected_key), ("pgp_key", keyring)],
    ]


def test_near_misses_produce_no_false_positives(spark):
    public_key = encode_der(
        0x30, encode_algorithm_identifier("2b6570"), encode_der(3, b"\0" + FILLER[:32])
    )
    bad_length_key = encode_der(0x30, integers(1), b"\x04\x30" + FILLER[:32])
    invalid_keys = [
        *(
            rsa_key(error=2),
            rsa_key()[:-1],
            public_key,
            bad_length_key,
            openssh_key(b"someelse"),
            FILLER,
        ),
        *(
            pgp_key(error=1),
            pgp_key(packet_head=b"\x98"),
            make_protected_pgp_key(public_bytes=33),
        ),
        make_pkcs12_bundle("2a864886f70d010c0a0103"),
    ]
    texts = [
        *map(wrapped, invalid_keys),
        *(
            token(header, 32)
            for header in (
                {"alg": "HS512"},
                {"alg": "none"},
                {"alg": [1]},
                {"typ": "JWT"},
            )
        ),
        "M" * 1_000_000,
        "ey." * 100_000,
        "A" * 40 + " " * 1_000_000,
        base64.encodebytes(random.Random(0).randbytes(1_000_000)).decode(),
    ]
    assert secrets(spark, texts) == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [f"é token={'ab' * 12}xyz, {ACCESS_KEY}", None, "", "clean", "clean"]
    docs_df = with_colliding_columns(
        make_docs_df(spark, [(None, text) for text in texts])
    )
    expected = [(None, text) for text in ["é [REDACTED], [REDACTED]", *texts[1:]]]
    assert_rows_equal(
        redact_secrets(docs_df),
        collect_rows(with_colliding_columns(make_docs_df(spark, expected))),
    )
    assert_rows_equal(redact_secrets(make_docs_df(spark, [])), [])
    many_secrets_df = make_docs_df(spark, [(1, f"{ACCESS_KEY} " * 100_000)])
    assert_rows_equal(redact_secrets(many_secrets_df, "#"), [(1, "# " * 100_000)])


def test_sample_data_matches_regex_reference(spark, sample_dir):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        matches_by_kind = [
            [
                (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                for m in re.finditer(pattern, text)
                if len(m[group]) >= min_length
            ]
            for order, (kind, pattern, group, min_length) in enumerate(detectors)
        ]
        spans = ",".join(span for *_, span in sorted(sum(matches_by_kind, [])))
        expected.append(
            (
                doc_id,
                *map(len, matches_by_kind),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert_rows_equal(secret_report(spark, sample_dir), expected)
