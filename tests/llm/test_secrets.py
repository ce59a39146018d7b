"""Tests for secret scanning. All credentials and keys here are synthetic and grant no access."""

from __future__ import annotations

import re
from base64 import b64encode, encodebytes, urlsafe_b64encode
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowgauge.llm import queries
from flowgauge.llm.secrets.scan import scan_secrets
from flowgauge.llm.secrets.structures import parse_private_key
from tests.llm.support import collect_by_doc_id, documents, make_edge_case_rows
from tests.support import rows_of

RANDOM_BYTES = Random(0).randbytes(4000)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    size = len(content)
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + content
    )


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def make_rsa_key(modulus: int) -> bytes:
    return encode_der(0x30, integers(0, modulus, 65537, 3**300, P, Q, 5, 7, 11))


def encode_ssh_fields(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def make_jwt(header: bytes, signature: bytes) -> str:
    parts = (header, b'{"sub":"nobody"}', signature)
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


P, Q = 2**521 - 1, 2**607 - 1
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_fields(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": make_rsa_key(P * Q),
    "dsa_key": encode_der(0x30, integers(0, 2 * P * Q + 1, P, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30, PBES2_ALGORITHM_ID, encode_der(4, RANDOM_BYTES[:64])
    ),
    "openssh_key": OPENSSH_HEADER
    + encode_ssh_fields(RANDOM_BYTES[:51], b"samesame" + RANDOM_BYTES[:128]),
}
SAMPLE_JWT = make_jwt(b'{"alg":"HS256","typ":"JWT"}', RANDOM_BYTES[:32])

ENCODINGS = {
    "one line": lambda key: b64encode(key).decode(),
    "wrapped": lambda key: encodebytes(key).decode().strip().replace("\n", "\r\n  "),
    "in a JSON string": lambda key: encodebytes(key)
    .decode()
    .strip()
    .replace("\n", "\\n"),
    "for addresses": lambda key: urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: key.hex().upper(),
    "hex with colons": lambda key: key.hex(":"),
}


def detect_confirmed_secrets(spark, texts):
    spans_by_doc = collect_by_doc_id(scan_secrets(documents(spark, texts)), "spans")
    return [
        [
            (kind, text[start:end])
            for kind, start, end in spans_by_doc[n]
            if kind != "hex"
        ]
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "setting", ["😀 {} and more", "-----\n{}\n-----END", "-----\\n{}\\n-----"]
)
def test_detects_exact_span_for_every_key_type_and_encoding(spark, setting):
    expected_secrets = [
        (kind, encode(key))
        for kind, key in KEYS.items()
        for encode in ENCODINGS.values()
    ]
    expected_secrets.append(("signed_token", SAMPLE_JWT))
    texts = [setting.format(secret) for _, secret in expected_secrets]
    assert detect_confirmed_secrets(spark, texts) == [
        [secret] for secret in expected_secrets
    ]


def test_detects_adjacent_and_double_encoded_secrets(spark):
    key, non_secret = (
        b64encode(data).decode() for data in (KEYS["pkcs8_key"], RANDOM_BYTES[:60])
    )
    nested = b64encode(f"-----\n{key}\n-----".encode()).decode()
    assert detect_confirmed_secrets(
        spark,
        [f"{key}\n{key}", f"{non_secret}\n{key}", nested, SAMPLE_JWT.encode().hex()],
    ) == [
        [("pkcs8_key", key)] * 2,
        [("pkcs8_key", key)],
        [("encoded_pkcs8_key", nested)],
        [("encoded_signed_token", SAMPLE_JWT.encode().hex())],
    ]


def test_rejects_false_positives(spark):
    public_key = encode_der(
        0x30, ED25519_ALGORITHM_ID, encode_der(3, b"\0" + RANDOM_BYTES[:32])
    )
    truncated_keys = [key[:-3] for key in KEYS.values()]
    blobs = [
        RANDOM_BYTES,
        public_key,
        make_rsa_key(P * Q + 2),
        b"\x30\x82" * 900,
        *truncated_keys,
    ]
    texts = [encode(blob) for blob in blobs for encode in ENCODINGS.values()]
    texts += [
        make_jwt(header, RANDOM_BYTES[:32])
        for header in (b'{"alg":"ES512"}', b'{"name":"HS256"}')
    ]
    assert detect_confirmed_secrets(spark, texts) == [[]] * len(texts)


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 45), st.binary(max_size=9))
def test_parser_handles_corrupted_keys(key, offset, replacement):
    corrupted = key[:offset] + replacement + key[offset + 1 :]
    assert parse_private_key(corrupted) is None or parse_private_key(
        corrupted
    ).size <= len(corrupted)


def reference_base_summary(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(f"(?ia){assignment_pattern}", text)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = sorted(
        (start, n, kind, end)
        for n, kind in enumerate(spans_by_kind)
        for start, end in spans_by_kind[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, spans_by_kind.values()),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_query_matches_regex_reference_on_sample_and_edge_cases(
    spark, sample_rows, tmp_path
):
    edge_cases = [
        "😀 PassWord = '1234567' apikey\":\"12345678",
        "token=secret: 12345678",
        "ſecret=12345678 toKen=12345678",
        f"AKIA{'X' * 11} AKIA{'X' * 12}",
        f"{'a' * 31} {'a' * 32} secret={'0' * 40}",
        f"{'z' * 200_000} {'ey-' * 50_000} {'0' * 200_001}",
    ]
    rows = [*sample_rows, *make_edge_case_rows(), *enumerate(edge_cases, 5000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = queries.secret_scan(spark, str(tmp_path))
    expected = {doc_id: reference_base_summary(text or "") for doc_id, text, *_ in rows}
    assert collect_by_doc_id(scanned_df, *scanned_df.columns[1:]) == expected


def test_redaction_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = "a token=12345678 b"
    redacted = f"a {'*' * 14} b"
    scanned_df = scan_secrets(
        documents(spark, [(1, text), (1, text), (None, text), (2, "clean")])
    )
    assert rows_of(scanned_df.drop("spans")) == [
        (None, redacted),
        (1, redacted),
        (1, redacted),
        (2, None),
    ]
    assert scan_secrets(documents(spark, [])).isEmpty()
