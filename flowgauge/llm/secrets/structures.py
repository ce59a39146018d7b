"""Detect private keys and signed tokens in decoded bytes.

Random data, digests, public keys and certificates do not match any of these structures.
"""

from __future__ import annotations

import json
from typing import NamedTuple

# ASN.1 DER (Distinguished Encoding Rules) tags.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
DER_CONSTRUCTED_BIT = 0x20

# No key format exceeds this nesting depth.
MAX_NESTING = 12

# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Minimum and maximum signature size in bytes, keyed by the algorithm in the JWT header.
SIGNATURE_BYTES = {
    "HS256": (32, 32),
    "HS384": (48, 48),
    "HS512": (64, 64),
    "ES256": (64, 64),
    "ES256K": (64, 64),
    "ES384": (96, 96),
    "ES512": (132, 132),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": (128, 2048)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class PrivateKey(NamedTuple):
    """The kind and size in bytes of a private key found at the start of a buffer."""

    kind: str
    size: int


def parse_private_key(data: bytes) -> PrivateKey | None:
    """Parse the private key at the start of ``data``. Return None if it is absent or malformed."""
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object whose ``alg`` matches the signature length."""
    try:
        min_size, max_size = SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return min_size <= len(signature) <= max_size


class _DerElement(NamedTuple):
    tag: int
    content: bytes
    children: list[_DerElement]
    end: int

    @property
    def number(self) -> int:
        return int.from_bytes(self.content, "big")

    @property
    def shape(self) -> list[int]:
        return [child.tag for child in self.children]


def _parse_der_element(data: bytes, start: int = 0, depth: int = 0) -> _DerElement:
    """Parse one tag-length-value element. A constructed element's children must fill it exactly."""
    tag = data[start]
    length = data[start + 1]
    content_start = start + 2
    if length > 0x80:
        content_start += length - 0x80
        length = int.from_bytes(data[start + 2 : content_start], "big")
    elif length == 0x80:
        raise ValueError("a length is missing")
    if content_start + length > len(data) or depth > MAX_NESTING:
        raise ValueError("an element does not fit")
    content = data[content_start : content_start + length]
    children = []
    offset = 0
    while tag & DER_CONSTRUCTED_BIT and offset < length:
        children.append(_parse_der_element(content, offset, depth + 1))
        offset = children[-1].end
    return _DerElement(tag, content, children, content_start + length)


def _parse_der_key(data: bytes) -> PrivateKey | None:
    if data[0] != SEQUENCE:
        return None
    key = _parse_der_element(data)
    kind = _classify_der_key(key.children, key.shape)
    return PrivateKey(kind, key.end) if kind else None


def _classify_der_key(fields: list[_DerElement], tags: list[int]) -> str | None:
    if tags == [SEQUENCE, OCTETS] and fields[0].shape[0] == OBJECT_ID:
        is_encrypted = fields[0].children[0].content.startswith(PBE_OID_PREFIXES)
        return "encrypted_key" if is_encrypted else None
    if tags[0] != INTEGER or fields[0].number > 1:
        return None
    if tags[:9] == [INTEGER] * 9:
        modulus, _, _, p, q = (field.number for field in fields[1:6])
        return "rsa_key" if min(p, q) > 1 and modulus == p * q else None
    if tags == [INTEGER] * 6:
        p, q = fields[1].number, fields[2].number
        return "dsa_key" if q > 1 and p % q == 1 else None
    if tags[1:3] == [SEQUENCE, OCTETS] and fields[1].shape[0] == OBJECT_ID:
        inner_key = fields[2].content
        return (
            "pkcs8_key" if _parse_der_element(inner_key).end == len(inner_key) else None
        )
    is_ec_key = (
        tags[1] == OCTETS and fields[0].number == 1 and len(fields[1].content) >= 20
    )
    return "ec_key" if is_ec_key and set(tags[2:]) <= {0xA0, 0xA1} else None


def _parse_openssh_key(data: bytes) -> PrivateKey | None:
    position = len(OPENSSH_MAGIC)

    def read_bytes(size: int) -> bytes:
        nonlocal position
        position += size
        if position > len(data):
            raise ValueError("a field does not fit")
        return data[position - size : position]

    def read_field() -> bytes:
        return read_bytes(int.from_bytes(read_bytes(4), "big"))

    cipher, _, _ = read_field(), read_field(), read_field()
    public_keys = [read_field() for _ in range(int.from_bytes(read_bytes(4), "big"))]
    private_section = read_field()
    # An unencrypted private section starts with two identical check integers.
    checkints_valid = cipher != b"none" or private_section[:4] == private_section[4:8]
    is_well_formed = (
        public_keys and len(private_section) >= 16 and len(private_section) % 8 == 0
    )
    return (
        PrivateKey("openssh_key", position)
        if is_well_formed and checkints_valid
        else None
    )
