"""Secret scanning tests. All keys, tokens and passwords in this file are synthetic and grant no access."""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from riskloom.llm.key_formats import detect_private_key_format

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def encode_der(tag, *parts):
    value = b"".join(parts)
    width = (len(value).bit_length() + 7) // 8
    length = (
        bytes([len(value)])
        if len(value) < 128
        else bytes([128 + width]) + len(value).to_bytes(width)
    )
    return bytes([tag]) + length + value


def integers(*values):
    return encode_der(
        0x30,
        *(
            encode_der(2, value.to_bytes(value.bit_length() // 8 + 1))
            for value in values
        )
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        bytes(range(signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 3**160 + 2, 7**90 + 4
ED25519 = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
PGP_KEY = b"\4" + bytes(4) + b"\x1b" + bytes(range(250))
KEYS = {
    "openpgp": b"\x95" + len(PGP_KEY).to_bytes(2) + PGP_KEY,
    "pkcs1": integers(0, P * Q, 65537, P + Q, P, Q, 5, 7, 11),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, bytes(range(32)))),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, bytes(range(32))),
        encode_der(0xA0, encode_der(6, b"\x2b\x81\x04\x00\x0a")),
    ),
    "dsa": integers(0, P, Q, 2, 3, 5),
    "encrypted_pkcs8": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(range(64))),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(encode_ssh_strings(b"ssh-ed25519"), bytes(64)),
}
PUBLIC_KEY = encode_der(0x30, ED25519, encode_der(3, bytes(range(33))))


@pytest.mark.parametrize("name", KEYS)
def test_detects_key_format_unless_truncated_or_padded(name):
    key = KEYS[name]
    assert detect_private_key_format(key) == name
    assert not any(
        detect_private_key_format(key[:length]) for length in range(len(key))
    )
    assert detect_private_key_format(key + b"\0") is None
