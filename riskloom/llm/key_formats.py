"""Detect private keys and signed tokens in decoded bytes by parsing their structure.

Public keys and certificates also parse, but have different structures and are not reported.
"""

import base64
import binascii
import json

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
# DER-encoded OID prefixes for PKCS #5 and PKCS #12 password-based encryption.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MAX_NESTING = 16
_MIN_DER_KEY_BYTES = 48

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENSSH_KEY_TYPES = (b"ssh-", b"ecdsa-", b"sk-")

# OpenPGP (RFC 9580): secret key packet tag, key versions and public-key algorithm IDs.
_PGP_SECRET_KEY_TAG = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# The fixed fields plus 32 bytes each of public and secret key material.
_PGP_MIN_KEY_BYTES = 71

# Signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
_RSA_SIZES = range(128, 1025)
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), _RSA_SIZES),
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if `data` is exactly one private key with no trailing bytes, otherwise None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_format(data)
        return (
            _detect_der_format(data)
            if data[0] == _SEQUENCE
            else _detect_openpgp_format(data)
        )
    except (ValueError, IndexError):
        return None


def is_encrypted_key(iv: bytes, data: bytes) -> bool:
    """Check that an encrypted PEM body (RFC 1421) is long enough for a key and is a whole number of cipher blocks."""
    return len(data) >= _MIN_DER_KEY_BYTES and len(data) % len(iv) == 0


def is_signed_token(header: bytes, payload: bytes, signature: bytes) -> bool:
    """Check that the payload is non-empty and the JSON header names an algorithm matching the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return (
        bool(payload)
        and isinstance(algorithm, str)
        and len(signature) in _SIGNATURE_BYTES.get(algorithm, ())
    )


def _detect_der_format(data: bytes) -> str | None:
    [(_, fields)] = _parse_der_elements(data, _MAX_NESTING)
    tags = [tag for tag, _ in fields]
    first_value = fields[0][1]
    has_version = tags[0] == _INTEGER and first_value in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        modulus, _, _, p, q = (int.from_bytes(value) for _, value in fields[1:6])
        return "pkcs1" if p > 1 and q > 1 and modulus % (p * q) == 0 else None
    if has_version and tags == [_INTEGER] * 6:
        return "dsa"
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTET_STRING]
        and fields[1][1][0][0] == _OBJECT_ID
    ):
        return "pkcs8" if _parse_der_elements(fields[2][1], _MAX_NESTING) else None
    if (
        tags[:2] == [_INTEGER, _OCTET_STRING]
        and first_value == b"\1"
        and len(fields[1][1]) >= 20
    ):
        return "sec1"
    if (
        tags == [_SEQUENCE, _OCTET_STRING]
        and first_value[0][0] == _OBJECT_ID
        and first_value[0][1].startswith(_PBE_OID_PREFIXES)
    ):
        return "encrypted_pkcs8"
    return None


def _parse_der_elements(data: bytes, max_depth: int) -> list[tuple[int, bytes | list]]:
    """Recursively parse all of `data` into (tag, value) pairs. Raise ValueError if any length is inconsistent."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset = offset + num_length_bytes
            if length < 0x80:
                raise ValueError("Not the shortest form of a length")
        if offset + length > len(data) or not max_depth:
            raise ValueError("An element does not fit into its parent")
        value = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(value, max_depth - 1)
                    if tag & _DER_CONSTRUCTED_BIT
                    else value
                ),
            )
        )
    return elements


def _detect_openpgp_format(data: bytes) -> str | None:
    """Detect a secret key packet followed only by complete packets, such as user IDs, signatures and subkeys."""
    tag, start, end = _parse_openpgp_packet(data, 0)
    key = data[start:end]
    if tag != _PGP_SECRET_KEY_TAG or len(key) < _PGP_MIN_KEY_BYTES:
        return None
    while end < len(data):
        _, _, end = _parse_openpgp_packet(data, end)
    return (
        "openpgp"
        if end == len(data) and key[0] in _PGP_VERSIONS and key[5] in _PGP_ALGORITHMS
        else None
    )


def _parse_openpgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at `offset`, in either the legacy or current format."""
    header = data[offset]
    length_byte = data[offset + 1]
    if header < 0x80:
        raise ValueError("Not a packet")
    if header < 0xC0:
        start = offset + 1 + (1 << (header & 3))
        return (
            header >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start]),
        )
    if length_byte < 192:
        start, length = offset + 2, length_byte
    elif length_byte < 224:
        start = offset + 3
        length = (length_byte - 192) * 256 + data[offset + 2] + 192
    elif length_byte == 255:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    else:
        raise ValueError("The packets of a key have no partial lengths")
    return header & 0x3F, start, start + length


def _detect_openssh_format(data: bytes) -> str | None:
    """Detect the OpenSSH layout: magic bytes, cipher, two KDF fields, a key count of 1, public key, private key."""
    remaining = data.removeprefix(_OPENSSH_MAGIC)
    for _ in range(3):
        _, remaining = _read_ssh_string(remaining)
    num_keys, (public_key, remaining) = int.from_bytes(remaining[:4]), _read_ssh_string(
        remaining[4:]
    )
    private_key, remaining = _read_ssh_string(remaining)
    is_key = (
        num_keys == 1
        and private_key
        and not remaining
        and _read_ssh_string(public_key)[0].startswith(_OPENSSH_KEY_TYPES)
    )
    return "openssh" if is_key else None


def _read_ssh_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("A field is longer than the data")
    return data[4:end], data[end:]
