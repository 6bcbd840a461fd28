"""Structural validation of private keys and signed tokens.

Public keys and certificates are structured differently and are not secrets, so they are not detected.
"""

from __future__ import annotations

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet type and public-key algorithm IDs (RFC 9580).
_PGP_SECRET_KEY = 5
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# Private key length in bytes for each JSON Web Key curve (RFC 7518, 8037 and 8812).
_CURVE_BYTES = {
    "P-256": 32,
    "P-384": 48,
    "P-521": 66,
    "secp256k1": 32,
    "Ed25519": 32,
    "Ed448": 57,
    "X25519": 32,
    "X448": 56,
}
_MIN_SHARED_KEY_BYTES = 16
_MIN_MODULUS_BITS = 512

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, 8037 and 8812).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key kind, or None unless all of ``data`` parses as a key with valid nested lengths."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data.removeprefix(_OPENSSH_MAGIC))
        return _detect_pgp_kind(data) if data[:1] >= b"\x80" else _detect_der_kind(data)
    except ValueError:
        return None


def is_private_jwk(text: str) -> bool:
    """Check for a JSON Web Key (RFC 7517) whose private fields decode and are consistent with its public fields."""
    jwk = {
        name: value
        for name, value in _parse_json_object(text).items()
        if isinstance(value, str)
    }
    decoded = {
        name: decode_base64(jwk.get(name, "")) for name in ("k", "d", "x", "n", "p")
    }
    if jwk.get("kty") == "oct":
        return len(decoded["k"]) >= _MIN_SHARED_KEY_BYTES
    if jwk.get("kty") == "RSA":
        modulus, exponent, prime = (
            int.from_bytes(decoded[name]) for name in ("n", "d", "p")
        )
        return (
            _MIN_MODULUS_BITS <= modulus.bit_length() < 2 * exponent.bit_length()
            and modulus % (prime or 1) == 0
        )
    return jwk.get("kty") in ("EC", "OKP") and len(decoded["d"]) == len(
        decoded["x"]
    ) == _CURVE_BYTES.get(jwk.get("crv"))


def count_jwt_parts(parts: list[str]) -> int:
    """Return how many of three or more dot-separated parts form a JWT: 3 if signed, 5 if encrypted, otherwise 0."""
    header = _parse_json_object(decode_base64(parts[0]))
    if not isinstance(header.get("alg"), str):
        return 0
    if "enc" in header:
        return (
            5
            if len(parts) >= 5 and all(decode_base64(part) for part in parts[2:5])
            else 0
        )
    return (
        3
        if len(decode_base64(parts[2])) in _SIGNATURE_BYTES.get(header["alg"], [])
        else 0
    )


def _parse_json_object(source: str | bytes) -> dict:
    """Parse a JSON object, returning an empty dict for any other input."""
    try:
        value = json.loads(source)
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _parse_der_values(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of ``data`` as consecutive DER values and return their tags and contents."""
    tags, contents, offset = [], [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            n_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data):
            raise ValueError("a value overruns its container")
        tags.append(tag)
        contents.append(data[offset : offset + length])
        offset += length
    return tags, contents


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, contents = _parse_der_values(identifier)
    return contents[0] if tags[:1] == [_OID] else b""


def _detect_der_kind(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    (body,) = _parse_der_values(data)[1]
    tags, fields = _parse_der_values(body)
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(fields[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if tags[:1] != [_INTEGER]:
        return None
    version, *numbers = map(int.from_bytes, fields)
    if tags[:9] == [_INTEGER] * 9 and version <= 1:
        modulus, _, _, prime, other_prime, *_ = numbers
        return (
            "rsa_key"
            if min(prime, other_prime) > 1 and modulus % (prime * other_prime) == 0
            else None
        )
    if tags == [_INTEGER] * 6 and version == 0:
        prime, subgroup_order, *_ = numbers
        return "dsa_key" if subgroup_order > 1 and prime % subgroup_order == 1 else None
    if tags[1:2] == [_OCTETS] and version == 1 and set(tags[2:]) <= {0xA0, 0xA1}:
        return "ec_key" if len(fields[1]) >= 20 else None
    if tags[1:3] == [_SEQUENCE, _OCTETS] and version <= 1:
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(fields[1])
            and len(_parse_der_values(fields[2])[0]) == 1
            else None
        )
    if tags[1:2] == [_SEQUENCE] and version == 3:
        return "pkcs12_store" if _parse_algorithm_oid(fields[1]) else None
    return None


def _detect_pgp_kind(data: bytes) -> str | None:
    """Detect a secret-key packet with a known version and algorithm, followed only by complete packets."""
    packet_type, start, end = _parse_pgp_packet(data, 0)
    if packet_type != _PGP_SECRET_KEY:
        return None
    version, _, _, _, _, algorithm = data[start:end][:6]
    while end < len(data):
        *_, end = _parse_pgp_packet(data, end)
    return "pgp_key" if version in (4, 5, 6) and algorithm in _PGP_ALGORITHMS else None


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return a packet's type and the start and end offsets of its body. Supports both header formats."""
    header, length_byte = data[offset : offset + 2]
    if header < 0x80:
        raise ValueError("no packet starts here")
    if header < 0xC0:
        start = offset + 1 + 2 ** (header % 4)
        packet_type = (header - 0x80) // 4
        length = int.from_bytes(data[offset + 1 : start])
    elif length_byte < 192:
        packet_type = header - 0xC0
        start = offset + 2
        length = length_byte
    elif length_byte < 224:
        packet_type = header - 0xC0
        start = offset + 3
        length = int.from_bytes(data[offset + 1 : offset + 3]) - 0xC000 + 192
    elif length_byte == 255:
        packet_type = header - 0xC0
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    else:
        raise ValueError("a key's packets never come in parts")
    if not start <= start + length <= len(data):
        raise ValueError("a packet overruns its container")
    return packet_type, start, start + length


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect the OpenSSH key layout: cipher, KDF, KDF options, key count (must be 1), public key, private section."""
    cipher, data = _read_length_prefixed_string(data)
    for _ in range(2):
        _, data = _read_length_prefixed_string(data)
    n_keys, (public_key, data) = int.from_bytes(data[:4]), _read_length_prefixed_string(
        data[4:]
    )
    private_section, tag = _read_length_prefixed_string(data)
    is_intact = (
        private_section[:4] == private_section[4:8] and not tag
        if cipher == b"none"
        else len(tag) in (0, 16)
    )
    return (
        "openssh_key"
        if n_keys == 1
        and _read_length_prefixed_string(public_key)[0]
        and private_section
        and is_intact
        else None
    )


def _read_length_prefixed_string(data: bytes) -> tuple[bytes, bytes]:
    end = 4 + int.from_bytes(data[:4])
    if end > len(data):
        raise ValueError("a string overruns its container")
    return data[4:end], data[end:]
