"""All credentials here are synthetic test data. The keys are built from patterned numbers and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest

from tapeloom.llm import queries
from tapeloom.llm.secret_scan import find_secrets, redact_secrets, scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, read

FILLER = bytes(range(100, 132))
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*values):
    return b"".join(
        encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    )


def encode_algorithm_identifier(oid):
    return encode_der(0x30, encode_der(0x06, bytes.fromhex(oid)))


def counted(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def armoured(data, label="PRIVATE KEY", headers=""):
    body = textwrap.fill(base64.b64encode(data).decode(), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def wrap_lines(text, width):
    return "\n  ".join(
        text[start : start + width] for start in range(0, len(text), width)
    )


def web_key(key_type, curve=None, **params):
    encoded = {
        name: base64.urlsafe_b64encode(value).decode().rstrip("=")
        for name, value in params.items()
    }
    return json.dumps(
        {"kty": key_type, "crv": curve, "key_ops": ["sign"], **encoded}, indent=1
    )


def encode_jwt(header, *parts):
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


P, Q = 2**127 - 1, 2**521 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
MODULUS = (P * Q).to_bytes(81)
PGP_KEY_BODY = b"\x04made\x16" + FILLER * 2
# User ID and signature packets, covering each packet length encoding.
PGP_TRAILER = (
    b"\xcd\x06nobody"
    + b"\xc2\xc0\x20"
    + FILLER * 7
    + b"\xc2\xff\0\0\0\x20"
    + FILLER
    + b"\x89\0\x20"
    + FILLER
)
KEYS = {
    "pgp_key": b"\x94\x46" + PGP_KEY_BODY + PGP_TRAILER,
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(0x04, FILLER * 2),
        encode_der(0xA0, encode_der(0x06, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8_key": encode_der(
        0x30,
        integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(0x04, encode_der(0x04, FILLER * 2)),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(0x04, FILLER),
    ),
    "pkcs12_store": encode_der(
        0x30,
        integers(3),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_der(0x30, FILLER),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + counted(b"none", b"none", b"")
    + (1).to_bytes(4)
    + counted(counted(b"ssh-ed25519", FILLER), b"samesame" + FILLER),
}
TOKEN = encode_jwt({"alg": "HS256", "typ": "JWT"}, b'{"sub":"nobody"}', FILLER)


def scan_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in scan(text)
        if kind not in ("assign", "access", "hex")
    ]


@pytest.mark.parametrize(
    "encode", [armoured, bytes.hex, lambda key: base64.b64encode(key).decode()]
)
@pytest.mark.parametrize("kind", KEYS)
def test_key_is_detected_only_with_consistent_length_fields(kind, encode):
    key = KEYS[kind]
    assert scan_confirmed_secrets(f"clé 🙂: {encode(key)} end") == [(kind, encode(key))]
    assert not scan_confirmed_secrets(encode(key[:-3])) and not scan_confirmed_secrets(
        encode(key + b"\x05\x00\x00")
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("web_token", TOKEN),
        (
            "web_token",
            encode_jwt({"alg": "dir", "enc": "A128GCM"}, b"", FILLER, FILLER, FILLER),
        ),
        ("web_token", base64.b64encode(TOKEN.encode()).decode()),
        ("rsa_key", base64.b64encode(armoured(RSA).encode()).decode()),
        ("rsa_key", armoured(RSA).replace("\n", "\\n")),
        ("rsa_key", armoured(RSA).replace("\n", '\\n" +\n    "')),
        ("rsa_key", wrap_lines(base64.b64encode(armoured(RSA).encode()).decode(), 76)),
        ("rsa_key", wrap_lines(RSA.hex(), 60)),
        (
            "pgp_key",
            armoured(
                KEYS["pgp_key"], "PGP PRIVATE KEY BLOCK", "Version: 2\n\n"
            ).replace("\n-", "\n=AbC1\n-"),
        ),
        ("web_key", web_key("oct", k=FILLER)),
        ("web_key", web_key("EC", "P-256", x=FILLER, y=FILLER, d=FILLER)),
        ("web_key", web_key("RSA", n=MODULUS, d=FILLER * 2, p=P.to_bytes(16))),
        (
            "web_key",
            base64.b64encode(
                web_key("OKP", "Ed25519", x=FILLER, d=FILLER).encode()
            ).decode(),
        ),
        (
            "encrypted_key",
            armoured(
                FILLER, "RSA PRIVATE KEY", f"DEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
            ),
        ),
    ],
)
def test_detects_tokens_and_encoded_keys(kind, secret):
    assert scan_confirmed_secrets(f'see eyebrows_raised.and "{secret}.')[-1:] == [
        (kind, secret)
    ]


@pytest.mark.parametrize(
    "lookalike",
    [
        armoured(
            encode_der(
                0x30,
                encode_algorithm_identifier("2b6570"),
                encode_der(0x03, b"\0" + FILLER),
            ),
            "PUBLIC KEY",
        ),
        armoured(b"put your own key here, not this placeholder"),
        armoured(encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))),
        armoured(b"\x98\x46" + PGP_KEY_BODY + PGP_TRAILER, "PGP PUBLIC KEY BLOCK"),
        web_key("EC", "P-256", x=FILLER, y=FILLER),
        web_key("EC", "P-384", x=FILLER, y=FILLER, d=FILLER),
        web_key("RSA", n=MODULUS),
        web_key("RSA", n=MODULUS, d=FILLER * 2, p=FILLER),
        web_key("oct", k=b"your key"),
        encode_jwt({"alg": "HS256"}, b"{}", FILLER[:20]),
        encode_jwt({"alg": "none"}, b"{}", b""),
        encode_jwt({"alg": ["HS256"]}, b"{}", FILLER),
        base64.b64encode(FILLER * 9).decode(),
    ],
)
def test_lookalikes_are_not_reported(lookalike):
    assert not scan_confirmed_secrets(lookalike)


def test_wrapped_key_with_full_last_line_excludes_next_word():
    key = wrap_lines(RSA.hex(), len(RSA))
    assert scan_confirmed_secrets(f"dump:\n{key}\nfaded away") == [("rsa_key", key)]


def test_scan_tolerates_corrupt_keys_and_ignores_random_bytes():
    rng = random.Random(20)
    for key in KEYS.values():
        for offset in range(len(key)):
            scan(
                armoured(key[:offset])
                + armoured(key[:offset] + rng.randbytes(1) + key[offset + 1 :])
            )
    assert not scan_confirmed_secrets(
        " ".join(base64.b64encode(rng.randbytes(48)).decode() for _ in range(20_000))
    )


def test_patterns_respect_length_limits_and_match_order():
    text = f"é API_KEY': \"{'ab' * 8}\" Token={ACCESS_KEY} secret=short=token=abcdefghijkl {'f' * 15} {ACCESS_KEY[:17]}"
    assert [
        (kind, text[start:end])
        for kind, start, end in scan(f"{text} passwd:elevenchars toKen=abcdefghijkl")
    ] == [
        ("assign", "ab" * 8),
        ("hex", "ab" * 8),
        ("assign", ACCESS_KEY),
        ("access", ACCESS_KEY),
        ("assign", "short=token=abcdefghijkl"),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "-----BEGIN A-----",
        "eyJhbGciOiJI.",
        "ey",
        "token ",
        "0",
        "-",
        "\\",
        '"',
        " ",
        '{"kty"',
        "A" * 60 + "\n",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    scan('-----BEGIN A-----"' + unit * (300_000 // len(unit)))
    assert time.process_time() - start_time < 3


def test_column_functions_find_and_redact_secrets(table):
    standalone_secrets = [
        armoured(RSA),
        TOKEN,
        RSA.hex().upper(),
        web_key("oct", k=FILLER[:16]),
    ]
    secrets = [
        f"token = {'ab' * 10};",
        *standalone_secrets,
        f"{'word ' * 900_000}{ACCESS_KEY}",
    ]
    texts = [*EDGE_CASE_TEXTS, *secrets, secrets[0]]
    docs_df = with_conflicting_columns(table(list(enumerate(texts)), TEXT_SCHEMA))
    assert column(
        docs_df.withColumn("found", find_secrets("text")), "found", "doc_id"
    ) == [scan(text or "") for text in texts]
    redacted = [
        "token = [SECRET];",
        *["[SECRET]"] * 4,
        f"{'word ' * 900_000}[SECRET]",
        "token = [SECRET];",
    ]
    assert column(
        docs_df.withColumn("text", redact_secrets("text")), "text", "doc_id"
    ) == [*EDGE_CASE_TEXTS, *redacted]


def test_find_document_secrets_matches_regex_reference(spark, small):
    patterns = {
        "assign": (
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    expected = []
    for doc in read(small, "documents").itertuples():
        spans = {
            kind: [
                match.span()
                for match in re.finditer(pattern, doc.text)
                if len(match[1]) >= min_length
            ]
            for kind, (pattern, min_length) in patterns.items()
        }
        findings = sorted(
            ((kind, *span) for kind in spans for span in spans[kind]),
            key=lambda finding: finding[1],
        )
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append(
            (
                doc.doc_id,
                *map(len, spans.values()),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.find_document_secrets(spark, small), expected)


def test_reported_assignment_span_covers_name_and_value(spark, table, tmp_path):
    texts = [f"é🙂 Api_Key = '{'ab' * 8}'", "password=elevenchars", None]
    table(list(enumerate(texts)), TEXT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = [
        (0, 1, 0, 1, "assign:3:30,hex:14:30"),
        (1, 0, 0, 0, ""),
        (2, 0, 0, 0, ""),
    ]
    expected = [
        (*fields, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *fields, spans in findings
    ]
    assert_same_rows(queries.find_document_secrets(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not queries.find_document_secrets(spark, write_corpus(tmp_path)).collect()
