"""Detect and redact credentials in text.

The ``assign``, ``access`` and ``hex`` kinds are detected by regex alone. All other kinds require structural
validation: armoured blocks, JWKs, JWT candidates and long single-line or multiline runs of base64 or hex are decoded,
and are reported only if they parse as a private key or a JWT, or contain one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.llm.columns import map_texts
from tapeloom.llm.key_formats import (
    decode_base64,
    is_private_jwk,
    detect_private_key_kind,
    count_jwt_parts,
)

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Maps each kind to (regex, capture group of the secret, minimum secret length).
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}

_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)(?:-----END \1-----)?"
)
_ARMOUR_HEADER = re.compile(r"^.*:.*$", re.MULTILINE)
_ARMOUR_CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}\Z")
_CIPHER_HEADER = re.compile(r"DEK-Info: *[A-Z0-9-]+,((?:[0-9A-Fa-f]{16})+)")
_JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{10,}+(?:\.[\w-]*+){2,4}))", re.ASCII
)
_BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{64,}")
_MULTILINE_BASE64_RUN = re.compile(
    r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{60,}+\r?\n[ \t]*+)++)[A-Za-z0-9+/]*+={0,2}"
)
_FLAT_JSON_OBJECT = re.compile(r"\{[^{}]*+\}")
_JWK_MARKER = '"kty"'

# Fast vectorized prefilter. Every text that contains a finding matches this pattern.
_PREFILTER_PATTERN = rf"(?i:{_ASSIGNMENT_PATTERN})|AKIA|[0-9a-f]{{16}}|-----BEGIN |{_JWK_MARKER}|e[wy][\w-]{{10,}}\.[\w-]*\.|[\w+/-]{{40}}"

# Maximum number of nested encoding layers around an armoured key or a token.
_MAX_DECODE_DEPTH = 2

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Finding(NamedTuple):
    """A secret's kind and its range of code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(text: Column | str, with_names: bool = False) -> Column:
    """Return an array of ``(kind, start, end)`` findings for each full text. Null and empty texts have no findings.

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key. The finding covers
      only the value or, if ``with_names`` is set, the whole assignment starting at the matched name.
    - ``access``: ``AKIA`` followed by 14 or more uppercase letters or digits. ``hex``: 16 or more lowercase hex digits.
    - ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``pkcs12_store``, ``openssh_key``,
      ``pgp_key``, ``web_key`` and ``web_token``: structurally validated.

    Findings are sorted by start, then by kind: the first three in the order above, and the rest alphabetically.
    Findings of different kinds may overlap.
    """
    schema = "array<struct<kind: string, start: long, end: long>>"

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = {
            row: scan(text, with_names) for row, text in _iter_candidate_texts(texts)
        }
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))], _FINDINGS_TYPE
        )

    return map_texts(scan_batch, schema, text)


def redact_secrets(text: Column | str, mask: str = "[SECRET]") -> Column:
    """Replace secrets with ``mask``, merging overlapping or adjacent findings. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _mask_findings(text, scan(text), mask)
            for row, text in _iter_candidate_texts(texts)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return F.coalesce(map_texts(redact_batch, "string", text), text)


def scan(text: str, with_names: bool = False) -> list[Finding]:
    """Return the findings for a single text; see :func:`find_secrets`."""
    findings = [
        Finding(kind, *match.span(0 if with_names else group))
        for kind, (pattern, group, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        findings
        + sorted(
            _drop_nested_findings(_find_validated_secrets(text, _MAX_DECODE_DEPTH))
        ),
        key=lambda finding: finding.start,
    )


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist(), strict=True)


def _find_validated_secrets(text: str, remaining_depth: int) -> Iterator[Finding]:
    for match in _ARMOURED_BLOCK.finditer(text):
        if kind := _detect_armoured_kind(*match.groups()):
            yield Finding(kind, *match.span())
    for match in _JWT_CANDIDATE.finditer(text):
        parts = match[1].split(".")
        if n_parts := count_jwt_parts(parts):
            yield Finding(
                "web_token",
                match.start(),
                match.start() + len(".".join(parts[:n_parts])),
            )
    for match in _FLAT_JSON_OBJECT.finditer(text):
        if _JWK_MARKER in match[0] and is_private_jwk(match[0]):
            yield Finding("web_key", *match.span())
    for data, start, end in _iter_decoded_runs(text):
        if kind := _detect_decoded_kind(data, remaining_depth):
            yield Finding(kind, start, end)


def _iter_decoded_runs(text: str) -> Iterator[tuple[bytes, int, int]]:
    if not _BASE64_RUN.search(text):
        return
    for pattern, decode in ((_BASE64_RUN, decode_base64), (_HEX_RUN, _decode_hex)):
        yield from (
            (decode(match[0]), *match.span()) for match in pattern.finditer(text)
        )
    for match in _MULTILINE_BASE64_RUN.finditer(text):
        # The trailing partial line may be the end of the encoded data or an unrelated word, so try both.
        for run in dict.fromkeys([match[0].rstrip(), match[1].rstrip()]):
            for decode in (decode_base64, _decode_hex):
                yield decode("".join(run.split())), match.start(), match.start() + len(
                    run
                )


def _decode_hex(digits: str) -> bytes:
    try:
        return bytes.fromhex(digits)
    except ValueError:
        return b""


def _detect_decoded_kind(data: bytes, remaining_depth: int) -> str | None:
    kind = detect_private_key_kind(data)
    if kind is None and remaining_depth and data.isascii():
        return next(
            (
                finding.kind
                for finding in _find_validated_secrets(
                    data.decode(), remaining_depth - 1
                )
            ),
            None,
        )
    return kind


def _detect_armoured_kind(label: str, body: str) -> str | None:
    """Return the kind of private key in an armoured block, if any. The body may be quoted in code or JSON.

    An encrypted body can only be validated by checking that its length is a multiple of the cipher block size.
    """
    body = re.sub(r"\\[rn]", "\n", body)
    encoded = re.sub(
        r"""["']\s*\+\s*["']|[\s"'\\>#,]""", "", _ARMOUR_HEADER.sub("", body)
    )
    data = decode_base64(_ARMOUR_CHECKSUM.sub("", encoded))
    if label.endswith("PRIVATE KEY") and (cipher_match := _CIPHER_HEADER.search(body)):
        return (
            "encrypted_key"
            if data and len(data) % (len(cipher_match[1]) // 2) == 0
            else None
        )
    return detect_private_key_kind(data)


def _drop_nested_findings(findings: Iterator[Finding]) -> Iterator[Finding]:
    """Drop findings contained in another finding, such as the body of an armoured key."""
    max_end = 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.end > max_end:
            max_end = finding.end
            yield finding


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, max_end = [], 0
    for finding in findings:
        if finding.start > max_end or not parts:
            parts += [text[max_end : finding.start], mask]
        max_end = max(max_end, finding.end)
    return "".join([*parts, text[max_end:]])
