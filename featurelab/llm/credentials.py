"""Secrets in texts: assigned passwords, access keys, long hexadecimal strings, and what their
structure confirms.

Patterns find candidates. A run of base64 or hexadecimal digits is also decoded and reported as a
key only if the bytes begin with one: nested elements whose lengths add up, or a key file's header
with its length-prefixed fields. The key ends where these lengths say, whatever digits or lines of
text follow. A signed token must have a readable header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.storage import documents as read_documents

#: In the order in which spans with the same start are listed; the first three need no decoding.
KINDS = ("assign", "access", "hex", "key", "signed_token")
PATTERN_KINDS = KINDS[:3]
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}")
_LINES = re.compile(r"[A-Za-z0-9+/_-]+(?:\r?\n(?!-----)[A-Za-z0-9+/_-]+)*")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]{16,}")
_KEY_FILE = b"openssh-key-v1\0"
#: A key file's header, or a sequence of any length that starts with a number of one byte.
_KEY_BEGINS = re.compile(rb"openssh-key-v1\0|\x30(?:[\0-\x7F]|\x81.|\x82..|\x83...|\x84....)\x02\x01", re.DOTALL)


def _from_base64(digits: str) -> bytes:
    digits = re.sub(r"[\r\n=]", "", digits).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element in a run of them, or None if the lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 0 < width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def key_size(data: bytes) -> int:
    """How many bytes belong to the private key that some data begin with; 0 if they don't.

    A key is a sequence that starts with a version number, or a key file. A key file that breaks off
    after its header still counts.
    """
    if data.startswith(_KEY_FILE):
        at = len(_KEY_FILE)
        for _ in range(3):  # names of the cipher and of the key derivation, then its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at + 4 > len(data):
            return 0
        left, at = int.from_bytes(data[at : at + 4], "big") + 1, at + 4  # public keys, then all private ones
        while left and at < len(data):
            left, at = left - 1, at + 4 + int.from_bytes(data[at : at + 4], "big")
        return min(at, len(data))
    if len(data) < 24 or data[0] != 0x30:
        return 0
    width = max(data[1] - 0x80, 0)
    size = 2 + width + int.from_bytes(data[2 : 2 + width] if data[1] & 0x80 else data[1:2], "big")
    if not 24 <= size <= len(data):
        return 0
    inner = _elements(data[2 + width : size])
    return size if inner and len(inner) >= 3 and inner[0][0] == 0x02 and len(inner[0][1]) == 1 else 0


def _key_bytes(digits: str, bits: int) -> bytes:
    """What digits of 6 or 4 bits stand for, as far as they make whole bytes."""
    digits = re.sub(r"[\r\n]", "", digits)
    if bits == 4:
        return bytes.fromhex(re.match(r"(?:[0-9A-Fa-f]{2})*", digits)[0])
    return _from_base64(digits[:-1] if len(digits) % 4 == 1 else digits)


def _key_end(text: str, start: int) -> int:
    """Where the private key ends whose digits begin at a place of a text; 0 if there is none."""
    for bits in (6, 4):
        if not _KEY_BEGINS.match(_key_bytes(text[start : start + 32], bits)):
            continue
        lines = _LINES.match(text, start)[0]
        size = key_size(_key_bytes(lines, bits))
        if size:
            digits = -(-8 * size // bits)
            end = start + [i for i, c in enumerate(lines) if c not in "\r\n"][digits - 1] + 1
            padding = "=" * (-digits % 4) if bits == 6 else ""
            return end + len(padding) * text.startswith(padding, end)
    return 0


def _is_signed(header: str, payload: str) -> bool:
    try:
        return "alg" in json.loads(_from_base64("eyJ" + header)) and isinstance(json.loads(_from_base64(payload)), dict)
    except (ValueError, TypeError):
        return False


def spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, in code points, ordered by start and then by kind."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    end = 0
    for m in _ENCODED.finditer(text):
        if m.start() >= end and (key_end := _key_end(text, m.start())):
            end = key_end
            found.append(("key", m.start(), end))
    found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if _is_signed(m[1], m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans(t.as_py() or "")] for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "secrets"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans found in each whole text.

    Spans of different kinds may overlap. A null text counts as empty and has none; repeated rows
    and rows without an id are scanned like others.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(_scan, f"doc_id bigint, secrets {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind each document of a folder has, and where they are."""
    found = find_secrets(read_documents(spark, data_dir))
    plain = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
