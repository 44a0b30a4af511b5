"""Secrets in texts: assigned values, access keys, long hex strings, and encoded keys.

The first three kinds are found by their form. Longer runs of base64 or hex are only
reported when their content proves what they are: a key in nested length-prefixed
encoding whose lengths add up, a private key file, or a signed token whose header
names an algorithm. Keys may be wrapped over lines, and their line breaks may be written
as escapes, as in JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order that spans with the same start are listed in.
KINDS = ("assign", "access", "hex", "encoded_key", "signed_token")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

# Each run of these characters is tried once, from its start, so long runs take linear time.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
KEY_FILE = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nr])+)-----END \1-----"
)
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
BREAKS = re.compile(r"\s|\\+[nr]")
# The first line of a key in base64: a sequence or the mark of an OpenSSH key.
KEY_START = re.compile(
    r"(?:(?<![A-Za-z0-9+/_=-])|(?<=\\[nr]))(?=M[A-P][A-Za-z0-9+/_-]{14}|b3BlbnNzaC1rZXkt)"
)
# One line of base64, its padding, and the breaks before the next line.
LINE = re.compile(r"([A-Za-z0-9+/_-]+)(={0,2})((?:[\x20\t]*(?:[\r\n]|\\+[nr]))+[\x20\t]*)?")

# Finds in linear time the few texts that any pattern above can match.
POSSIBLE = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9A-Fa-f]{24}"
    r"|[A-Za-z0-9+/_-]{40}|M[A-P][A-Za-z0-9+/_-]{14}|b3BlbnNzaC1rZXkt|-----BEGIN|[A-Za-z0-9_-]{10}\.[A-Za-z0-9_-]+\."
)

OPENSSH_KEY = b"openssh-key-v1\0"
# Tags of the nested encoding: sequence, whole number, bit string, octet string.
SEQUENCE, INTEGER, BIT_STRING, OCTET_STRING = 0x30, 0x02, 0x03, 0x04
SHORTEST_KEY_BYTES = 16


def decode_base64(text: str) -> bytes:
    """The bytes of plain or URL-safe base64 with or without padding; empty if it is neither."""
    text = text.replace("-", "+").replace("_", "/").rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def read_element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the element at ``at``; None if its length doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        n = length & 0x7F
        if not 1 <= n <= 4 or start + n > end:
            return None
        length, start = int.from_bytes(data[start : start + n], "big"), start + n
    return (tag, start, start + length) if start + length <= end else None


def is_encoded_key(data: bytes) -> bool:
    """Whether ``data`` is a key: a sequence whose parts fill it exactly, one of them long."""
    if data.startswith(OPENSSH_KEY):
        return True
    outer = read_element(data, 0, len(data))
    if not outer or outer[0] != SEQUENCE or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = read_element(data, at, outer[2])
        if not part:
            return False
        parts.append(part)
        at = part[2]
    return len(parts) > 1 and any(
        tag in (INTEGER, BIT_STRING, OCTET_STRING) and end - start >= SHORTEST_KEY_BYTES
        for tag, start, end in parts
    )


def key_bytes(data: bytes) -> int | None:
    """How long the key that ``data`` begins with says it is: 0 if it is none, None if more has to be read."""
    if data[0] == SEQUENCE:
        n = data[1] & 0x7F if data[1] >= 0x80 else 0
        if n > 4:
            return 0
        return 2 + n + (int.from_bytes(data[2 : 2 + n], "big") if n else data[1])
    # Three strings, the number of public keys, these, and the private part.
    at, strings = len(OPENSSH_KEY), 3
    for part in range(2):
        for _ in range(strings):
            if at + 4 > len(data):
                return None
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        if part == 0:
            strings = int.from_bytes(data[at : at + 4], "big") + 1
            at += 4
    return at


def wrapped_key_end(text: str, start: int) -> int | None:
    """The end of the base64 key that begins at ``start`` and may go on over several lines."""
    joined, size, at = "", None, start
    while line := LINE.match(text, at):
        joined += line[1]
        if size is None:
            size = key_bytes(decode_base64(joined[: len(joined) // 4 * 4]))
        if size is not None and len(joined) * 3 // 4 >= size:
            return line.end(2) if is_encoded_key(decode_base64(joined)) else None
        if line[2] or not line[3]:
            return None
        at = line.end()
    return None


def is_signed_token(text: str) -> bool:
    """Whether the first of three dotted parts is a JSON header that names an algorithm."""
    try:
        header = json.loads(decode_base64(text.split(".", 1)[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in characters, by start and then kind."""
    found = [
        ("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE
    ]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span()))
        if len(m[0]) % 2 == 0 and is_encoded_key(bytes.fromhex(m[0])):
            found.append(("encoded_key", *m.span()))
    for m in KEY_FILE.finditer(text):
        if is_encoded_key(decode_base64(BREAKS.sub("", m[2]))):
            found.append(("encoded_key", *m.span()))
    keys = [(start, end) for kind, start, end in found if kind == "encoded_key"]

    def add_key(start: int, end: int) -> None:
        if not any(a <= start and end <= b for a, b in keys):
            keys.append((start, end))
            found.append(("encoded_key", start, end))

    for m in ANY_HEX.finditer(text):
        if len(m[0]) % 2 == 0 and is_encoded_key(bytes.fromhex(m[0])):
            add_key(*m.span())
    done = 0
    for m in KEY_START.finditer(text):
        if m.start() >= done and (end := wrapped_key_end(text, m.start())):
            add_key(m.start(), end)
            done = end
    for m in ENCODED.finditer(text):
        if is_encoded_key(decode_base64(m[0])):
            add_key(*m.span())
    found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def possible(texts: pa.Array) -> list[int]:
    """The rows whose text may hold a secret."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, POSSIBLE)).to_pylist()


def secret_spans(text: str | Column = "text") -> Column:
    """An array of ``kind, start, end`` for each whole text; empty for null and clean texts.

    Positions count characters (code points), the end is exclusive. Spans of different
    kinds may overlap.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in possible(texts):
            found[i] = [
                {"kind": kind, "start": start, "end": end}
                for kind, start, end in find_secrets(texts[i].as_py())
            ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return spans(F.col(text) if isinstance(text, str) else text)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets get one mark. Null texts stay null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        changed = {}
        for i in possible(texts):
            text = texts[i].as_py()
            out, done = [], 0
            for _, start, end in find_secrets(text):
                if start >= done:
                    out += [text[done:start], mark]
                done = max(done, end)
            changed[i] = "".join([*out, text[done:]])
        if not changed:
            return texts
        mask = [False] * len(texts)
        for i in changed:
            mask[i] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array(changed.values(), texts.type))

    return docs.withColumn("text", redacted("text"))
