"""Find credentials in texts and confirm encoded keys by their structure.

Plain patterns find assignments, cloud access ids and long hexadecimal runs.
Encoded candidates are decoded and reported only if what they hold parses: a
nested length-prefixed key, or a signed token with a readable header.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from towerscope.llm.common import Columns, map_batches, replace_columns

#: Kinds of the plain patterns, then of the confirmed structures, in report order.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "encoded_key", "signed_token")
PLACEHOLDER = "[secret]"

_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A line break within a key: a real one, also between the quoted lines of source code, or an escaped one.
_BREAK = r"""(?:(?:\\+[nrt])*(?:["'][\x20\t]*[+.,]?|\\)?[\x20\t]*\r?\n[\x20\t]*["']?|(?:\\+[nrt])+)"""
_BREAKS = re.compile(_BREAK)
_PEM_HEADER = r"""[\s"']*(?:\\+[nrt][\s"'+]*)*[A-Z][A-Za-z0-9]*(?:-[A-Za-z0-9]+)*:\x20[^\n\\]*"""
_PEM_HEADERS = re.compile(f"(?:{_PEM_HEADER})+")
#: A key up to its END line, or up to the next hyphen if it has none.
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:((?:[^-]|-(?!----))*+)-----END [A-Z0-9 ]*PRIVATE KEY-----"
                  rf"|((?:{_PEM_HEADER})*[^-]*))")
#: One or more lines of base64, the first of them long; an escape before them is no part of them.
_BASE64 = re.compile(rf"(?:\\+[nrt])*([A-Za-z0-9+/]{{40,}}(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}})")
_HEX_CODE = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_OPENSSH = b"openssh-key-v1\0"
_WIRE_NAMES = (b"ssh-", b"ecdsa-sha2-")

Span = tuple[int, int, str]


def _decode_base64(text: str) -> bytes:
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, or None unless they fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """A DER sequence whose nested lengths fit and whose parts are those of a key:
    integers (RSA, EC), or an algorithm identifier with key bytes (PKCS#8, SPKI)."""
    outer = _elements(data) if data[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    algorithm = next((_elements(content) for tag, content in inner[:2] if tag == 0x30), None)
    if algorithm and algorithm[0][0] == 0x06 and tags[-1] in (0x03, 0x04, 0xA0, 0xA1):
        return True
    return tags[0] == 0x02 and (tags[1] == 0x04 or len(tags) >= 5 and set(tags) == {0x02})


def is_wire_key(data: bytes) -> bool:
    """An SSH key: its private format's magic, or length-prefixed fields that fill
    the bytes exactly and start with an algorithm name."""
    if data.startswith(_OPENSSH):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(_WIRE_NAMES)


def is_signed_token(token: str) -> bool:
    """A token whose first part decodes to a JSON object naming its signature algorithm."""
    try:
        header = json.loads(_decode_base64(token.partition(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _holds_key(data: bytes) -> bool:
    return is_der_key(data) or is_wire_key(data)


def _is_pem_key(body: str) -> bool:
    """Whether the lines between BEGIN and END hold a key.  Of one encrypted as a whole only
    the size can be told: full cipher blocks."""
    headers = _PEM_HEADERS.match(body)
    code = _BREAKS.sub("", body[headers.end():] if headers else body)
    data = _decode_base64(re.sub(r"[^A-Za-z0-9+/]", "", code))
    return _holds_key(data) or bool(headers and "ENCRYPTED" in headers[0] and data and len(data) % 8 == 0)


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key at the start of ``data``: its magic, three fields,
    the number of keys, and a field for each public key and one for all private ones."""
    def after(at: int, fields: int) -> int:
        while fields and at < len(data):
            at, fields = at + 4 + int.from_bytes(data[at:at + 4], "big"), fields - 1
        return at

    at = after(len(_OPENSSH), 3)
    return after(at + 4, int.from_bytes(data[at:at + 4], "big") + 1)


def _key_end(lines: list[str], at: int) -> int:
    """End of the base64 lines from ``at`` on that hold one key, 0 if none starts there."""
    head, size = _decode_base64(lines[at][:32]), 0
    full = at + 1
    if head.startswith(_OPENSSH) or head[4:].startswith(_WIRE_NAMES):
        while full < len(lines) and len(lines[full]) == len(lines[at]):
            full += 1
        if head.startswith(_OPENSSH):
            size = _openssh_size(_decode_base64("".join(lines[at:full + 1])))
    elif head[:1] == b"\x30" and head[1] > 0x80:
        width = head[1] & 0x7F
        size = 2 + width + int.from_bytes(head[2:2 + width], "big")
    chars, end = 0, at
    while end < len(lines) and chars < -(-size * 4 // 3):  # the key's own length tells where it ends
        chars, end = chars + len(lines[end].rstrip("=")), end + 1
    ends = [end] if size and chars == -(-size * 4 // 3) else []
    if not size:
        ends += [full + 1, full]
    return next((end for end in [*ends, at + 1] if end <= len(lines)
                 and _holds_key(_decode_base64("".join(lines[at:end])))), 0)


def _encoded_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Keys in consecutive lines of base64, each on one line or wrapped over several."""
    breaks = [m.span() for m in _BREAKS.finditer(text, start, end)]
    starts, ends = [start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]
    lines = [text[a:b] for a, b in zip(starts, ends)]
    at = 0
    while at < len(lines):
        found = _key_end(lines, at) if len(lines[at]) >= 40 else 0
        if found:
            yield starts[at], ends[found - 1], "encoded_key"
        at = found or at + 1


def find_secrets(text: str | None) -> list[Span]:
    """(start, end, kind) of every finding, in code points, by start and then kind.

    A null or empty text has none.
    """
    if not text:
        return []
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(*m.span(), "private_key") for m in _PEM.finditer(text)
                  if _is_pem_key(m[1] or m[2] or "")]
    found += [span for m in _BASE64.finditer(text) for span in _encoded_keys(text, *m.span(1))]
    found += [(*m.span(), "encoded_key") for m in _HEX_CODE.finditer(text)
              if _holds_key(bytes.fromhex(m[0]))]
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in _SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def secret_findings(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and its findings.

    Every row is scanned whole; repeated rows and null ids are reported as they come.
    """
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(text)]
                     for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "findings": found}
        return work

    return map_batches(docs.select("doc_id", "text"),
                       "doc_id bigint, findings array<struct<start: bigint, end: bigint, kind: string>>",
                       start)


def redact(text: str | None) -> str | None:
    """``text`` with every finding replaced by a placeholder; overlapping ones by a single one."""
    pieces, done = [], 0
    for start, end, _ in find_secrets(text):
        if start >= done:
            pieces += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if pieces else text


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with findings replaced in ``text`` and ``n_chars`` brought up to date
    where that changed the text; other rows and columns stay as they are."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            texts = batch.column("text").to_pylist()
            clean = [redact(text) for text in texts]
            sizes = [size if new == old else len(new)
                     for size, new, old in zip(batch.column("n_chars").to_pylist(), clean, texts)]
            yield replace_columns(batch, text=clean, n_chars=sizes)
        return work

    return map_batches(docs, docs.schema, start)


def _joined(spans: list[dict]) -> str:
    return ",".join(f"{span['kind']}:{span['start']}:{span['end']}" for span in spans)


def digest(findings: DataFrame) -> DataFrame:
    """Counts per plain kind, a hash of the plain findings, and all findings as text."""
    def start():
        def work(batch: pa.RecordBatch) -> Iterator[Columns]:
            rows = batch.column("findings").to_pylist()
            base = [[span for span in row if span["kind"] in BASE_KINDS] for row in rows]
            counts = {f"n_{kind}": [sum(span["kind"] == kind for span in row) for row in base]
                      for kind in BASE_KINDS}
            yield {"doc_id": batch.column("doc_id"), **counts,
                   "base_sha256": [hashlib.sha256(_joined(row).encode()).hexdigest() for row in base],
                   "spans": [_joined(row) for row in rows]}
        return work

    return map_batches(findings, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                                 "base_sha256 string, spans string", start)
