"""Secrets in texts, also where they are wrapped in one or more encodings.

Three kinds are known: ``assign`` (a value assigned to a password, token or
key), ``access`` (a cloud access key id) and ``hex`` (a long hexadecimal
string). A text is searched as it stands first. Then a worklist unwraps what
looks encoded: percent escapes, Unicode escapes, and base64, which may hold
compressed data. Each new layer is searched and unwrapped in turn until
nothing new appears; a layer that was seen before at the same place is not
entered again, which also ends cycles. A find in a layer is reported at the place in the original
text that it was decoded from.

Spans count code points, with the end excluded. A null or empty text has none.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = ("passw", "secret", "token", "api")
# A run starts where no character of one stands before it, so each is read once.
PERCENT = re.compile(r"(?<![A-Za-z0-9_.~+-])[A-Za-z0-9_.~+-]*+(?:%[0-9A-Fa-f]{2}[A-Za-z0-9_.~+-]*+)++")
ESCAPED_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+")
PADDING = re.compile("={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
WRAPPED = re.compile(rb"%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}")
BLOCK_BYTES = 1 << 20
OVERLAP = 1 << 16
# The last place where no encoded run goes on: between two words, behind a
# character that occurs in none, or between two lines too short for base64.
LAST_BREAK = re.compile(
    r"""(?s:.*)(?:(?<=[^\s:=]\x20)(?=\S)|(?<=[^\w\s%+/=.~:"'\\-])|\n[^\n]{0,15}\n(?=[^\n]{0,15}\n))""", re.ASCII)

Span = tuple[str, int, int]


def find(text: str) -> list[Span]:
    """Spans of a text as it stands: leftmost first, without overlap within a kind."""
    lower = text.lower()
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6] \
        if any(word in lower for word in KEYWORDS) else []
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return in_order(spans)


def in_order(spans) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@dataclass(frozen=True)
class Layer:
    """Decoded text, and where each of its characters begins and ends in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def _from_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Layer | None:
    """A layer of decoded bytes, if they are text."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not text or any(c < " " and c not in "\t\n\r" or c == "\x7f" for c in text):
        return None
    if len(text) == len(data):
        return Layer(text, starts, ends)
    raw = np.frombuffer(data, np.uint8)
    heads = np.flatnonzero((raw & 0xC0) != 0x80)
    return Layer(text, starts[heads], ends[np.append(heads[1:], len(raw)) - 1])


def _resolved(layer: Layer, escapes: list[tuple[int, int, str]]) -> Iterator[Layer]:
    """The whole layer with its escapes resolved, so that finds may span escaped and plain parts.

    ``escapes`` are the start, end and character of each, in order.
    """
    if not escapes:
        return
    starts, ends, _ = zip(*escapes)
    starts, ends = np.array(starts), np.array(ends)
    last, inside = np.arange(len(layer.text)), np.zeros(len(layer.text) + 1, np.int64)
    last[starts] = ends - 1
    inside[starts + 1] += 1
    inside[ends] -= 1
    first = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    out, done = [], 0
    for start, end, char in escapes:
        out += [layer.text[done:start], char]
        done = end
    yield Layer("".join([*out, layer.text[done:]]), layer.starts[first], layer.ends[last[first]])


def _percent(layer: Layer) -> Iterator[Layer]:
    """The layer with its percent escapes resolved, and each escaped run by itself.

    A run by itself shows where base64 begins that follows a slash.
    """
    if "%" not in layer.text:
        return
    escapes = []
    for m in ESCAPED_BYTES.finditer(layer.text):
        at = m.start()
        for char in bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape"):
            end = at + 3 * len(char.encode("utf-8", "surrogateescape"))
            escapes.append((at, end, char))
            at = end
    yield from _resolved(layer, escapes)
    for m in PERCENT.finditer(layer.text):
        data, at = bytearray(), []
        i = m.start()
        while i < m.end():
            step = 3 if layer.text[i] == "%" else 1
            data.append(int(layer.text[i + 1:i + 3], 16) if step == 3 else ord(layer.text[i]))
            at.append((i, i + step - 1))
            i += step
        a, b = np.array(at).T
        made = _from_bytes(bytes(data), layer.starts[a], layer.ends[b])
        if made:
            yield made


def _unicode(layer: Layer) -> Iterator[Layer]:
    yield from _resolved(layer, [(m.start(), m.end(), chr(int(m[0][2:], 16))) for m in UNICODE.finditer(layer.text)])


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Gzip or zlib data decompressed block by block, as far as it is intact."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        unpack = zlib.decompressobj(47)
        while not unpack.eof:
            try:
                block = unpack.decompress(data, BLOCK_BYTES)
            except zlib.error:
                return
            data = unpack.unconsumed_tail
            if not block and not data and not unpack.eof:
                return
            yield block
        data = unpack.unused_data


def _inflated(data: bytes) -> Iterator[str]:
    """All text in gzip or zlib data, in blocks.

    A block ends where no encoded run goes on, and the next one starts
    ``OVERLAP`` characters earlier. So nothing is cut apart, and no more is held
    than a block and the longest unbroken run. Bytes that are no text stay in
    as surrogates, which are part of no secret.
    """
    decode, held = codecs.getincrementaldecoder("utf-8")("surrogateescape").decode, []
    for block in _unpacked(data):
        text = decode(block)
        cut = LAST_BREAK.match(text) if len(block) == BLOCK_BYTES else None
        if cut:
            done = "".join([*held, text[:cut.end()]])
            yield done
            held = [done[-OVERLAP:], text[cut.end():]]
        else:
            held.append(text)
    if any(held):
        yield "".join(held)


def _wrapped_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Lines, as start and end, that may be one run of base64 wrapped to a fixed width.

    All but the first and last line of a run are equally long. The first may
    stand behind other text, and the last is no longer than the others. The
    lines before and after the equal ones may also be no part of the run, so it
    is given with and without them.
    """
    for m in BASE64_LINES.finditer(text):
        lines = [part.span() for part in BASE64_LINE.finditer(text, m.start(), m.end())]
        for width, group in groupby(range(len(lines)), lambda i: lines[i][1] - lines[i][0]):
            if width < 16:
                continue
            group = [*group]
            first, last = group[0], group[-1]
            after = last + 1 < len(lines) and lines[last + 1][1] - lines[last + 1][0] < width
            for a in range(max(first - 1, 0), first + 1):
                for b in range(last, last + 1 + after):
                    if b > a:
                        yield lines[a:b + 1]


def _base64(layer: Layer) -> Iterator[Layer]:
    """What runs of base64 hold, on one line or wrapped over several."""
    single = ([(m.start(), m.start() + len(m[0].rstrip("=")))] for m in BASE64.finditer(layer.text))
    for lines in chain(single, _wrapped_runs(layer.text)):
        body = "".join(layer.text[a:b] for a, b in lines)
        if len(body) % 4 == 1:
            continue
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4), altchars=b"-_" if "-" in body or "_" in body else None,
                                    validate=True)
        except binascii.Error:
            continue
        end = PADDING.match(layer.text, lines[-1][1]).end()
        for text in _inflated(data):
            yield Layer(text, np.broadcast_to(layer.starts[lines[0][0]], len(text)),
                        np.broadcast_to(layer.ends[end - 1], len(text)))
        places = np.concatenate([np.arange(a, b) for a, b in lines])
        at = np.arange(len(data)) // 3 * 4 + np.arange(len(data)) % 3
        made = _from_bytes(data, layer.starts[places[at]], layer.ends[places[at + 1]])
        if made:
            yield made


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    return chain.from_iterable(unwrap(layer) for unwrap in (_percent, _unicode, _base64))


def _key(text: str, start: int, end: int) -> tuple[bytes, int, int]:
    """What tells a layer from others, without holding its text."""
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), start, end


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the text as it stands, and these with the ones found in decoded layers."""
    plain = find(text)
    if not WRAPPED.search(text.encode("utf-8", "surrogatepass")):
        return plain, plain
    places = np.arange(len(text) + 1)
    work, seen, spans = [_unwrapped(Layer(text, places[:-1], places[1:]))], {_key(text, 0, len(text))}, set(plain)
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        key = _key(inner.text, int(inner.starts[0]), int(inner.ends[-1]))
        if key not in seen:
            seen.add(key)
            spans.update((kind, int(inner.starts[a]), int(inner.ends[b - 1])) for kind, a, b in find(inner.text))
            work.append(_unwrapped(inner))
    return plain, in_order(spans)


def redact(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """The text with each span, or union of overlapping spans, replaced by ``mark``."""
    if not spans:
        return text
    out, done, hidden = [], 0, 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= hidden:
            out += [text[max(done, hidden):start], mark]
        hidden = max(hidden, end)
    return "".join([*out, text[hidden:]])


def scan(docs: DataFrame) -> DataFrame:
    """Per document its ``plain_spans`` and ``spans`` (arrays of kind, start, end).

    Other columns than ``doc_id`` and ``text`` are not read.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    sql = "array<struct<kind:string,start:bigint,end:bigint>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_all(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([as_rows(f[i]) for f in found], span) for i in (0, 1))],
                ["doc_id", "plain_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, plain_spans {sql}, spans {sql}")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with all secrets in ``text`` masked; a null text stays null."""
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() for value in batch.column(at)]
            clean = [redact(text, find_all(text or "")[1]) for text in texts]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
