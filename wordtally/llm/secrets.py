"""Secrets in texts, also those wrapped in layers of encoding.

Each layer is scanned, then unwrapped: URL, Unicode and character escapes are decoded in
place; base64 runs, at each of the four places where a group may begin, text of two bytes a
character (UTF-16) and compressed data become layers of their own. Decoded bytes stand as one character each, as secrets are ASCII,
so a layer needn't be valid text. A layer seen before at the same place is skipped, so the
search ends even on data that unpacks to itself, and every copy of a secret is found. Every
character of a layer knows the span of the text it came from.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents

#: In the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex")
#: Unpacked bytes scanned at once, and those that two such pieces share.
PIECE_BYTES, SHARED_BYTES = 64 << 20, 1 << 20
#: Packed bytes read at once; they may unpack to thousands of times as many.
PACKED_BYTES = 1 << 10

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORD = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
_BASE64 = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
#: ASCII with a zero byte after (or, from the second byte on, before) each character; no secret is shorter.
_WIDE = re.compile(r"(?:[\t-~]\x00){15,}[\t-~]?")
_PACKED = re.compile(rb"(?P<zlib>\x1f\x8b\x08|x[\x01\x5e\x9c\xda])|(?P<bz2>BZh[1-9]1AY&SY)|(?P<lzma>\xfd7zXZ\x00)")
_OPENERS = {"zlib": lambda: zlib.decompressobj(47), "bz2": bz2.BZ2Decompressor, "lzma": lzma.LZMADecompressor}

Span = tuple[str, int, int]
#: A text, where each character begins and ends in the text it came from, and where the layer ends there.
Layer = tuple[str, np.ndarray, np.ndarray, int]


def plain_secrets(text: str) -> list[Span]:
    """Secrets written openly: kind, start and end (exclusive) in code points."""
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    at = 0
    while key := _KEYWORD.search(text, at):
        # from one keyword on, matches follow each other without overlap
        if m := _ASSIGN.match(text, key.start()):
            if len(m[2]) >= 12:
                found.append(("assign", *m.span()))
            at = m.end()
        else:
            at = key.start() + 1
    return found


def _unescaped(run: str) -> str | None:
    """A character for each escape of a run; None if there is no such character."""
    if run[0] == "&":
        code = int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1])
        return chr(code) if code < 0x110000 else None
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("latin-1")
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("latin-1")
    return "".join(chr(int(code, 16)) for code in run.split("\\u")[1:])


def _unpacked(data: bytes, at: int) -> Generator[bytes, None, int]:
    """The content of the compressed streams that follow each other from ``at`` on, in pieces; returns where to go on."""
    start, parts, size = at, [], 0
    while m := _PACKED.match(data, at):
        opener = _OPENERS[m.lastgroup]()
        try:
            while at < len(data) and not opener.eof:
                parts.append(opener.decompress(data[at : at + PACKED_BYTES]))
                at, size = min(at + PACKED_BYTES, len(data)), size + len(parts[-1])
                if size >= PIECE_BYTES:
                    piece = b"".join(parts)
                    yield piece
                    parts, size = [piece[-SHARED_BYTES:]], SHARED_BYTES
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            at = m.start() + 1
            break
        at -= len(opener.unused_data)
    if size:
        yield b"".join(parts)
    return max(at, start + 1)


def _decoded(run: str, first: np.ndarray, last: np.ndarray) -> Iterator[Layer]:
    """What a base64 run holds, from each of its first four characters on."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    for skipped in range(4):
        part = body[skipped:]
        part = part[: len(part) - (len(part) % 4 == 1)]
        inner = base64.b64decode(part + "=" * (-len(part) % 4)).decode("latin-1")
        byte = np.arange(len(inner))  # three bytes to four characters
        yield inner, first[skipped + byte * 4 // 3], last[np.minimum(skipped + (byte + 1) * 4 // 3, len(last) - 1)], int(last[-1])


def _inside(layer: str, begin: np.ndarray | None, end: np.ndarray | None, until: int) -> Iterator[Layer]:
    """The layers that a layer holds; ``begin`` and ``end`` are None for the text itself."""

    def origin(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        return (np.arange(a, b), np.arange(a + 1, b + 1)) if begin is None else (begin[a:b], end[a:b])

    pieces, at = [], 0
    escapes = _ESCAPES.finditer(layer) if "%" in layer or "\\" in layer or "&#" in layer else ()
    for m in escapes:
        if (inner := _unescaped(m[0])) is not None:
            first, last = origin(*m.span())
            each = len(m[0]) // len(inner)
            pieces += [(layer[at : m.start()], *origin(at, m.start())), (inner, first[::each], last[each - 1 :: each])]
            at = m.end()
    if pieces:
        pieces.append((layer[at:], *origin(at, len(layer))))
        yield "".join(p[0] for p in pieces), np.concatenate([p[1] for p in pieces]), np.concatenate([p[2] for p in pieces]), until
    for m in _BASE64.finditer(layer):
        yield from _decoded(m[0], *origin(*m.span()))
    for m in _WRAPPED.finditer(layer):
        kept = [i for i, c in enumerate(m[0]) if c not in " \t\r\n"]
        first, last = origin(*m.span())
        yield from _decoded("".join(m[0].split()), first[kept], last[kept])
    if begin is not None:
        for m in _WIDE.finditer(layer) if "\0" in layer else ():
            first, last = origin(*m.span())
            yield m[0][::2], first[::2], last[::2], until
        data, at = layer.encode("latin-1", "replace"), 0
        while m := _PACKED.search(data, at):
            contents = _unpacked(data, m.start())
            while True:
                try:
                    content = next(contents).decode("latin-1")
                except StopIteration as done:
                    at = done.value
                    break
                yield content, np.broadcast_to(begin[m.start()], len(content)), np.broadcast_to(until, len(content)), until


def all_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The secrets written openly, and all of them, each ordered by start, kind and end."""
    order = lambda spans: sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    open_ones = order(plain_secrets(text))
    found, seen = set(open_ones), set()
    # each layer's own layers are made one at a time, so that few are held at once
    opened = [_inside(text, None, None, len(text))]
    while opened:
        if (inner := next(opened[-1], None)) is None:
            opened.pop()
            continue
        layer, begin, end, _ = inner
        if layer and (key := (hash(layer), len(layer), int(begin[0]), int(end[-1]))) not in seen:
            seen.add(key)
            found.update((kind, int(begin[a]), int(end[b - 1])) for kind, a, b in plain_secrets(layer))
            opened.append(_inside(*inner))
    return open_ones, order(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            base, found = all_secrets(text.as_py() or "")
            count = [sum(s[0] == k for s in base) for k in KINDS]
            rows.append((*count, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(found)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    The counts and the digest are of the secrets written openly, ``spans`` lists those and the
    encoded ones as ``kind:start:end``. A null or empty text has none. Repeated rows get a row
    each; other columns are ignored; an empty table gives an empty result.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return read.mapInArrow(_scan, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(documents(spark, tables_dir))
