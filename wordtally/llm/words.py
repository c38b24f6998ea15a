"""Words of whole Arrow string columns as 64-bit numbers, without a Python loop per word.

A word is a maximal run of characters other than space and U+0009 to U+000D. All of these
are single bytes in UTF-8, so words are found in the column's raw buffer. Each word's number
is a polynomial hash of its bytes modulo 2**64, read off one running sum over the buffer;
equal words have equal numbers in every task, and different words collide about once in
2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Bytes of text handled at once; the arrays made on the way take about 40 times as much.
CHUNK_BYTES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(int(_BASE), -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < count:
        size = max(count, CHUNK_BYTES + 1)
        _tables["up"], _tables["down"] = _powers(int(_BASE), size), _powers(_INVERSE, size)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX_1
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX_2
    return x ^ (x >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    values = np.arange(256)
    if fold:
        values[65:91] += 32
    return mix((values + 1).astype(np.uint64))


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_BYTES = np.arange(256)
_ALNUM = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_ALNUM
#: Bytes that separate words: white space; or every ASCII character but letters and digits.
SPACES = (_BYTES >= 9) & (_BYTES <= 13) | (_BYTES == 32)
NON_ALNUM = (_BYTES < 128) & ~_ALNUM


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column whose text stays under ``limit`` bytes (one row at least)."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(column).to_numpy(zero_copy_only=False), float))
    start, held = 0, 0.0
    for i, n in enumerate(sizes):
        if i > start and held + n > limit:
            yield start, i
            start, held = i, 0.0
        held += n
    if start < len(sizes):
        yield start, len(sizes)


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the offsets of its rows in them (null: no bytes)."""
    column = pa.compute.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return text, offsets - offsets[0]


def pieces(column: pa.Array, spaces: np.ndarray = SPACES, limit: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """A string column in parts of about ``limit`` bytes: the row of each text, and the texts.

    A longer text comes in several pieces. They are cut at separators, so no word is split,
    and memory stays bounded for what can be added up over them.
    """
    text, offsets = raw_text(column)
    cuts = []
    for row in np.flatnonzero(np.diff(offsets) > limit):
        at, end = offsets[row] + limit, offsets[row + 1]
        while at < end:
            ahead = spaces[text[at : min(at + limit, end)]]
            if ahead.any():
                at += ahead.argmax()
                cuts.append((row, at))
            at += limit
    rows = np.concatenate([np.arange(len(column)), np.array([row for row, _ in cuts], np.int64)])
    start = np.concatenate([offsets[:-1], np.array([at for _, at in cuts], np.int64)])
    order = np.lexsort((start, rows))
    rows, bounds = rows[order], np.append(start[order], offsets[-1])
    data, first = pa.py_buffer(text), 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        own = np.ascontiguousarray(bounds[first : last + 1])
        yield rows[first:last], pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(own), data)
        first = last


class Words:
    """The words of a string column, row after row.

    ``first`` has each row's first word, with the number of all words at its end; ``start``
    and ``end`` are byte positions in ``text``; ``number`` is the hash of each word, the same
    for A-Z and a-z if ``fold``. ``spaces`` marks the bytes that separate words. With ``cut``,
    a word also ends before ASCII punctuation that follows an ASCII letter or digit.
    """

    def __init__(self, column: pa.Array, fold: bool = False, spaces: np.ndarray = SPACES, cut: bool = False):
        self.text, self.offsets = raw_text(column)
        size = len(self.text)
        inside = ~spaces[self.text]
        begins, ends = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        begins[:size], ends[1:] = inside, inside
        begins[1:size] &= ~inside[:-1]
        ends[1:size] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < size)]
        begins[edges], ends[edges] = inside[edges], inside[edges - 1]
        if cut and size:
            at = 1 + np.flatnonzero(_ALNUM[self.text[:-1]] & _PUNCTUATION[self.text[1:]])
            begins[at] = ends[at] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, self.offsets)
        up, down = power_tables(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[fold][self.text] * up[:size], out=total[1:])
        self.number = mix((total[self.end] - total[self.start]) * down[self.start])

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))


def windows(number: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of ``length`` words, by the position of its first word."""
    if len(number) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(number) - length + 1, np.uint64)
    for i in range(length):
        out = out * _BASE + number[i : i + len(out)]
    return mix(out)


def whole(number: np.ndarray) -> int:
    """A number for a whole sequence of words."""
    up, _ = power_tables(len(number) + 1)
    total = np.add.reduce(number * up[: len(number)], dtype=np.uint64) + np.uint64(len(number))
    return int(mix(np.array([total], np.uint64))[0])


def line_numbers(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line (split at U+000A): its row, a number for its exact text, if it has a word."""
    text, offsets = words.text, words.offsets
    breaks = np.flatnonzero(text == 10)
    rows = np.searchsorted(offsets, breaks, "right") - 1
    start = np.concatenate([offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, offsets[1:]])
    row = np.concatenate([np.arange(len(offsets) - 1), rows])
    start_order, end_order = np.lexsort((start, row)), np.lexsort((end, np.concatenate([rows, np.arange(len(offsets) - 1)])))
    start, end, row = start[start_order], end[end_order], row[start_order]
    up, down = power_tables(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_VALUES[False][text] * up[: len(text)], out=total[1:])
    number = mix((total[end] - total[start]) * down[start])
    return row, number, np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
