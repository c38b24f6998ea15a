"""Token ids of whole Arrow string columns, with each distinct word encoded once per task.

A tokenizer that drops white space and marks word ends gives a text the ids of its words,
one after another. Encoding such a text then needs the tokenizer only for words the task
has not met yet; all others come from a table of known words. Texts are cut only where the
tokenizer itself always cuts: at ASCII white space, and before ASCII punctuation after an
ASCII letter or digit. Other tokenizers get every text whole.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa

from wordtally.llm.words import Words, chunks

#: Known words held by a task; beyond it the table starts anew, which costs time only.
KNOWN_WORDS = 1_500_000
#: Words that every split pattern takes as one piece: Latin letters only.
_ONE_PIECE = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_opened: dict[str, "Encoder"] = {}


class Encoder:
    """Encodes with a ``tokenizers`` file, without added special tokens, truncation or padding.

    Special strings inside a text are handled as the library does by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.by_word = bool(described["model"].get("end_of_word_suffix"))
        self.special = [x["content"].encode() for x in described.get("added_tokens", [])]
        self._mark = self._encode(["0"])[0] if self.by_word else []
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Plain ones are encoded together, with a digit after each as a mark."""
        out: list = [None] * len(words)
        plain = [i for i, x in enumerate(words) if _ONE_PIECE.fullmatch(x)] if len(self._mark) == 1 else []
        for k in range(0, len(plain), 2000):
            part = plain[k : k + 2000]
            ids = np.array(self._encode([" 0 ".join([words[i] for i in part] + [""])])[0], np.uint32)
            for i, x in zip(part, np.split(ids, np.flatnonzero(ids == self._mark[0]) + 1), strict=False):
                out[i] = x[:-1]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, x in zip(rest, self._encode([words[i] for i in rest]), strict=True):
            out[i] = np.array(x, np.uint32)
        return out

    def _learn(self, numbers: np.ndarray, words: list[str]) -> None:
        found = self._encode_words(words)
        count = np.array([len(x) for x in found], np.int64)
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        where = np.searchsorted(self.known, numbers)
        self.at = np.insert(self.at, where, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, where, count)
        self.known = np.insert(self.known, where, numbers)
        self.used += len(ids)

    def _look_up(self, words: Words) -> np.ndarray:
        """Places in the table of known words, after adding those not yet there."""
        numbers, sample, inverse = np.unique(words.number, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        where = np.searchsorted(self.known, numbers)
        new = np.ones(len(numbers), bool)
        old = where < len(self.known)
        new[old] = self.known[where[old]] != numbers[old]
        if new.any():
            text = words.text.tobytes()
            self._learn(numbers[new], [text[words.start[i] : words.end[i]].decode() for i in sample[new]])
            where = np.searchsorted(self.known, numbers)
        return where[inverse]

    def _has_special(self, column: pa.Array, words: Words) -> list[int]:
        text = words.text.tobytes()
        if not any(x in text for x in self.special):
            return []
        return [i for i, x in enumerate(column.to_pylist()) if x and any(s.decode() in x for s in self.special)]

    def _whole(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self._encode([x or "" for x in column.to_pylist()])
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.uint32)

    def _part(self, column: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            return self._whole(column)
        words = Words(column, fold=True, cut=True)
        place = self._look_up(words)
        count = self.count[place]
        total = np.concatenate([[0], np.cumsum(count)])
        lengths = np.diff(total[words.first])
        ids = np.zeros(0, np.uint32)
        if with_ids:
            ids = self.ids[np.repeat(self.at[place] - total[:-1], count) + np.arange(total[-1])]
        if special := self._has_special(column, words):
            own, _ = self._whole(column.take(pa.array(special)))
            if with_ids:
                rows = np.split(ids, np.cumsum(lengths)[:-1])
                for i in special:
                    rows[i] = self._whole(column.slice(i, 1))[1]
                ids = np.concatenate(rows)
            lengths[special] = own
        return lengths, ids

    def lengths(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text (null: none)."""
        return np.concatenate([np.zeros(0, np.int64)] + [self._part(column.slice(a, b - a), False)[0] for a, b in chunks(column)])

    def parts(self, column: pa.Array):
        """(first row, lengths, ids) for each bounded part of a column, in order."""
        for a, b in chunks(column):
            yield a, *self._part(column.slice(a, b - a), True)


def opened(path: str) -> Encoder:
    """The encoder of a file; a worker process opens each file once."""
    if path not in _opened:
        _opened[path] = Encoder(path)
    return _opened[path]
