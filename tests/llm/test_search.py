"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest

from wordtally.llm import search as S
from wordtally.llm.words import NON_ALNUM, Words, pieces

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _ranked(docs, items, top=20):
    split = [(d, _terms(t)) for d, t in docs]
    n_docs, n_terms = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    found = set()
    for item, text in items:
        scored = []
        for doc, terms in split:
            score = 0
            m = 75 + 25 * len(terms) * n_docs // n_terms if n_terms else 0
            for term in _terms(text):
                df, tf = sum(1 for _, t in split if term in t), terms.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 12 * m)) if tf else 0
            if score > 0:
                scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_results_equal_plain_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(S, "BLOCK_DOCUMENTS", block)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["é", "A", "a", "b", "7", "ß"]) for _ in range(1 + int(rng.expovariate(1))))
    text = lambda n: "".join(word() + rng.choice([" ", "\n", "-", "  ", "..."]) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(150)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "... --")]  # ties beyond the cut
    rng.shuffle(docs)
    items = [(i, text(rng.randrange(1, 90))) for i in range(12)] + [(50, None), (51, "zz zzz"), (52, docs[3][1] or "a a b")]
    rows = [(i, t, "x", 1) for i, t in docs]
    found = S.search(spark.createDataFrame(rows, "doc_id long, text string, item_id string, score long").repartition(3),
                     spark.createDataFrame(items + items[:2], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _ranked(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert S.search(none, items).count() == 0
    assert S.search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.where("item_id = 2")).count() == 0


def test_long_texts_are_cut_between_words():
    texts = pa.array(["ab cd " * 9, None, "x" * 70, "", "é" * 30 + " end"])
    for limit in (5, 16, 1000):
        seen = {}
        for rows, part in pieces(texts, NON_ALNUM, limit):
            words = Words(part, True, NON_ALNUM)
            for row, number in zip(rows[words.row].tolist(), words.number.tolist(), strict=True):
                seen.setdefault(row, []).append(number)
        whole = Words(texts, True, NON_ALNUM)
        assert [n for row in sorted(seen) for n in seen[row]] == whole.number.tolist()
        assert [row for row in sorted(seen) for _ in seen[row]] == whole.row.tolist()
