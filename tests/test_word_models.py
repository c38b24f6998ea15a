"""Spelling corrections and next words, against plain versions on small made-up words."""

from __future__ import annotations

import random

import pytest
from wordtally.plans import spelling


def _slips(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
    return (out | {a + x + b for a, b in cut for x in letters} | {a + x + b[1:] for a, b in cut if b for x in letters}) - {word}


def test_corrections_are_the_most_frequent_words_one_slip_away(spark):
    rng, letters = random.Random(3), "abó𝒳"
    counts = {"".join(rng.choice(letters) for _ in range(rng.randrange(4, 8))): rng.choice([1, 2, 3, 10, 20, 30, 300]) for _ in range(1500)}
    wanted = set()
    for word, cnt in counts.items():
        near = [(-counts[w], w.encode(), w) for w in _slips(word, letters) if len(w) > 4 and counts.get(w, 0) >= 10 * cnt]
        if near and len(word) > 4:
            wanted.add((word, cnt, min(near)[2], -min(near)[0]))
    odd = [(None, 5), ("", 5), ("hous3", 1), ("house", 90), ("hou-se", 1), ("house\n", 1), ("huose", 9), ("hose", 1), ("houses", 10)]
    found = spelling.corrections(spark.createDataFrame([*counts.items(), *odd], "word string, cnt long")).collect()
    assert len(wanted) > 300 and {tuple(r) for r in found} == wanted | {("huose", 9, "house", 90)}
    assert len(found) == len(wanted) + 1


def test_corrections_in_the_corpus(spark, tables_tiny):
    found = spelling.spelling_corrections(spark, tables_tiny).collect()
    assert found and all(r.correction_cnt >= 10 * r.cnt and r.correction in _slips(r.word, set(r.correction)) for r in found)
