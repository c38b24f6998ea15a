"""Operators that relate documents to each other, against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wordtally.llm import decontamination, language_id, packing, sharding
from wordtally.llm.token_counts import tokenizer_path


def _text(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def _groups(texts):
    sets = {}
    for key, text in texts:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if group[a] > group[b] and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_edited_test_items_are_found_and_short_phrases_are_not(spark):
    rng = random.Random(7)
    items = [(i, " ".join(_text(rng, 30))) for i in range(10)]
    around = lambda words: " ".join(_text(rng, 50) + words + _text(rng, 50))
    docs = [(i, around(_edited(rng, text.upper().split(), 4))) for i, text in items]
    docs += [(100 + i, around(text.split()[5:11])) for i, text in items] + [(200, None), (201, ""), (None, items[0][1])]
    found = decontamination.find_copies(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


def test_three_words_left_in_a_row_are_enough(spark):
    words = _text(random.Random(8), 30)
    edited = " ".join(f"e{i}" if i % 4 == 0 else word for i, word in enumerate(words, 1))
    docs = spark.createDataFrame([(1, edited)], "doc_id long, text string")
    found = decontamination.find_copies(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert [r.score for r in found] == [19.5 / 30]


@pytest.mark.parametrize("rare", [decontamination.RARE, 0.02])
def test_copies_that_a_full_alignment_finds(spark, rare):
    rng = random.Random(11)
    common = [f"c{i}" for i in range(30)]  # few words that recur in all texts, as in real prose
    prose = lambda n: [rng.choice(common) if rng.random() < 0.6 else f"w{rng.randrange(3000)}" for _ in range(n)]

    def changed(words):
        share, out = rng.choice([0, 0.05, 0.1, 0.2]), []
        for word in words:
            kind = rng.random() / share if share else 9
            out += [word] if kind > 1 else [f"e{rng.randrange(999)}"] if kind > 0.5 else [word, "added"] if kind > 0.25 else []
        return out

    items = [prose(rng.choice([3, 5, 8, 14, 30, 60])) for _ in range(40)]
    docs = [prose(40) + changed(items[i % 40]) + prose(40) for i in range(160)] + [prose(100) for _ in range(60)]
    number = {}
    coded = lambda words: np.array([number.setdefault(w, len(number)) for w in words])
    coded_items, wanted = [coded(item) for item in items], set()
    for d, doc in enumerate(map(coded, docs)):
        wanted |= {(d, i) for i, item in enumerate(coded_items) if decontamination.align(item, doc)[0] >= decontamination.least_score(len(item))}
    frame = lambda texts, key: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{key} long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_copies(frame(docs, "doc_id"), frame(items, "item_id"), rare).collect()}
    assert found <= wanted and len(found) >= 0.97 * len(wanted) > 100


def test_no_documents_or_items_give_no_copies(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item string, seed int")
    some = spark.createDataFrame([(1, "a b c d e f g h", 5, 6)], "item_id long, text string, size int, n int")
    docs = some.select(some.item_id.alias("doc_id"), "text", some["size"].alias("item"), some.n.alias("seed"))
    assert decontamination.find_copies(none, some).count() == 0
    assert decontamination.find_copies(docs, some.limit(0)).count() == 0
    assert [(r.doc_id, r.item_id, r.score) for r in decontamination.find_copies(docs, some).collect()] == [(1, 1, 1.0)]


def test_sequences_are_full_and_gapless(spark):
    rng = random.Random(3)
    docs = [(i, " ".join("a" for _ in range(rng.randrange(90)))) for i in range(200)] + [(900, None), (900, None), (901, "a " * 130)]
    found = packing.pack(spark.createDataFrame(docs, "doc_id long, text string"), tokenizer_path(), size=64).collect()
    assert sum(r.length for r in found) == sum(len((t or "").split()) + 1 for _, t in docs)
    by = {}
    for r in found:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by) == -(-sum(r.length for r in found) // 64)
    assert packing.fullest({5: 1, 4: 2, 3: 9}, 8) in ({5: 1, 3: 1}, {4: 2})


def test_only_buckets_over_the_limit_split(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(2000)] + [(5000, "y" * 9000), (None, None)], "doc_id long, text string")
    found = sharding.shard(docs, 4000).collect()
    held = {}
    for r in found:
        held[r.shard] = held.get(r.shard, 0) + r.n_bytes
    assert len(found) == 2002 and sorted(b for b in held.values() if b > 4000) == [9000]
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert all(sum(n for s, n in held.items() if s.startswith(name[:-1])) > 4000 for name in names if name)


def test_languages_of_held_out_documents(spark, tables_small):
    docs = language_id.documents(spark, tables_small)
    found = language_id.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = language_id.predict(spark.createDataFrame([(1, None), (2, "12 %")], "doc_id int, text string"), {}, ["doc_id"])
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
