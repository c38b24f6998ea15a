"""Ranked search, against SQL over the tables and a plain version on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from wordtally.plans import search


@pytest.mark.parametrize("which", ["small", "odd"])
def test_search_matches_sql(spark, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    assert_same_rows(search.document_search(spark, tables), duckdb_over(tables), search.DOCUMENT_SEARCH_SQL, digits=5)


def _plain(texts, requests, k):
    held = {d: Counter(t.lower().split()) for d, t in texts if t is not None}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    spread = Counter(w for c in held.values() for w in c)
    for item, text in requests:
        scores = []
        for doc, c in held.items():
            shared = set((text or "").lower().split()) & set(c)
            if shared:
                length = 0.3 + 0.9 * sum(c.values()) / mean
                score = sum(math.log(1 + (len(held) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * c[w] / (c[w] + length) for w in shared)
                scores.append((-round(score, 6), doc))
        for place, (score, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, place, doc, pytest.approx(-score, abs=2e-6)


@pytest.mark.parametrize("k", [1, 3, 40])
def test_common_words_and_ties_lose_no_result(spark, k):
    rng = random.Random(k)
    # the first words are in nearly every text, the last ones in very few
    word = lambda: f"W{min(int(rng.paretovariate(0.5)), 400)}"
    texts = [(d, " ".join(word() for _ in range(rng.randrange(1, 60)))) for d in range(400)]
    texts += [(1000 + d, t) for d, t in texts[:150]] + [(2000, None), (2001, ""), (2002, " \t "), (2003, "w1 " * 3000)]
    requests = [(i, " ".join(word() for _ in range(rng.randrange(1, 25)))) for i in range(30)] + [(50, "w1"), (51, "unheard"), (52, None), (53, "")]
    found = search.search(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(requests, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == list(_plain(texts, requests, k))


def test_tasks_hold_no_more_scores_when_documents_grow(spark, monkeypatch):
    monkeypatch.setattr(search, "PAIRS", 100)
    texts = spark.range(1000).selectExpr("id AS doc_id", "concat('all w', id % 50) AS text")
    requests = spark.createDataFrame([(i, f"all w{i}") for i in range(5)], "item_id long, text string")
    assert search._parts(requests, 2000) - search._parts(requests, 1000) == 50
    found = search.search(texts, requests, 3)
    assert sorted((r.item_id, r.position, r.doc_id) for r in found.collect()) == [(i, p + 1, i + 50 * p) for i in range(5) for p in range(3)]
    # scores meet what they have to reach where they are
    assert "BroadcastHashJoin [item_id" in found._jdf.queryExecution().executedPlan().toString()


def test_nothing_to_search(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search.search(none, one).collect() == []
    assert search.search(one.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).collect() == []
