"""Models learned from the words: held-out accuracy of the language labels, and the
geometry of the word vectors on small made-up text."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from wordtally.plans import embeddings as E
from wordtally.plans import language as L
from wordtally.sources.corpus import Corpus


def test_language_predictions_agree_with_labels_out_of_sample(spark, tables_small):
    preds = L.predict_languages(Corpus.from_tables(spark, tables_small)).collect()
    labelled = [r for r in preds if r.label]
    assert labelled
    agree = sum(r.label == r.pred for r in labelled) / len(labelled)
    assert agree >= 0.95
    assert all(r.tokens >= L.MIN_WORDS for r in preds)


def test_words_in_the_same_contexts_get_the_same_vector(spark):
    # Made-up sentences: 'cat' and 'dog' always sit between the same neighbours.
    lines = ["the cat sat down", "the dog sat down", "a red cat ran", "a red dog ran"] * 6
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    vectors = {r.word: r.vector for r in E.embed(E.line_words(df), min_count=5).collect()}
    assert {"cat", "dog", "sat", "the"} <= set(vectors)
    dot = sum(x * y for x, y in zip(vectors["cat"], vectors["dog"]))
    assert math.isclose(dot, 1.0, rel_tol=1e-9)
    for v in vectors.values():
        assert math.isclose(math.sqrt(sum(x * x for x in v)), 1.0, rel_tol=1e-9) or not any(v)
    assert sum(x * y for x, y in zip(vectors["cat"], vectors["the"])) < 0.99


def test_neighbours_are_written_once_for_both_orders(spark):
    df = spark.createDataFrame([("a b a a",), ("b a",)], "line string")
    counts = E.neighbour_counts(E.line_words(df))
    assert sorted(tuple(r) for r in counts.collect()) == [("a", "a", 4), ("a", "b", 4), ("b", "a", 4)]
    assert "Aggregate" not in counts._jdf.queryExecution().optimizedPlan().toString()


def _made_up_files(spark, themes, n):
    """Files of words drawn from a few themes, and words that all share."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = Counter(f"{themes[i % len(themes)]}{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(40, 200)))
        words.update(f"all{rng.randrange(20)}" for _ in range(40))
        rows += [(i, w, c) for w, c in words.items()]
    return spark.createDataFrame(rows, "file_id long, word string, cnt long")


def test_label_audit_lists_exactly_the_disagreements(spark, tables_small):
    corpus_preds = L.predict_languages(Corpus.from_tables(spark, tables_small)).collect()
    want = {(r.file_id, r.label, r.pred) for r in corpus_preds if r.label and r.label != r.pred}
    got = {(r.file_id, r.label, r.pred) for r in L.label_audit(spark, tables_small).collect()}
    assert got == want
    assert len(got) <= 0.05 * sum(1 for r in corpus_preds if r.label)
