"""The two word-count jobs on small hand-made inputs, including the odd ones that tell
them apart: tabs, form feeds, no-break spaces, special casing, nulls and empty input."""

from __future__ import annotations

import os

import pytest
from wordtally.plans import jobs

# (name, cells, folded result in order, exact result in order)
CASES = [
    ("case", ["Sol sol SOL luna"], [("sol", 3), ("luna", 1)], [("SOL", 1), ("Sol", 1), ("luna", 1), ("sol", 1)]),
    (
        "punctuation",
        ["mar mar. «mar» [7] mar"],
        [("mar", 2), ("[7]", 1), ("mar.", 1), ("«mar»", 1)],
        [("[7]", 1), ("mar", 2), ("mar.", 1), ("«mar»", 1)],
    ),
    ("spaces", ["  b  a b ", "", "   "], [("b", 2), ("a", 1)], [("a", 1), ("b", 2)]),
    (
        "tab_and_form_feed",
        ["a\tb \t a\fb a\t"],
        [("a\t", 1), ("a\tb", 1), ("a\fb", 1)],
        [("a", 3), ("b", 2)],
    ),
    (
        "other_whitespace",
        ["\u00a0 \u000b \u001c x\u00a0y"],
        [("x\u00a0y", 1)],
        [("\u000b", 1), ("\u001c", 1), ("x\u00a0y", 1), ("\u00a0", 1)],
    ),
    ("line_breaks", ["a\nb\r\na\rb\n"], [("a", 2), ("b", 2)], [("a", 2), ("b", 2)]),
    (
        "accents",
        ["ÁRBOL árbol arbol Straße"],
        [("árbol", 2), ("arbol", 1), ("straße", 1)],
        [("Straße", 1), ("arbol", 1), ("ÁRBOL", 1), ("árbol", 1)],
    ),
    ("special_casing", ["İ ΟΣ"], [("i̇", 1), ("ος", 1)], [("İ", 1), ("ΟΣ", 1)]),
    ("utf8_byte_order", ["😀 ～ z"], [("z", 1), ("～", 1), ("😀", 1)], [("z", 1), ("～", 1), ("😀", 1)]),
    ("null_cell", [None, "a"], [("a", 1)], [("a", 1)]),
    ("empty", [], [], []),
]


@pytest.mark.parametrize("name,cells,folded,exact", CASES, ids=[c[0] for c in CASES])
def test_both_jobs(spark, name, cells, folded, exact):
    df = spark.createDataFrame([(c,) for c in cells], "text string")
    assert [(r.word, r.cnt) for r in jobs.wordcount_folded(df, "text").collect()] == folded
    assert [(r.word, r.cnt) for r in jobs.wordcount_exact(df, "text").collect()] == exact


def test_report_lines(spark):
    long_word = "x" * 33
    df = spark.createDataFrame([("sol sol sol " + long_word,)], "text string")
    assert [r.report for r in jobs.folded_report(df, "text").collect()] == [
        "sol" + "." * 27 + " 3",
        long_word + " 1",
    ]


def test_counts_above_32_bits(spark):
    a = spark.createDataFrame([("k", 2_147_483_647)], "word string, cnt bigint")
    b = spark.createDataFrame([("k", 1)], "word string, cnt bigint")
    assert jobs.merge_counts(a, b).collect()[0].cnt == 2_147_483_648


def test_tail_by_key(spark):
    from wordtally.operators import counts as C

    df = spark.createDataFrame([(f"w{i:02d}", i) for i in range(25)], "word string, cnt bigint")
    assert [r.word for r in C.tail_by_key(df).orderBy("pos").collect()] == [f"w{i:02d}" for i in range(5, 25)]
    few = spark.createDataFrame([("b", 1), ("a", 2)], "word string, cnt bigint")
    assert [(r.pos, r.word) for r in C.tail_by_key(few).orderBy("pos").collect()] == [(1, "a"), (2, "b")]
