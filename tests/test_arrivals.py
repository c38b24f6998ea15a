"""Arrival-order jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from wordtally.plans import arrivals as A
from wordtally.plans import arrivals_sql as S

CASES = [
    ("windowed_wordcount", S.WINDOWED_WORDCOUNT_SQL),
    ("late_files", S.LATE_FILES_SQL),
    ("window_top_words", S.WINDOW_TOP_WORDS_SQL),
    ("trending_words", S.TRENDING_WORDS_SQL),
    ("new_words_stream", S.NEW_WORDS_STREAM_SQL),
    ("version_word_diff", S.VERSION_WORD_DIFF_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, name, sql, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    assert_same_rows(getattr(A, name)(spark, tables), duckdb_over(tables), sql)


def test_max_before_matches_brute_force(spark):
    from wordtally.operators.ordered import max_before

    rows = [(k % 37, (k * 7919) % 101) for k in range(400)] + [(5, None), (200, None)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    got = {r.k: r.m for r in max_before(df, "k", "v", "m").collect()}
    keys = sorted({k for k, _ in rows})
    for k in keys:
        earlier = [v for kk, v in rows if kk < k and v is not None]
        assert got[k] == (max(earlier) if earlier else None)
