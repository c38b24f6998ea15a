"""Estimates checked against exact answers computed by DuckDB, within their stated bounds."""

from __future__ import annotations

import math

from tests.oracle import duckdb_over
from wordtally.plans import corpus_sql as S
from wordtally.plans import estimates as E


def test_vocabulary_size_within_two_percent(spark, tables_small):
    con = duckdb_over(tables_small)
    folded, exact = con.execute(S.CORPUS_SQL + " SELECT (SELECT count(*) FROM fcount), (SELECT count(*) FROM ecount)").fetchone()
    row = E.approx_vocabulary_size(spark, tables_small).first()
    assert abs(row.folded_words - folded) <= 0.02 * folded
    assert abs(row.exact_words - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, tables_small):
    con = duckdb_over(tables_small)
    truth = dict(con.execute(S.CORPUS_SQL + " SELECT word, cnt FROM fcount").fetchall())
    total = sum(truth.values())
    got = {r.word: r.est_cnt for r in E.approx_heavy_hitters(spark, tables_small).collect()}
    for w, c in truth.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert truth[w] >= 0.0005 * total
        assert abs(est - truth[w]) <= 0.0005 * total


def test_line_length_quantiles_rank_error(spark, tables_small):
    con = duckdb_over(tables_small)
    lengths = sorted(x for (x,) in con.execute(S.CORPUS_SQL + " SELECT length(line) FROM lines").fetchall())
    n = len(lengths)
    for r in E.approx_line_length_quantiles(spark, tables_small).collect():
        target = math.ceil(r.q * n)
        lo = sum(1 for x in lengths if x < r.length) + 1
        hi = sum(1 for x in lengths if x <= r.length)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n, (r, lo, hi, target)


def test_sampled_wordcount_within_five_sigma_for_top_words(spark, tables_small):
    # The bound is a normal approximation; it holds for frequent words. A word seen once
    # that falls in a sampled line is estimated at 100 whatever the method, so rare words
    # are not held to it.
    con = duckdb_over(tables_small)
    per_line = con.execute(
        S.CORPUS_SQL
        + " SELECT word, sum(c) AS t, sum(c * c) FROM (SELECT file_id, line_no, word, count(*) c FROM ftok GROUP BY ALL)"
        + " GROUP BY word ORDER BY t DESC, word LIMIT 100"
    ).fetchall()
    got = {r.word: r.est_cnt for r in E.sampled_wordcount(spark, tables_small).collect()}
    for word, c, s2 in per_line:
        est = got.get(word, 0)
        assert abs(est - c) <= 5 * math.sqrt(s2 / 0.01) + 1e-9, (word, est, c)
