"""The Zipf exponent against a brute-force maximisation of the same likelihood."""

from __future__ import annotations

import math

import numpy as np

from tests.oracle import duckdb_over
from wordtally.plans import corpus_sql as S
from wordtally.plans import corpus_words as Q


def brute_force_exponent(counts: list[int]) -> float:
    c = np.array(sorted(counts, reverse=True), dtype=np.float64)
    r = np.arange(1, len(c) + 1, dtype=np.float64)
    log_r = np.log(r)

    def loglik(s: float) -> float:
        return float(-s * (c * log_r).sum() - c.sum() * math.log((r ** -s).sum()))

    lo, hi = 1e-6, 10.0
    golden = (math.sqrt(5) - 1) / 2
    for _ in range(200):
        a = hi - golden * (hi - lo)
        b = lo + golden * (hi - lo)
        if loglik(a) < loglik(b):
            lo = a
        else:
            hi = b
    return (lo + hi) / 2


def test_exponent_matches_brute_force(spark, tables_small):
    counts = [c for (c,) in duckdb_over(tables_small).execute(S.CORPUS_SQL + " SELECT cnt FROM fcount").fetchall()]
    row = Q.zipf_exponent(spark, tables_small).first()
    assert row.n_words == len(counts) and row.tokens == sum(counts)
    assert math.isclose(row.exponent, brute_force_exponent(counts), rel_tol=1e-6)


def test_tail_sums_match_direct_sums():
    for s in (0.5, 1.0, 1.7):
        n = 50_000
        k = np.arange(1, n + 1, dtype=np.float64)
        h, g = Q._zipf_sums(s, n)
        assert math.isclose(h, float((k ** -s).sum()), rel_tol=1e-10)
        assert math.isclose(g, float((k ** -s * np.log(k)).sum()), rel_tol=1e-10)
