"""Line and token views, and the documents word counts, against their SQL statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from wordtally.plans import corpus_sql as S
from wordtally.plans import tokens as Q

CASES = [
    ("line_scan", S.LINE_SCAN_SQL),
    ("space_tokens", S.SPACE_TOKENS_SQL),
    ("whitespace_tokens", S.WHITESPACE_TOKENS_SQL),
    ("blank_token_filter", S.BLANK_TOKEN_FILTER_SQL),
    ("folded_tokens", S.FOLDED_TOKENS_SQL),
    ("token_pairs", S.TOKEN_PAIRS_SQL),
    ("cell_lines", S.CELL_LINES_SQL),
    ("documents_wordcount_folded", S.DOCUMENTS_WORDCOUNT_FOLDED_SQL),
    ("documents_wordcount_exact", S.DOCUMENTS_WORDCOUNT_EXACT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, name, sql, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    assert_same_rows(getattr(Q, name)(spark, tables), duckdb_over(tables), sql)


def test_documents_exact_is_in_key_order(spark, tables_tiny):
    words = [r.word for r in Q.documents_wordcount_exact(spark, tables_tiny).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
