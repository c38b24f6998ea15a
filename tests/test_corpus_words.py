"""Corpus word-count jobs against their SQL statements (DuckDB) at the small scale."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from wordtally.plans import corpus_sql as S
from wordtally.plans import corpus_words as Q

CASES = [
    ("file_wordcount", S.FILE_WORDCOUNT_SQL),
    ("language_wordcount", S.LANGUAGE_WORDCOUNT_SQL),
    ("folder_wordcount", S.FOLDER_WORDCOUNT_SQL),
    ("daily_wordcount", S.DAILY_WORDCOUNT_SQL),
    ("top_words_per_language", S.TOP_WORDS_PER_LANGUAGE_SQL),
    ("top_words", S.TOP_WORDS_SQL),
    ("frequency_rank", S.FREQUENCY_RANK_SQL),
    ("key_order", S.KEY_ORDER_SQL),
    ("key_tail", S.KEY_TAIL_SQL),
    ("report_lines", S.REPORT_LINES_SQL),
    ("folded_wordcount_report", S.FOLDED_WORDCOUNT_REPORT_SQL),
    ("hapax_words", S.HAPAX_WORDS_SQL),
    ("long_words", S.LONG_WORDS_SQL),
    ("word_length_histogram", S.WORD_LENGTH_HISTOGRAM_SQL),
    ("case_variants", S.CASE_VARIANTS_SQL),
    ("job_divergence", S.JOB_DIVERGENCE_SQL),
    ("bigram_counts", S.BIGRAM_COUNTS_SQL),
    ("collocations", S.COLLOCATIONS_SQL),
    ("file_top_word", S.FILE_TOP_WORD_SQL),
    ("file_text_stats", S.FILE_TEXT_STATS_SQL),
    ("document_frequency", S.DOCUMENT_FREQUENCY_SQL),
    ("tf_idf", S.TF_IDF_SQL),
    ("inverted_index", S.INVERTED_INDEX_SQL),
    ("corpus_totals", S.CORPUS_TOTALS_SQL),
    ("zipf_fit", S.ZIPF_FIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, name, sql, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    con = duckdb_over(tables)
    assert_same_rows(getattr(Q, name)(spark, tables), con, sql)


def test_bonds_of_made_up_phrases(spark):
    rows = [["new", "york"]] * 9 + [["york", "new"], ["a", "b"], ["a"], []] + [["only", "pair", "only"]] * 3
    for lines in (rows, [["x", "y"]] * 7, [["x", "x", "x"]] * 7, [["a"]], [["p", "q"]] * 6 + [["p", "r"]] * 40 + [["s", "q"]] * 40):
        pairs = Counter(p for line in lines for p in zip(line, line[1:]))
        total = sum(pairs.values())
        wanted = {}
        for (first, second), n in pairs.items():
            row = sum(c for (a, _), c in pairs.items() if a == first)
            column = sum(c for (_, b), c in pairs.items() if b == second)
            score = 0
            for seen, expected in ((n, row * column), (row - n, row * (total - column)), (column - n, (total - row) * column),
                                   (total - row - column + n, (total - row) * (total - column))):
                score += 2 * seen * math.log(seen * total / expected) if seen else 0
            if n >= 5 and n > row * column / total and score >= 10.83:
                wanted[first, second] = (n, pytest.approx(score))
        found = Q.set_phrases(spark.createDataFrame([(line,) for line in lines], "w array<string>"))
        assert {(r.first, r.second): (r.cnt, r.score) for r in found.collect()} == wanted
