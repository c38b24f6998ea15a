"""SQL for the resumable exact count, written for DuckDB over the same tables (used by
tests): the exact counts of the current corpus."""

from __future__ import annotations

from wordtally.plans.corpus_sql import CORPUS_SQL

WORDCOUNT_RESUME_SQL = CORPUS_SQL + """
SELECT word, cnt FROM ecount"""
