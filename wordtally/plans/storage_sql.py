"""SQL for what the writing jobs store, written for DuckDB over the same tables (used by tests)."""

from __future__ import annotations

from wordtally.plans.corpus_sql import CORPUS_SQL

RESULT_WRITE_SQL = CORPUS_SQL + """
SELECT word || chr(9) || cnt AS value FROM ecount"""

RESULT_OVERWRITE_SQL = CORPUS_SQL + """
SELECT word, cnt FROM ecount"""

EXACT_WORDCOUNT_STORE_SQL = RESULT_OVERWRITE_SQL

CORPUS_STAGE_SQL = CORPUS_SQL + """
SELECT path, line_no, value FROM rows JOIN cur USING (file_id)"""

LINE_DEDUP_SQL = """
SELECT DISTINCT file_id, line_no, value FROM text_lines"""

LINE_QUARANTINE_SQL = CORPUS_SQL + """
SELECT path, line_no, CASE WHEN value IS NULL THEN 'null' ELSE 'undecodable' END AS reason
FROM rows JOIN cur USING (file_id) WHERE value IS NULL OR strpos(value, chr(65533)) > 0"""
