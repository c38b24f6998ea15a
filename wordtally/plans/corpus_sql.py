"""SQL for the corpus rules, written for DuckDB over the same tables.

The library computes with Spark; these statements restate what each job returns in plain
SQL so tests can check the Spark plans against an independent engine. DuckDB's ``lower``
does not apply the two context rules of full Unicode lower-casing that Spark applies
('İ' to 'i' + U+0307, and a word-final capital sigma to 'ς'), so ``fold_sql`` spells them
out before lower-casing.
"""

from __future__ import annotations


def fold_sql(x: str) -> str:
    """Full Unicode lower-casing of ``x`` in DuckDB SQL."""
    return (
        "lower(regexp_replace(replace(" + x + ", 'İ', 'i' || chr(775)), "
        r"'(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))"
    )


# Whitespace for the blank-token test (same set as wordtally.functions.text.NON_BLANK).
NON_BLANK_SQL = (
    r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Current visible versions (cur), their unique rows (rows), lines (lines), folded words
# (ftok) and exact words (etok). Statements append further CTEs or a final SELECT.
CORPUS_SQL = (
    r"""
WITH cur AS (
  SELECT file_id, path, lang, written_at, staged_at FROM corpus_files
  WHERE NOT regexp_matches(path, '(^|/)[_.]')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY staged_at DESC, file_id DESC) = 1),
rows AS (SELECT DISTINCT t.file_id, t.line_no, t.value FROM text_lines t SEMI JOIN cur USING (file_id)),
lines AS (
  SELECT file_id, line_no, unnest(regexp_split_to_array(
    CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END,
    '\r\n|\r|\n')) AS line
  FROM rows WHERE value IS NOT NULL),
ftok AS (
  SELECT file_id, line_no, """
    + fold_sql("token")
    + r""" AS word
  FROM (SELECT file_id, line_no, unnest(string_split(line, ' ')) AS token FROM lines)
  WHERE regexp_matches(token, '"""
    + NON_BLANK_SQL
    + r"""')),
etok AS (SELECT file_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines),
fcount AS (SELECT word, count(*) AS cnt FROM ftok GROUP BY word),
ecount AS (SELECT word, count(*) AS cnt FROM etok GROUP BY word)
"""
)

FILE_WORDCOUNT_SQL = CORPUS_SQL + """
SELECT path, word, count(*) AS cnt FROM etok JOIN cur USING (file_id) GROUP BY path, word"""

LANGUAGE_WORDCOUNT_SQL = CORPUS_SQL + """
SELECT lower(trim(lang)) AS lang, word, count(*) AS cnt FROM ftok JOIN cur USING (file_id) GROUP BY ALL"""

FOLDER_WORDCOUNT_SQL = CORPUS_SQL + """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, word, count(*) AS cnt
FROM ftok JOIN cur USING (file_id) GROUP BY ALL"""

DAILY_WORDCOUNT_SQL = CORPUS_SQL + """
SELECT CAST(staged_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS cnt
FROM ftok JOIN cur USING (file_id) GROUP BY ALL"""

TOP_WORDS_PER_LANGUAGE_SQL = CORPUS_SQL + """
, lc AS (SELECT lower(trim(lang)) AS lang, word, count(*) AS cnt FROM ftok JOIN cur USING (file_id) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS rank, word, cnt
FROM lc QUALIFY rank <= 20"""

TOP_WORDS_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM fcount QUALIFY rank <= 100"""

FREQUENCY_RANK_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM fcount"""

KEY_ORDER_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt FROM ecount"""

KEY_TAIL_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt
FROM (SELECT * FROM ecount ORDER BY word DESC LIMIT 20)"""

REPORT_LINES_SQL = CORPUS_SQL + """
SELECT word, word || repeat('.', greatest(30 - length(word), 0)) || ' ' || cnt AS report FROM fcount"""

FOLDED_WORDCOUNT_REPORT_SQL = CORPUS_SQL + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS position,
       word || repeat('.', greatest(30 - length(word), 0)) || ' ' || cnt AS report
FROM fcount"""

HAPAX_WORDS_SQL = CORPUS_SQL + """
SELECT word, any_value(path) AS path, any_value(line_no) AS line_no
FROM ftok JOIN cur USING (file_id) GROUP BY word HAVING count(*) = 1"""

LONG_WORDS_SQL = CORPUS_SQL + """
SELECT word, length(word) AS length, cnt FROM fcount WHERE length(word) > 30"""

WORD_LENGTH_HISTOGRAM_SQL = CORPUS_SQL + """
SELECT length(word) AS length, count(*) AS words, sum(cnt) AS tokens FROM fcount GROUP BY 1"""

CASE_VARIANTS_SQL = CORPUS_SQL + """
, sp AS (SELECT word AS token, """ + fold_sql("word") + """ AS word, count(*) AS cnt FROM etok GROUP BY 1)
SELECT word, count(*) AS spellings, sum(cnt) AS cnt, (list(token ORDER BY cnt DESC, token))[1] AS top_spelling
FROM sp GROUP BY word HAVING count(*) >= 2"""

JOB_DIVERGENCE_SQL = CORPUS_SQL + """
, ex AS (SELECT """ + fold_sql("word") + """ AS word, count(*) AS cnt FROM etok GROUP BY 1)
SELECT word, coalesce(f.cnt, 0) AS folded_cnt, coalesce(ex.cnt, 0) AS exact_cnt
FROM fcount f FULL OUTER JOIN ex USING (word)
WHERE coalesce(f.cnt, 0) <> coalesce(ex.cnt, 0)"""

BIGRAM_COUNTS_SQL = CORPUS_SQL + r"""
, lw AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM lines),
ix AS (SELECT w, unnest(range(1, len(w))) AS i FROM lw)
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS cnt FROM ix GROUP BY ALL"""

FILE_TOP_WORD_SQL = CORPUS_SQL + """
, fw AS (SELECT file_id, word, count(*) AS cnt FROM ftok GROUP BY ALL)
SELECT path, word, cnt, sum(cnt) OVER (PARTITION BY file_id) AS tokens
FROM fw JOIN cur USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY cnt DESC, word) = 1"""

FILE_TEXT_STATS_SQL = CORPUS_SQL + r"""
SELECT path, count(*) AS lines,
       sum(CASE WHEN value IS NULL THEN 0 ELSE len(regexp_extract_all(value, '[^ \t\n\r\f]+')) END) AS words,
       coalesce(sum(length(value)), 0) AS chars
FROM rows JOIN cur USING (file_id) GROUP BY path"""

DOCUMENT_FREQUENCY_SQL = CORPUS_SQL + """
SELECT word, count(DISTINCT file_id) AS n_files, count(*) AS cnt FROM ftok GROUP BY word"""

TF_IDF_SQL = CORPUS_SQL + """
, fw AS (SELECT file_id, word, count(*) AS cnt FROM ftok GROUP BY ALL),
ft AS (SELECT file_id, sum(cnt) AS total FROM fw GROUP BY 1),
dfw AS (SELECT word, count(*) AS n_files FROM fw GROUP BY 1),
n AS (SELECT count(*) AS n FROM ft)
SELECT path, word, cnt / total AS tf, ln(n.n / n_files) AS idf, (cnt / total) * ln(n.n / n_files) AS tf_idf
FROM fw JOIN ft USING (file_id) JOIN dfw USING (word) JOIN cur USING (file_id), n"""

INVERTED_INDEX_SQL = CORPUS_SQL + """
, p AS (SELECT word, path, line_no, count(*) AS c FROM ftok JOIN cur USING (file_id) GROUP BY ALL)
SELECT word, count(*) AS n_lines,
       list(struct_pack(path := path, line_no := line_no) ORDER BY path, line_no) AS postings,
       sum(c) AS cnt
FROM p GROUP BY word"""

CORPUS_TOTALS_SQL = CORPUS_SQL + """
SELECT (SELECT count(*) FROM cur) AS files, (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM ftok) AS folded_tokens, (SELECT count(*) FROM fcount) AS folded_words,
       (SELECT count(*) FROM etok) AS exact_tokens, (SELECT count(*) FROM ecount) AS exact_words"""

ZIPF_FIT_SQL = CORPUS_SQL + """
, r AS (SELECT ln(row_number() OVER (ORDER BY cnt DESC, word)) AS x, ln(cnt) AS y FROM fcount)
SELECT count(*) AS n_words,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM r"""

LINE_SCAN_SQL = CORPUS_SQL + """
SELECT line AS value FROM lines"""

SPACE_TOKENS_SQL = CORPUS_SQL + """
SELECT unnest(string_split(line, ' ')) AS token FROM lines"""

WHITESPACE_TOKENS_SQL = CORPUS_SQL + """
SELECT word AS token FROM etok"""

BLANK_TOKEN_FILTER_SQL = CORPUS_SQL + """
SELECT token FROM (SELECT unnest(string_split(line, ' ')) AS token FROM lines)
WHERE regexp_matches(token, '""" + NON_BLANK_SQL + """')"""

FOLDED_TOKENS_SQL = CORPUS_SQL + """
SELECT word AS token, """ + fold_sql("word") + """ AS word FROM etok"""

TOKEN_PAIRS_SQL = CORPUS_SQL + """
SELECT word, CAST(1 AS BIGINT) AS cnt FROM etok"""

# The shared documents table: every row once, null text gives nothing.
DOCUMENT_LINES_SQL = r"""
WITH dl AS (
  SELECT doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE text IS NOT NULL)
"""

CELL_LINES_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(regexp_split_to_array(text, '\r\n|\r|\n'), 1) AS BIGINT) AS line_no,
       unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line
FROM documents WHERE text IS NOT NULL"""

DOCUMENTS_WORDCOUNT_FOLDED_SQL = DOCUMENT_LINES_SQL + """
, f AS (
  SELECT """ + fold_sql("token") + """ AS word, count(*) AS cnt
  FROM (SELECT unnest(string_split(line, ' ')) AS token FROM dl)
  WHERE regexp_matches(token, '""" + NON_BLANK_SQL + """') GROUP BY 1)
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM f"""

DOCUMENTS_WORDCOUNT_EXACT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""

COLLOCATIONS_SQL = CORPUS_SQL + r"""
, words AS (
  SELECT list_transform(list_filter(string_split(line, ' '), lambda t: regexp_matches(t, '""" + NON_BLANK_SQL + r"""')),
    lambda t: """ + fold_sql("t") + r""") AS w
  FROM lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM words WHERE len(w) > 1),
counted AS (SELECT p[1] AS first, p[2] AS second, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
cells AS (
  SELECT first, second, n, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS c,
         sum(n) OVER () AS t
  FROM counted)
SELECT first, second, n::BIGINT AS cnt, 2 * (
    n * ln(n * t / (r * c))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
    + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END) AS score
FROM cells WHERE n >= 5 AND n > r * c / t AND score >= 10.83"""
