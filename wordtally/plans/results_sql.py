"""SQL for the stored-result jobs, written for DuckDB over the same tables (used by tests)."""

from __future__ import annotations

from wordtally.plans.corpus_sql import CORPUS_SQL, NON_BLANK_SQL, fold_sql

# Live run per output folder (live), unique stored lines read back (kv).
STORED_SQL = r"""
live AS (
  SELECT * FROM count_runs WHERE status = 'succeeded'
  QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY started_at DESC, run_id DESC) = 1),
sl AS (SELECT DISTINCT run_id, part_file, line_no, value FROM result_lines),
cr AS (SELECT *, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line FROM sl),
kv0 AS (
  SELECT *, CASE WHEN strpos(line, chr(9)) > 0 THEN regexp_extract(line, '(?s)^(.*)\t', 1) END AS word,
         regexp_extract(line, '([^\t]*)$', 1) AS cnt_text
  FROM cr),
kv AS (
  SELECT *, (word IS NOT NULL AND length(word) > 0 AND regexp_matches(cnt_text, '^-?[0-9]{1,18}$')) AS valid,
         CASE WHEN word IS NOT NULL AND length(word) > 0 AND regexp_matches(cnt_text, '^-?[0-9]{1,18}$')
              THEN CAST(cnt_text AS BIGINT) END AS cnt
  FROM kv0)
"""

COUNT_MERGE_SQL = "WITH " + STORED_SQL + """
SELECT mode, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM kv JOIN live USING (run_id) WHERE valid GROUP BY ALL"""

RESULT_TAIL_SQL = "WITH " + STORED_SQL + """
, last AS (
  SELECT output_path, part_file, line_no, value FROM sl JOIN live USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY part_file DESC, line_no DESC) <= 20)
SELECT output_path, row_number() OVER (PARTITION BY output_path ORDER BY part_file, line_no) AS pos, value FROM last"""

STORED_RESULT_LOAD_SQL = "WITH " + STORED_SQL + """
SELECT output_path, mode, part_file, line_no, word, cnt FROM kv JOIN live USING (run_id) WHERE valid"""

RESULT_QUARANTINE_SQL = "WITH " + STORED_SQL + """
, r AS (
  SELECT run_id, part_file, line_no,
    CASE WHEN run_id NOT IN (SELECT run_id FROM count_runs) THEN 'orphan'
         WHEN line = '' THEN 'empty'
         WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
         WHEN length(word) = 0 THEN 'no_word'
         WHEN NOT regexp_matches(cnt_text, '^-?[0-9]{1,18}$') THEN 'bad_count'
         WHEN cnt < 0 THEN 'negative' END AS reason
  FROM kv)
SELECT * FROM r WHERE reason IS NOT NULL"""

RUN_OUTCOMES_SQL = """
SELECT output_path, count(*) AS runs,
       count(*) FILTER (WHERE status IS NULL OR status <> 'succeeded') AS stopped,
       arg_max(run_id, (started_at, run_id)) FILTER (WHERE status = 'succeeded') AS live_run_id,
       arg_max(status, (started_at, run_id)) AS last_status,
       coalesce(arg_max(status, (started_at, run_id)) <> 'succeeded', true) AS needs_restart
FROM count_runs GROUP BY output_path"""

RUN_INPUTS_CTE = r"""
ri AS (
  SELECT r.run_id, r.output_path, r.mode, f.file_id FROM
    (SELECT *, CASE WHEN suffix(input_path, '/') THEN input_path ELSE input_path || '/' END AS prefix FROM {runs}) r
    JOIN corpus_files f ON starts_with(f.path, r.prefix)
  WHERE f.staged_at <= r.started_at AND NOT regexp_matches(substr(f.path, length(r.prefix) + 1), '(^|/)[_.]')
  QUALIFY row_number() OVER (PARTITION BY r.run_id, f.path ORDER BY f.staged_at DESC, f.file_id DESC) = 1)
"""

RUN_INPUTS_SQL = "WITH " + RUN_INPUTS_CTE.format(runs="count_runs") + "SELECT run_id, file_id FROM ri"

RUN_THROUGHPUT_SQL = "WITH " + RUN_INPUTS_CTE.format(runs="count_runs") + """
, sizes AS (
  SELECT file_id, count(DISTINCT line_no) AS n FROM text_lines
  WHERE value IS NOT NULL AND file_id IN (SELECT file_id FROM ri) GROUP BY file_id),
sums AS (SELECT run_id, count(*) AS files, sum(coalesce(n, 0)) AS lines FROM ri LEFT JOIN sizes USING (file_id) GROUP BY run_id)
SELECT run_id, coalesce(files, 0) AS files, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
       CASE WHEN ended_at > started_at THEN lines / ((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) END AS lines_per_second
FROM (SELECT run_id, started_at, ended_at, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines
      FROM count_runs LEFT JOIN sums USING (run_id))"""

RESULT_CLEANUP_SQL = "WITH " + STORED_SQL + """
, reasons AS (
  SELECT sl.*, CASE WHEN r.run_id IS NULL THEN 'orphan' WHEN r.status IN ('failed', 'killed') THEN 'stopped'
    WHEN r.status = 'succeeded' AND r.run_id NOT IN (SELECT run_id FROM live) THEN 'superseded' END AS reason
  FROM sl LEFT JOIN count_runs r USING (run_id))
SELECT run_id, reason, count(*) AS lines, CAST(sum(strlen(value) + 1) AS BIGINT) AS bytes
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

STORED_RESULT_AUDIT_SQL = "WITH " + STORED_SQL + ", " + RUN_INPUTS_CTE.format(runs="live") + r"""
, rr AS (SELECT DISTINCT t.file_id, t.line_no, t.value FROM text_lines t SEMI JOIN (SELECT DISTINCT file_id FROM ri) USING (file_id)),
rl AS (SELECT file_id, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
       FROM rr WHERE value IS NOT NULL),
ex AS (SELECT 'exact' AS mode, file_id, unnest(regexp_extract_all(v, '[^ \t\n\r\f]+')) AS word FROM rl),
sp AS (SELECT file_id, unnest(string_split(line, ' ')) AS token
       FROM (SELECT file_id, unnest(regexp_split_to_array(v, '\r\n|\r|\n')) AS line FROM rl)),
fo AS (SELECT 'folded' AS mode, file_id, """ + fold_sql("token") + """ AS word FROM sp
       WHERE regexp_matches(token, '""" + NON_BLANK_SQL + """')),
pf AS (SELECT mode, file_id, word, count(*) AS c FROM (SELECT * FROM ex UNION ALL SELECT * FROM fo) GROUP BY ALL),
recount AS (SELECT output_path, word, sum(c) AS cnt FROM ri JOIN pf USING (file_id, mode) GROUP BY ALL),
stored AS (SELECT output_path, word, sum(cnt) AS cnt FROM kv JOIN live USING (run_id) WHERE valid GROUP BY ALL)
SELECT output_path, word, CAST(coalesce(s.cnt, 0) AS BIGINT) AS stored_cnt, CAST(coalesce(r.cnt, 0) AS BIGINT) AS recount_cnt
FROM stored s FULL OUTER JOIN recount r USING (output_path, word)
WHERE coalesce(s.cnt, 0) <> coalesce(r.cnt, 0)"""

RESULT_UPSERT_SQL = CORPUS_SQL + ", " + STORED_SQL + r"""
, dl AS (SELECT * FROM live WHERE output_path = '/results/exact/daily'),
base AS (SELECT word, sum(cnt) AS cnt FROM kv JOIN dl USING (run_id) WHERE valid GROUP BY word),
fresh_files AS (SELECT file_id FROM cur WHERE (SELECT max(ended_at) FROM dl) IS NULL OR staged_at > (SELECT max(ended_at) FROM dl)),
fresh AS (SELECT word, count(*) AS cnt FROM etok SEMI JOIN fresh_files USING (file_id) GROUP BY word)
SELECT word, CAST(coalesce(b.cnt, 0) + coalesce(f.cnt, 0) AS BIGINT) AS cnt FROM base b FULL OUTER JOIN fresh f USING (word)"""
