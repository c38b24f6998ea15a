"""SQL for the arrival-order jobs, written for DuckDB over the same tables (used by tests).

``ARRIVALS_SQL`` is the corpus prelude with every visible version kept (cur holds them
all), as the arrival-order rules count each version when it lands.
"""

from __future__ import annotations

from wordtally.plans.corpus_sql import CORPUS_SQL

ARRIVALS_SQL = CORPUS_SQL.replace(
    "  QUALIFY row_number() OVER (PARTITION BY path ORDER BY staged_at DESC, file_id DESC) = 1", ""
)

# Watermark, window and lateness of every visible version.
MARKED_SQL = """
, marked0 AS (
  SELECT v.*, (SELECT max(w.written_at) FROM cur w WHERE w.staged_at < v.staged_at) - INTERVAL 2 HOURS AS watermark,
         to_timestamp(floor(epoch(v.written_at) / 3600) * 3600) AS window_start
  FROM cur v),
marked AS (
  SELECT *, window_start + INTERVAL 1 HOUR AS window_end,
         coalesce(written_at IS NOT NULL AND watermark IS NOT NULL AND window_start + INTERVAL 1 HOUR <= watermark, false) AS late
  FROM marked0)
"""

WINDOWED_WORDCOUNT_SQL = ARRIVALS_SQL + MARKED_SQL + """
SELECT window_start, window_end, word, count(*) AS cnt
FROM ftok JOIN marked USING (file_id) WHERE written_at IS NOT NULL AND NOT late GROUP BY ALL"""

LATE_FILES_SQL = ARRIVALS_SQL + MARKED_SQL + """
SELECT file_id, path, written_at, staged_at,
       CAST(floor((epoch_us(watermark) - epoch_us(window_end)) / 1000000) AS BIGINT) AS behind_seconds
FROM marked WHERE late"""

DAILY_ARRIVALS_SQL = ARRIVALS_SQL + """
, daily AS (
  SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day, word, count(*) AS cnt
  FROM ftok JOIN cur USING (file_id) WHERE written_at IS NOT NULL GROUP BY ALL)
"""

WINDOW_TOP_WORDS_SQL = DAILY_ARRIVALS_SQL + """
SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank, word, cnt
FROM daily QUALIFY rank <= 10"""

TRENDING_WORDS_SQL = DAILY_ARRIVALS_SQL + """
SELECT d.day, d.word, d.cnt, coalesce(p.cnt, 0) AS prev_cnt
FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - 1
WHERE d.cnt >= 20 AND d.cnt >= 3 * (coalesce(p.cnt, 0) + 1)"""

NEW_WORDS_STREAM_SQL = ARRIVALS_SQL + """
SELECT word, arg_min(staged_at, (staged_at, file_id)) AS first_seen, arg_min(path, (staged_at, file_id)) AS path
FROM ftok JOIN cur USING (file_id) GROUP BY word"""

VERSION_WORD_DIFF_SQL = ARRIVALS_SQL + r"""
, ranked AS (
  SELECT file_id, path, row_number() OVER (PARTITION BY path ORDER BY staged_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n
  FROM cur),
roles AS (SELECT file_id, path, CASE WHEN rn = 1 THEN 'new' ELSE 'old' END AS role FROM ranked WHERE n >= 2 AND rn <= 2),
w AS (
  SELECT path, role, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM rows JOIN roles USING (file_id) WHERE value IS NOT NULL),
c AS (SELECT path, word, count(*) FILTER (WHERE role = 'old') AS old_cnt, count(*) FILTER (WHERE role = 'new') AS new_cnt
      FROM w GROUP BY ALL)
SELECT * FROM c WHERE old_cnt <> new_cnt"""
