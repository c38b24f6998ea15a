"""Streaming totals and the resumable count: equal to a batch count, whatever the stops."""

from __future__ import annotations

import datetime as dt
import os

from wordtally.plans import corpus_words as Q
from wordtally.sources.corpus import Corpus
from wordtally.streaming.resume import ResumableCount
from wordtally.workspace import read_markers, write_marker


def _exact(spark, tables):
    return {(r.word, r.cnt) for r in Q.exact_counts(Corpus.from_tables(spark, tables)).collect()}


def test_resume_after_stops_counts_each_file_once(spark, tables_tiny, scratch):
    corpus = Corpus.from_tables(spark, tables_tiny)
    job = ResumableCount(corpus, os.path.join(scratch, "job"), files_per_batch=7)
    state = job.run(max_batches=2)
    assert not state.finished and len(state.committed) == 2
    # A new job object on the same folder is a restart: it keeps the plan and the ledger.
    again = ResumableCount(corpus, os.path.join(scratch, "job"), files_per_batch=7)
    state = again.run(max_batches=1)
    assert len(state.committed) == 3
    state = again.run()
    assert state.finished
    assert {(r.word, r.cnt) for r in again.totals().collect()} == _exact(spark, tables_tiny)


def _arrival_batches(spark, tables):
    files = spark.read.parquet(os.path.join(tables, "corpus_files.parquet")).select("file_id", "path", "staged_at")
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet"))
    rows = lines.join(files, "file_id").select("file_id", "path", "staged_at", "line_no", "value")
    ordered = sorted(r.file_id for r in files.orderBy("staged_at", "file_id").collect())
    half = set(ordered[: len(ordered) // 2])
    first = rows.filter(rows.file_id.isin(list(half)))
    second = rows.filter(~rows.file_id.isin(list(half)))
    return first, second


def test_windowed_stream_sets_late_files_aside(spark, scratch):
    import datetime as dt

    from wordtally.streaming.windows import StreamedWindows

    schema = "file_id bigint, path string, written_at timestamp, staged_at timestamp, line_no bigint, value string"

    def t(h, m=0):
        return dt.datetime(2026, 10, 1, h, m)

    # Made-up arrivals: two batches of small files.
    first = spark.createDataFrame(
        [(1, "/c/a.txt", t(10, 30), t(10, 31), 1, "Sol sol"), (2, "/c/b.txt", t(14), t(14, 1), 1, "luna"),
         (5, "/c/_h.txt", t(9), t(14, 2), 1, "hidden")],
        schema,
    )
    second = spark.createDataFrame(
        [(3, "/c/c.txt", t(11, 15), t(15), 1, "mar"), (4, "/c/d.txt", t(12, 30), t(15), 1, "sol"),
         (4, "/c/d.txt", t(12, 30), t(15), 1, "sol"), (6, "/c/e.txt", None, t(15), 1, "none")],
        schema,
    )
    windows = StreamedWindows(f"{scratch}/store")
    windows.apply_batch(first, 0)
    windows.apply_batch(second, 1)
    windows.apply_batch(second, 1)
    late = {(r.file_id, r.behind_seconds) for r in windows.late(spark).collect()}
    # Watermark after the first batch: 14:00 - 2 h = 12:00; c.txt's window ended at 12:00.
    assert late == {(3, 0)}
    counts = {(r.window_start.hour, r.word, r.cnt) for r in windows.counts(spark).collect()}
    assert counts == {(10, "sol", 2), (14, "luna", 1), (12, "sol", 1)}


def test_a_half_written_marker_does_not_block_a_restart(spark, scratch):
    path = os.path.join(scratch, "marker")
    os.makedirs(os.path.join(path, "_temporary", "0"))
    assert write_marker(spark, path, "1 a")
    assert not write_marker(spark, path, "1 b")
    assert read_markers(spark, path) == ["1 a"]


def test_large_corpora_get_larger_batches_not_more(spark, scratch):
    n = 16 * 256 + 900
    files = spark.range(n).selectExpr("id AS file_id", "concat('/c/', id) AS path", "'en' AS lang", "timestamp_seconds(id) AS written_at", "timestamp_seconds(id) AS staged_at", "1L AS n_bytes")
    lines = spark.range(n).selectExpr("id AS file_id", "1L AS line_no", "'a b' AS value")
    plan = ResumableCount(Corpus(files, lines), os.path.join(scratch, "job")).plan()
    assert plan.count() == n and plan.select("batch").distinct().count() == 16


def test_a_batch_reads_only_its_own_lines(spark, tables_tiny, scratch):
    corpus = Corpus.from_tables(spark, tables_tiny)
    job = ResumableCount(corpus, os.path.join(scratch, "job"), files_per_batch=7)
    plan = job.plan()
    lines = job.lines(1)
    assert lines.count() == corpus.rows(plan.filter("batch = 1").select("file_id")).count() > 0
    scan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in scan
