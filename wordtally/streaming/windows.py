"""Hourly event-time word counts over arriving files, with late files set aside.

A Structured Streaming job over arriving lines (file_id, path, written_at, staged_at,
line_no, value). Each micro-batch is folded in by ``foreachBatch``:

* the watermark is the latest ``written_at`` of all files in earlier batches minus the
  allowed delay (none before the first batch);
* a file whose UTC hour window ended at or before the watermark is late: it is written to
  the ``late`` side table with how far the watermark had passed its window;
* the other files' folded words are counted per (window, word) and appended as that
  batch's counts; the live counts are the sum over committed batches.

Spark's built-in watermark drops late rows without a trace; doing the check per batch
keeps them, so late data can be reported and replayed. Files without ``written_at`` have
no window and are skipped; re-delivered file versions are counted once. Every attempt at a
batch writes new folders and a write-once commit marker (holding the batch's event-time
maximum), so replays are exactly-once and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.workspace import read_markers, write_marker

DELAY_MICROS = 2 * 3_600_000_000
HOUR_MICROS = 3_600_000_000


class StreamedWindows:
    """Hourly folded word counts and late files, maintained in ``store``."""

    def __init__(self, store: str, delay_micros: int = DELAY_MICROS):
        self.store = store.rstrip("/")
        self.delay = delay_micros

    def _dir(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.store}/{table}/batch-{batch_id:012d}-{attempt}"

    def commits(self, spark: SparkSession) -> dict[int, tuple[str, int | None]]:
        """Committed batch ids with their attempt and the event-time maximum seen so far."""
        out: dict[int, tuple[str, int | None]] = {}
        for line in read_markers(spark, f"{self.store}/_commits/*"):
            batch_id, attempt, seen = line.split(" ")
            out[int(batch_id)] = (attempt, None if seen == "-" else int(seen))
        return out

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of arriving lines in (once per batch id)."""
        spark = batch.sparkSession
        commits = self.commits(spark)
        if batch_id in commits:
            return
        before = sorted(b for b in commits if b < batch_id)
        seen_max = commits[before[-1]][1] if before else None
        attempt = uuid.uuid4().hex[:12]

        seen_lines = (
            spark.read.schema("file_id bigint, line_no bigint").parquet(*[self._dir("seen", b, commits[b][0]) for b in before])
            if before
            else spark.createDataFrame([], "file_id bigint, line_no bigint")
        )
        rows = (
            batch.filter(~T.is_hidden_path("path"))
            .join(seen_lines, ["file_id", "line_no"], "left_anti")
            .distinct()
            .persist()
        )
        files = rows.select("file_id", "path", "written_at", "staged_at").distinct()
        start = T.utc_hour_start("written_at")
        end_micros = F.unix_micros(start) + F.lit(HOUR_MICROS)
        if seen_max is None:
            late = F.lit(False)
            behind = F.lit(None).cast("bigint")
        else:
            watermark = F.lit(seen_max - self.delay)
            late = end_micros <= watermark
            behind = F.floor((watermark - end_micros) / F.lit(1_000_000)).cast("bigint")
        marked = files.filter(F.col("written_at").isNotNull()).select(
            "file_id", "path", "written_at", "staged_at",
            start.alias("window_start"), F.timestamp_micros(end_micros).alias("window_end"),
            late.alias("late"), behind.alias("behind_seconds"),
        )
        marked.filter("late").select("file_id", "path", "written_at", "staged_at", "behind_seconds").write.parquet(
            self._dir("late", batch_id, attempt)
        )
        on_time = marked.filter(~F.col("late")).select("file_id", "window_start", "window_end")
        words = K.folded_words(rows.join(on_time, "file_id"), keep=["window_start", "window_end"])
        C.count_words(words, ["window_start", "window_end", "word"]).write.parquet(
            self._dir("counts", batch_id, attempt)
        )
        rows.select("file_id", "line_no").distinct().write.parquet(self._dir("seen", batch_id, attempt))

        batch_max = files.agg(F.max(F.unix_micros("written_at"))).first()[0]
        known = [m for m in (seen_max, batch_max) if m is not None]
        new_max = max(known) if known else None
        marker = f"{batch_id} {attempt} {'-' if new_max is None else new_max}"
        write_marker(spark, f"{self.store}/_commits/batch-{batch_id:012d}", marker)
        rows.unpersist()

    def _union(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        commits = self.commits(spark)
        if not commits:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[self._dir(table, b, a) for b, (a, _) in sorted(commits.items())])

    def counts(self, spark: SparkSession) -> DataFrame:
        """window_start, window_end, word, cnt over all committed batches."""
        deltas = self._union(spark, "counts", "window_start timestamp, window_end timestamp, word string, cnt bigint")
        return C.sum_by_key(deltas, ["window_start", "window_end", "word"])

    def late(self, spark: SparkSession) -> DataFrame:
        """file_id, path, written_at, staged_at, behind_seconds of every late file."""
        late = self._union(
            spark, "late", "file_id bigint, path string, written_at timestamp, staged_at timestamp, behind_seconds bigint"
        )
        # a file whose lines came in several batches is late once, by its first late lines
        return late.groupBy("file_id", "path", "written_at", "staged_at").agg(F.min("behind_seconds").alias("behind_seconds"))

    def start(self, arriving: DataFrame, checkpoint: str) -> StreamingQuery:
        """Fold a streaming DataFrame of arriving lines in until it is caught up."""
        return (
            arriving.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
