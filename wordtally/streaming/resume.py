"""An exact word count that commits its input files in batches and resumes after a stop.

The job keeps, in its work folder:

* ``plan-<attempt>``: every input file (current visible version) with the batch it
  belongs to, made by the first run and committed by the ``_plan`` marker; later runs
  reuse it, so batches never change;
* ``lines-<attempt>``: the lines of these files, one folder per batch, so that a batch
  reads only its own lines;
* ``partials/batch-<n>-<attempt>``: the word counts of batch n's files;
* ``ledger/batch-<n>``: a write-once marker naming the attempt whose partial counts are
  complete, written only after they are;
* ``totals-<attempt>``, committed by the ``_totals`` marker once every batch is in the
  ledger.

A run counts only the batches without a ledger marker; what a stopped run left for them
is never read. However often it is stopped and restarted, each file is counted exactly
once, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import Corpus
from wordtally.workspace import new_folder, read_markers, write_marker

#: Files of a batch at least, and batches at most. Committing a batch takes a fixed time, so larger
#: corpora get larger batches; a stop costs the work of one batch.
FILES_PER_BATCH, BATCHES = 256, 16
_LINES = "file_id bigint, line_no bigint, value string"


@dataclass
class ResumeState:
    batches: int
    committed: list[int]
    finished: bool


class ResumableCount:
    """Exact word count of a corpus, committed batch by batch into ``work``.

    Without ``files_per_batch``, the size of batches follows the number of files.
    """

    def __init__(self, corpus: Corpus, work: str, files_per_batch: int | None = None):
        self.corpus = corpus
        self.work = work.rstrip("/")
        self.files_per_batch = files_per_batch
        self.spark = corpus.lines.sparkSession

    def plan(self) -> DataFrame:
        """file_id, batch of every input file; made by the first run and reused after."""
        committed = read_markers(self.spark, f"{self.work}/_plan")
        if not committed:
            attempt = uuid.uuid4().hex[:12]
            ordered = C.with_position(
                self.corpus.current.select("file_id", "staged_at"),
                [F.col("staged_at").asc(), F.col("file_id").asc()],
                "pos",
            )
            size = self.files_per_batch or max(FILES_PER_BATCH, -(-ordered.count() // BATCHES))
            batches = ordered.select("file_id", F.floor((F.col("pos") - 1) / F.lit(size)).cast("int").alias("batch"))
            batches.write.parquet(f"{self.work}/plan-{attempt}")
            planned = self.spark.read.parquet(f"{self.work}/plan-{attempt}")
            lines = self.corpus.rows(planned, ("batch",)).hint("rebalance", "batch")
            lines.write.partitionBy("batch").parquet(f"{self.work}/lines-{attempt}")
            write_marker(self.spark, f"{self.work}/_plan", attempt)
            committed = read_markers(self.spark, f"{self.work}/_plan")
        return self.spark.read.parquet(f"{self.work}/plan-{committed[0]}")

    def lines(self, batch: int) -> DataFrame:
        """The lines of one batch's files; no other batch's lines are read."""
        attempt = read_markers(self.spark, f"{self.work}/_plan")[0]
        stored = self.spark.read.schema(f"{_LINES}, batch int").parquet(f"{self.work}/lines-{attempt}")
        return stored.filter(F.col("batch") == batch)

    def committed(self) -> dict[int, str]:
        """Committed batches, each with the attempt holding its partial counts."""
        out: dict[int, str] = {}
        for line in read_markers(self.spark, f"{self.work}/ledger/*"):
            batch, attempt = line.split(" ")
            out[int(batch)] = attempt
        return out

    def _partials(self, batch: int, attempt: str) -> str:
        return f"{self.work}/partials/batch-{batch:09d}-{attempt}"

    def run(self, max_batches: int | None = None) -> ResumeState:
        """Count uncommitted batches (at most ``max_batches`` of them in this run)."""
        plan = self.plan()
        n_batches = plan.agg(F.max("batch")).first()[0]
        n_batches = 0 if n_batches is None else n_batches + 1
        done = self.committed()
        todo = [b for b in range(n_batches) if b not in done]
        for batch in todo[: max_batches if max_batches is not None else len(todo)]:
            attempt = uuid.uuid4().hex[:12]
            counts = C.count_words(K.exact_tokens(self.lines(batch)))
            counts.write.parquet(self._partials(batch, attempt))
            write_marker(self.spark, f"{self.work}/ledger/batch-{batch:09d}", f"{batch} {attempt}")
            done = self.committed()
        finished = len(done) == n_batches
        if finished and not read_markers(self.spark, f"{self.work}/_totals"):
            self._publish(done)
        return ResumeState(n_batches, sorted(done), finished)

    def _publish(self, done: dict[int, str]) -> None:
        attempt = uuid.uuid4().hex[:12]
        if done:
            partials = self.spark.read.parquet(*[self._partials(b, a) for b, a in sorted(done.items())])
            totals = C.sum_by_key(partials)
        else:
            totals = self.spark.createDataFrame([], "word string, cnt bigint")
        totals.write.parquet(f"{self.work}/totals-{attempt}")
        write_marker(self.spark, f"{self.work}/_totals", attempt)

    def totals(self) -> DataFrame:
        """word, cnt once every batch is committed."""
        attempt = read_markers(self.spark, f"{self.work}/_totals")
        if not attempt:
            raise RuntimeError("the count has not finished; run it again to resume")
        return self.spark.read.parquet(f"{self.work}/totals-{attempt[0]}")


def wordcount_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts of the current corpus, committed batch by batch: word, cnt."""
    job = ResumableCount(Corpus.from_tables(spark, tables_dir), new_folder(spark, "wordcount-resume"))
    job.run()
    return job.totals()
