"""Documents that hold test items, also edited or paraphrased ones.

Copied passages keep short runs of words. Documents are joined to items on rare ones, and each
candidate passage is aligned with its item word by word (Smith-Waterman), which scores what is
left of the item after changed, added and dropped words.

A first scan counts the items' runs in the corpus. A rare run is a seed by itself. Common runs
("one of the") tell nothing alone, but two of them close together are rare again: each such pair
is a seed, whatever the words between them. So a copy is found even if it has kept common runs only,
or if so many documents hold it that its runs are no longer rare.

The corpus is scanned as word numbers. A bitmap of fixed size thins each scan, so only rows
that a join may need leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import bitmap, documents, in_bitmap, sliced, table
from wordtally.llm.words import NON_ALNUM, Words, mix, windows
from wordtally.workspace import materialize

#: Words of a run.
SEED_WORDS = 3
#: The most words from the start of one run of a pair to that of the other.
REACH = 16
#: A rare run occurs at most this often per document of the corpus.
RARE = 1e-6
#: A match scores one, a changed, added or dropped word costs this.
EDIT = 0.5
#: The score that makes a copy: half of the item, but at least 8 words (or the whole item) and never over 50.
SHARE, LEAST_WORDS, ENOUGH_WORDS = 0.5, 8, 50


def _words(column: pa.Array) -> Words:
    return Words(column, fold=True, spaces=NON_ALNUM)


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of SEED_WORDS words within a row: its row, its place there, its number."""
    number, row = windows(words.number, SEED_WORDS), words.row
    at = np.flatnonzero(row[: len(number)] == row[SEED_WORDS - 1 :]) if len(number) else np.zeros(0, np.int64)
    return row[at], at - words.first[row[at]], number[at]


def _pairs(row: np.ndarray, at: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs of runs of one row that don't overlap and begin at most REACH words apart:
    the row, the place of the first run, a number for both."""
    for step in range(1, min(REACH + 1, len(row))):
        gap = at[step:] - at[:-step]
        close = (row[step:] == row[:-step]) & (gap <= REACH)
        if not close.any():
            return
        first = np.flatnonzero(close & (gap >= SEED_WORDS))
        yield row[first], at[first], mix(number[first] + mix(number[first + step]))


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = _words(batch.column("text"))
        row, at, number = _runs(words)
        size = np.diff(words.first)[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(row)), pa.array(size), pa.array(at), pa.array(number.view(np.int64))], ["item_id", "size", "place", "run"]
        )


def _item_pairs(common: np.ndarray):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            runs = _runs(_words(batch.column("text")))
            known = in_bitmap(common, runs[2])
            for row, at, number in _pairs(*(part[known] for part in runs)):
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)), pa.array(at), pa.array(number.view(np.int64))], ["item_id", "place", "seed"])

    return pairs


def _counted(bits: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            _, _, number = _runs(_words(batch.column("text")))
            run, n = np.unique(number[in_bitmap(bits, number)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], ["run", "n"])

    return count


def _located(common: np.ndarray, seeds: np.ndarray):
    """Where documents have seeds: single runs, or pairs of runs marked as common."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            runs = _runs(_words(batch.column("text")))
            known = in_bitmap(common, runs[2])
            for row, at, number in chain([runs], _pairs(*(part[known] for part in runs))):
                hit = in_bitmap(seeds, number)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[hit])), pa.array(at[hit]), pa.array(number[hit].view(np.int64))], ["doc_id", "found", "seed"]
                )

    return locate


def _numbers(key: str, wanted: np.ndarray | None = None):
    """A map from texts to their word numbers, for the keys in a bitmap if there is one."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                keys = batch.column(key).fill_null(-1).to_numpy()
                batch = batch.filter(pa.array(in_bitmap(wanted, keys)))
            for part in sliced([batch]):
                words = _words(part.column("text"))
                values = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.number.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(key), values], [key, "words"])

    return numbers


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, and where in the passage it ends (exclusive)."""
    steps = np.arange(1, len(passage) + 1) * EDIT
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        reached = np.maximum(above[:-1] + np.where(passage == word, 1.0, -EDIT), above[1:] - EDIT)
        # words added in the passage: the best start to the left, less the steps from there
        reached = np.maximum(np.maximum.accumulate(np.maximum(reached, 0) + steps) - steps, 0)
        above[1:] = reached
        if reached.max(initial=0) > best:
            best, end = float(reached.max()), int(reached.argmax()) + 1
    return best, end


def least_score(size: int) -> float:
    """The score from which a passage is a copy of an item of ``size`` words."""
    return min(ENOUGH_WORDS, max(SHARE * size, min(size, LEAST_WORDS)))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "score", "start_word", "end_word"]
    for batch in batches:
        kept, scores, starts, ends = [], [], [], []
        columns = (batch.column(c) for c in ("item", "passage", "lo"))
        for i, (item, passage, lo) in enumerate(zip(*columns, strict=True)):
            item, passage, lo = item.values.to_numpy(), passage.values.to_numpy(), lo.as_py()
            score, end = align(item, passage)
            if score >= least_score(len(item)):
                _, back = align(item[::-1], passage[:end][::-1])
                kept.append(i)
                scores.append(score / len(item))
                starts.append(lo + end - back)
                ends.append(lo + end)
        taken = pa.array(kept, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(taken), batch.column("item_id").take(taken), pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names
        )


def _item_seeds(docs: DataFrame, items: DataFrame, most: float) -> tuple[DataFrame, np.ndarray]:
    """The seeds of the items (item_id, place, seed), and a bitmap of the runs that occur more than ``most`` times."""
    runs = materialize(items.mapInArrow(_item_runs, "item_id long, size long, place long, run long"), "item-runs")
    counts = docs.mapInArrow(_counted(bitmap(runs, "run")), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    runs = materialize(runs.join(counts, "run"), "known-runs")  # those that no document has are of no use
    common = bitmap(runs.where(F.col("n") > most), "run")
    # an item too short for a pair has its runs alone
    alone = runs.where((F.col("n") <= most) | (F.col("size") < 2 * SEED_WORDS)).select("item_id", "place", F.col("run").alias("seed"))
    return materialize(alone.unionAll(items.mapInArrow(_item_pairs(common), "item_id long, place long, seed long")), "seeds"), common


def find_copies(docs: DataFrame, items: DataFrame, rare: float = RARE) -> DataFrame:
    """Which documents (doc_id, text) hold which items (item_id, text).

    A run of words that occurs at most ``rare`` times per document leads from a document to
    an item by itself, others only in pairs.

    Returns doc_id, item_id, score (the alignment's score by the item's words, at most 1) and
    the passage as start_word and end_word (exclusive) among the document's runs of letters
    and digits. Letter case and punctuation don't count. Rows without a key or text match
    nothing, nor do items of fewer than 3 words. Repeated documents and items give one row for
    each pair of keys; other columns are ignored; an empty table gives an empty result.
    """
    most = rare * docs.count()
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    seeds, common = _item_seeds(docs, items, most)
    hits = docs.mapInArrow(_located(common, bitmap(seeds, "seed")), "doc_id long, found long, seed long")
    texts = materialize(items.mapInArrow(_numbers("item_id"), "item_id long, words array<long>").withColumnRenamed("words", "item"), "item-words")
    size = F.size("item")
    near = hits.join(seeds, "seed").join(texts.select("item_id", size.alias("size")), "item_id").withColumn("begin", F.col("found") - F.col("place"))
    # where an item may begin, in steps of its length; half a length to spare on either side
    regions = near.groupBy("doc_id", "item_id", "size", F.floor(F.col("begin") / F.col("size")).alias("step")).agg(F.min("begin").alias("first"), F.max("begin").alias("last"))
    lo = F.greatest(F.lit(0), F.col("first") - F.ceil(F.col("size") / 2))
    regions = materialize(regions.select("doc_id", "item_id", lo.alias("lo"), (F.col("last") + F.ceil(F.col("size") * 1.5) - lo).alias("span")), "regions")
    wanted = docs.mapInArrow(_numbers("doc_id", bitmap(regions, "doc_id")), "doc_id long, words array<long>")
    passage = F.slice("words", (F.col("lo") + 1).cast("int"), F.col("span").cast("int"))
    # written first: a task that read texts and aligned them too would hold two Python workers
    passages = materialize(regions.join(wanted, "doc_id").select("doc_id", "item_id", "lo", passage.alias("passage")), "passages")
    found = passages.join(texts, "item_id").mapInArrow(_aligned, "doc_id long, item_id long, score double, start_word long, end_word long")
    best = F.max(F.struct("score", "start_word", "end_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return find_copies(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
