"""Packing many small files into few large ones, each within one storage block.

All lines lie in one order, by path and line number, and each knows how many bytes come
before it. These running totals come from one sorted pass: every task sums its own part of the
order, and a table with one row per part adds what came before. Half a block of the order
makes a file:

* lines that start in the same half block share a file, which then holds at most one block;
* only its last line can be so long that it ends later. It gets a file of its own, and since
  it covers the whole next half block, no line starts there and one file is saved.

So there are never more than two files for each block of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.sources.corpus import Corpus
from wordtally.workspace import materialize, new_folder

#: Bytes of a storage block.
BLOCK_BYTES = 134_217_728


def _with_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line the part of the order it is in, and the bytes before it in that part."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = before + np.cumsum(pc.binary_length(batch.column("value")).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        starts = np.concatenate([[before], ends[:-1]]) if len(ends) else ends
        before = int(ends[-1]) if len(ends) else before
        places = [pa.array(np.full(len(batch), part)), pa.array(starts), pa.array(ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *places], [*batch.schema.names, "part", "start", "end"])


def assign_files(lines: DataFrame, block: int = BLOCK_BYTES) -> DataFrame:
    """Give each line (path, line_no, value) the number of its packed file: path, line_no,
    value, packed_file. Numbers rise with path and line number; null values have no bytes."""
    ordered = lines.select("path", "line_no", F.coalesce("value", F.lit("")).alias("value")).orderBy("path", "line_no")
    schema = "path string, line_no long, value string, part long, start long, end long"
    placed = materialize(ordered.mapInArrow(_with_start, schema), "ordered-lines")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.max("end").alias("held"))
    before = totals.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    half = block // 2
    placed = placed.join(F.broadcast(before), "part")  # a row for each part of the order
    start, end = F.col("before") + F.col("start"), F.col("before") + F.col("end")
    piece = F.floor(start / half)
    beyond = (end > (piece + 2) * half).cast("long")
    return placed.select("path", "line_no", "value", (2 * piece + beyond).cast("long").alias("packed_file"))


def pack_lines(lines: DataFrame, folder: str, block: int = BLOCK_BYTES) -> DataFrame:
    """Write lines (path, line_no, value) as packed text files; returns where they went: path,
    packed_file, first_line, last_line, n_lines.

    ``packed_file`` names the sub-folder that holds the file. A path's lines stand together in
    it, in their order.
    """
    spark = lines.sparkSession
    assigned = assign_files(lines, block)
    name = F.format_string("%012d", "packed_file").alias("packed_file")
    assigned = assigned.select("path", "line_no", "value", name)
    # each file is written by one task, which holds at most a sort buffer of it
    by_file = assigned.repartition("packed_file").sortWithinPartitions("packed_file", "path", "line_no")
    by_file.select("value", "packed_file").write.partitionBy("packed_file").text(folder)
    place = F.concat(F.lit("packed_file="), F.col("packed_file")).alias("packed_file")
    return materialize(
        assigned.groupBy("path", place).agg(
            F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("n_lines")
        ),
        "packed-ranges",
    )


def corpus_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the current corpus into files of at most one storage block: path, packed_file,
    first_line, last_line, n_lines."""
    corpus = Corpus.from_tables(spark, tables_dir)
    lines = corpus.rows(carry=("path",)).select("path", "line_no", "value")
    return pack_lines(lines, new_folder(spark, "packed-corpus"))
