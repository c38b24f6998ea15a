"""Best-fit packing of documents into training sequences by minimum bin slack.

Each sequence is filled as full as the lengths still to be placed allow: starting from the
longest one, dynamic programming over subset sums, held as a bitset, finds the fullest
feasible combination, which is then taken out. Lengths are whole numbers up to the sequence
length, so the search runs on how many pieces there are of each length - a table whose size
doesn't grow with the corpus - and takes out a combination as often as the pieces allow.
Pieces then find their places by length and rank, in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.encoder import opened
from wordtally.llm.tables import documents, release_memory
from wordtally.llm.token_counts import tokenizer_path
from wordtally.workspace import materialize

SEQUENCE_TOKENS = 2048
#: The id that ends each document.
END_ID = 0
#: Pieces ranked by one task at a time.
_RANKED_TOGETHER = 500_000
_PIECE = "piece int, start long, length long, ids_crc32 long"


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Longer pieces are tried first, which keeps the short ones for closing later gaps.
    """
    reached, steps = 1, []
    for length in sorted((n for n, count in available.items() if count and n <= room), reverse=True):
        left, times = min(available[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & ((1 << (room + 1)) - 1)
            left, times = left - times, times * 2
        if reached >> room:
            break
    best, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] = chosen.get(length, 0) + times
            best -= length * times
    return chosen


def plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, dict[int, int]]]:
    """Combinations that use up all pieces: first sequence, how many alike, pieces by length."""
    available, first = {n: c for n, c in counts.items() if c}, 0
    while available:
        longest = max(available)
        available[longest] -= 1
        chosen = fullest(available, capacity - longest)
        available[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        alike = min(available[n] // c for n, c in chosen.items())
        yield first, alike, chosen
        first += alike
        for n, c in chosen.items():
            available[n] -= alike * c
            if not available[n]:
                del available[n]


def _places(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Runs of ranks within a length that fill alike sequences, in order of (length, rank)."""
    used: dict[int, int] = {}
    rows = []
    for first, alike, chosen in plan(counts, capacity):
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), first, each, offset))
            used[length] = used.get(length, 0) + alike * each
            offset += length * each
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), columns, strict=True))


def _cut(path: str, size: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = opened(path)
        for batch in batches:
            for row, lengths, ids in encoder.parts(batch.column("text")):
                after = np.cumsum(lengths)
                ids = np.insert(ids, after, end_id).astype("<u4")
                lengths = lengths + 1
                pieces = -(-lengths // size)
                of = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(lengths[of] - start, size)
                begin = (np.cumsum(lengths) - lengths)[of] + start
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + of)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        release_memory()

    return cut


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, in bounded groups with an offset for each."""
    groups = 1 + max(counts.values(), default=0) // _RANKED_TOGETHER
    grouped = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(within).cast("long") - 1)
    if groups == 1:
        return ranked.drop("slice")
    held = grouped.groupBy("length", "slice").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("length", "slice", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return ranked.join(starts, ["length", "slice"]).withColumn("rank", F.col("rank") + F.col("before")).drop("slice", "before")


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``size`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Each
    document is its token ids and ``end_id``; only longer ones are cut. A null text is empty
    and takes one token. Repeated rows are placed each; other columns are ignored; an empty
    table gives an empty result.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    pieces = materialize(read.mapInArrow(_cut(tokenizer, size, end_id), f"doc_id {kind}, {_PIECE}"), "packing-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most size rows
    places = _places(counts, size)
    starts = places["length"] << 48 | places["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(starts, length << 48 | rank, "right") - 1
            nth = rank - places["rank"][run]
            sequence = places["sequence"][run] + nth // places["each"][run]
            offset = places["offset"][run] + nth % places["each"][run] * length
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return _ranked(pieces, counts).mapInArrow(place, f"doc_id {kind}, {_PIECE}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack(documents(spark, tables_dir), tokenizer_path())
