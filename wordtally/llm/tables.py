"""Reading the shared tables, and fixed-size bitmaps that thin a scan before a join."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a bitmap: 1 MB, whatever the size of the data.
BITMAP_BITS = 1 << 23


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return table(spark, tables_dir, "documents")


def release_memory() -> None:
    """Give memory that a task no longer needs back to the system; Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in parts of a few MB of text (or one long text)."""
    from wordtally.llm.words import chunks

    for batch in batches:
        for a, b in chunks(batch.column(column)):
            yield batch.slice(a, b - a)
    release_memory()


def bitmap(keys: DataFrame, key: str, size: int = BITMAP_BITS) -> np.ndarray:
    """Bits at the keys (numbers) modulo ``size``, a power of two.

    A bit is set for each key; others may share it, so a scan thinned with the bitmap keeps
    every wanted row and a few more, which the exact join that follows drops.
    """
    place = F.pmod(F.col(key), F.lit(size)) + 1
    parts = (
        keys.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()  # at most size / 32768 rows of 4 KB
    )
    out = np.zeros(size // 8, np.uint8)
    for part in parts:
        at = (part.bucket - 1) * 4096
        out[at : at + 4096] = np.frombuffer(part.bits, np.uint8)
    return out


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    place = keys.astype(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose key is in ``dropped``; rows without a key stay.

    Only rows that a bitmap of the dropped keys points to are joined; the bulk of the texts
    is never shuffled.
    """
    bits = bitmap(dropped, key)

    def side(pointed_to: bool):
        def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(key)
                hit = in_bitmap(bits, keys.fill_null(0).to_numpy()) & keys.is_valid().to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(hit == pointed_to))

        return select

    doubtful = docs.mapInArrow(side(True), docs.schema).join(dropped.select(key), key, "left_anti").select(*docs.columns)
    return docs.mapInArrow(side(False), docs.schema).unionAll(doubtful)
