"""Aggregations and orderings over word frequency tables (word, cnt).

Counting is a hash aggregation with map-side partial aggregation, so a hot word costs
one partial row per task rather than one row per occurrence.

Orderings never pull a whole table into one task:

* ``top_k`` uses Spark's ordered take (a per-task top-k, then a merge of k rows per task).
* ``top_k_per_group`` relies on the partial window group limit, which keeps at most k
  rows per group and task before the shuffle, so a group holding a third of all rows
  still reaches the final task as k rows per input task.
* ``with_position`` numbers every row of a global order: a range-partitioned sort, the
  row's place within its sorted partition, and the sizes of the partitions before it
  (one row per partition, so its broadcast is bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.workspace import materialize


def by_frequency() -> list[Column]:
    """Count descending, then word ascending in UTF-8 byte order."""
    return [F.col("cnt").desc(), F.col("word").asc()]


def count_words(df: DataFrame, keys: Sequence[str] = ("word",), name: str = "cnt") -> DataFrame:
    """Occurrences per key, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str] = ("word",), value: str = "cnt") -> DataFrame:
    """Sum of a weight per exact key; merges frequency tables. 64-bit, never wraps below
    2**63."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).cast("bigint").alias(value))


def sort_by_count(df: DataFrame) -> DataFrame:
    """Most frequent first; ties by word in ascending UTF-8 byte order."""
    return df.orderBy(*by_frequency())


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Ascending UTF-8 byte order of the key (Spark's binary string order)."""
    return df.orderBy(F.col(key).asc())


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based place of every row in a total order, without a single-task window.

    The sorted rows are written once to the shared checkpoint folder, so the partition a
    row landed in and its place there are fixed before partition sizes are counted.
    """
    cols = df.columns
    tagged = materialize(
        df.orderBy(*order).select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        compression="zstd",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_part = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + in_part + 1).cast("bigint").alias(name), *cols
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of an order, numbered 1..k (all rows if fewer)."""
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first k rows of each group, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(name, F.row_number().over(w).cast("bigint"))
        .filter(F.col(name) <= k)
    )


def tail_by_key(df: DataFrame, k: int = 20, key: str = "word", name: str = "pos") -> DataFrame:
    """The k greatest rows by key, numbered 1..k in ascending key order."""
    last = df.orderBy(F.col(key).desc()).limit(k)
    return last.select(F.row_number().over(Window.orderBy(F.col(key).asc())).cast("bigint").alias(name), *df.columns)
