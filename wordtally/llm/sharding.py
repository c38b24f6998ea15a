"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a document's hash. It starts as one bucket;
only buckets over the byte limit split, on one more bit, until every shard fits. A shard is
thus the shortest hash prefix whose documents fit, which sums over prefixes give directly:
no pass over the data for each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents
from wordtally.workspace import materialize

#: UTF-8 bytes of text in a shard.
SHARD_BYTES = 32 << 20
#: Bits by which one round can deepen the directory.
_ROUND_BITS = 16


def _prefix(hashed: str, bits: int):
    return F.shiftrightunsigned(F.col(hashed), 64 - bits)


def _directory(sizes: DataFrame, bits: int, limit: int) -> DataFrame:
    """For each prefix of ``bits`` bits: how many of them (up to all) name its shard.

    ``depth`` is null where even the longest prefix holds too much and has to split further.
    """
    fine = sizes.groupBy(_prefix("hashed", bits).alias("prefix")).agg(
        F.sum("n_bytes").alias("held"), F.count("*").alias("docs")
    )
    first = 0 if bits == _ROUND_BITS else bits - _ROUND_BITS + 1
    levels = fine.select("*", F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftrightunsigned(prefix, {bits} - depth)"))
    fits = (F.sum("held") <= limit) | (F.sum("docs") == 1)
    if bits == 64:
        fits = fits | (F.col("depth") == 64)
    fitting = levels.groupBy("depth", "bucket").agg(fits.alias("fits")).where("fits")
    shallowest = levels.join(fitting, ["depth", "bucket"]).groupBy("prefix").agg(F.min("depth").alias("depth"))
    return fine.select("prefix").join(shallowest, "prefix", "left")


def shard(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard of at most ``limit`` bytes: key, shard, depth, n_bytes, over_limit.

    ``shard`` is the hash prefix as ``depth`` binary digits ('' when one shard holds all). A
    null text has no bytes. Equal keys always share a shard; a document over the limit, or
    rows of one key that are, form a shard of their own with ``over_limit`` true. An empty
    table has no shards. Other columns are ignored.
    """
    sizes = materialize(
        docs.select(
            F.col(key).alias("id"),
            F.xxhash64(F.col(key)).alias("hashed"),
            F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        ),
        "shard-sizes",
    )
    done, rest = [], sizes
    for bits in range(_ROUND_BITS, 65, _ROUND_BITS):
        directory = materialize(_directory(rest, bits, limit), "shard-directory")
        placed = rest.withColumn("prefix", _prefix("hashed", bits)).join(directory, "prefix")
        name = F.when(F.col("depth") == 0, "").otherwise(
            F.expr(f"lpad(bin(shiftrightunsigned(prefix, {bits} - depth)), depth, '0')")
        )
        done.append(placed.where("depth is not null").select("id", name.alias("shard"), "depth", "n_bytes"))
        if bits == 64 or directory.where("depth is null").isEmpty():
            break
        rest = placed.where("depth is null").select("id", "hashed", "n_bytes")
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    # only a document that is alone, or rows of one key at full depth, can be over the limit
    over = (F.col("n_bytes") > limit) | (F.col("depth") == 64)
    return out.select(F.col("id").alias(key), "shard", "depth", "n_bytes", over.alias("over_limit"))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, key: str = "doc_id") -> None:
    """Write documents as one Parquet folder per shard, each by one task that streams it."""
    shards = placed.select(F.col(key), "shard").distinct()
    joined = docs.drop("shard").join(shards, key)
    joined.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document: doc_id, shard, depth, n_bytes, over_limit."""
    return shard(documents(spark, tables_dir))
