"""Token counts behind a cache of content digests.

Texts recur, within a corpus and from one version of it to the next. The cache holds the
token count of each content digest under a digest of the tokenizer's file; a run joins its
documents to it, encodes one text for each digest that is missing, and appends those counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.encoder import opened
from wordtally.llm.tables import documents
from wordtally.workspace import materialize, new_folder

#: Tokens that fit a training sequence.
TOKEN_LIMIT = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
_CACHE = "digest binary, tokenizer string, n_tokens long"
#: White space at either end of a text; the cached tokenizers drop it.
_BLANKS = "\t\n\x0b\x0c\r "


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in a folder (default: the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cached(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    try:
        stored = spark.read.schema(_CACHE).parquet(cache)
    except AnalysisException:  # no cache yet
        stored = spark.createDataFrame([], _CACHE)
    # two runs at once may both have added a digest
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = TOKEN_LIMIT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every document: doc_id, n_bytes (UTF-8), n_tokens, over_limit, cached.

    Counts are those of the tokenizer file without added special tokens. A null text counts
    as empty; repeated rows and keys each get their row; ``cached`` tells whether the count
    was stored before this run. Other columns are ignored; an empty table gives an empty
    result. The cache is a Parquet folder that only grows.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    content = F.coalesce(F.col(text), F.lit(""))
    if opened(tokenizer).by_word:
        normal = F.btrim(content, F.lit(_BLANKS))
    else:
        normal = content
    read = docs.select(F.col(key).alias("doc_id"), content.alias("text"), F.unhex(F.sha2(normal, 256)).alias("digest"))
    seen = materialize(read.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token-digests")
    before = materialize(_cached(spark, cache, version), "token-cache")
    missing = seen.join(before, "digest", "left_anti").groupBy("digest").agg(F.min_by("doc_id", "doc_id").alias("doc_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = opened(tokenizer)
        for batch in batches:
            counts = pa.array(encoder.lengths(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    # one document stands for each missing digest; a null or repeated key may stand twice
    misses = read.join(missing.select(F.col("digest").alias("wanted"), F.col("doc_id").alias("one")), F.col("doc_id").eqNullSafe(F.col("one")) & (F.col("digest") == F.col("wanted")), "left_semi")
    added = misses.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")
    added.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counts = _cached(spark, cache, version)
    known = before.select("digest", F.lit(True).alias("cached"))
    return (
        seen.join(counts, "digest")
        .join(known, "digest", "left")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), F.coalesce("cached", F.lit(False)).alias("cached"))
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, starting from an empty cache."""
    return count_tokens(documents(spark, tables_dir), tokenizer_path(), new_folder(spark, "token-counts"))
