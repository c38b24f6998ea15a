"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all that the stage before kept, and is
written as Parquet before the next one starts, so a lost executor never repeats more than a
stage. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import decontamination, language_id, near_copies, packing, pii
from wordtally.llm.tables import documents, table, without
from wordtally.llm.token_counts import tokenizer_path
from wordtally.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); label those without a label."""
    languages = language_id.learn(docs.where(~language_id.held_out()))
    # other names, so that the prediction's columns can't clash; the text keeps its own and is sent once
    names = ["text" if c == "text" else f"of_{c}" for c in docs.columns]
    found = language_id.predict(docs.toDF(*names), languages, names)
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED).withColumn("of_lang", F.coalesce("of_lang", "lang_pred"))
    return found.select(*(F.col(name).alias(c) for name, c in zip(names, docs.columns, strict=True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = materialize(near_copies.group_copies(docs).where("doc_id != component_id").select("doc_id"), "copies")
    return without(docs, groups)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_copies(docs, table(spark, tables_dir, "benchmark"))
    return without(docs, materialize(found.select("doc_id").distinct(), "contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    private = docs.withColumn("text", pii.pseudonymised(F.col("text"))["text"])
    return private.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table: where each piece lies in the packed sequences."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
