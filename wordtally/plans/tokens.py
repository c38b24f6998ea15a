"""Line and token views of the corpus, and word counts over the shared documents table.

These are the single steps of the two word-count pipelines exposed as jobs of their own:
scanning lines, splitting them two ways, dropping blank tokens, case folding and keying
tokens with a weight. Each returns one row per line or token, so their output grows with
the corpus; nothing is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import Corpus, read_table


def line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the visible current files: value (untrimmed, empty lines kept)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return corpus.text_lines().select(F.col("line").alias("value"))


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines split at every U+0020, empty tokens kept: token."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return K.space_tokens(corpus.text_lines())


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact words of the corpus lines: token (never empty)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return K.exact_tokens(corpus.current_lines, name="token")


def blank_token_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens without the empty and whitespace-only ones, untrimmed: token."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return K.drop_blank(K.space_tokens(corpus.text_lines()))


def folded_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact word with its full Unicode lower-case form: token, word."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return K.with_folded_form(K.exact_tokens(corpus.current_lines, name="token"))


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact word as a key with weight one: word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return K.emit_pairs(K.exact_tokens(corpus.current_lines, name="token"))


# --------------------------------------------------------------------------------------
# the shared documents table (doc_id, text, ...)


def documents_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def cell_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of each document's text: doc_id, line_no, line."""
    return K.lines_of_cells(documents_text(spark, tables_dir), "doc_id", "text")


def documents_wordcount_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive word frequencies of the documents' text: rank, word, cnt."""
    counts = C.count_words(K.folded_words(documents_text(spark, tables_dir), value="text"))
    return C.with_position(counts, C.by_frequency(), "rank").select("rank", "word", "cnt")


def documents_wordcount_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word counts of the documents' text in key order: word, cnt."""
    counts = C.count_words(K.exact_tokens(documents_text(spark, tables_dir), value="text"))
    return C.sort_by_key(counts)
