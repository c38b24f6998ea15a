"""Language of each corpus file, learned from its words and the declared labels.

A multinomial naive Bayes model over folded word counts, trained on the current files
whose declared label (trimmed, lower-cased) is 'en' or 'es'. Labels can be wrong or
missing, so every file is scored by the model *without its own contribution*: its words
and its label are subtracted from the class totals before it is scored. That makes each
prediction out-of-sample (leave-one-out), which is what lets the predictions audit the
labels they were learned from.

Everything is a Spark aggregation or join over (file, word, count) rows: class totals per
word, a join of each file's words to those totals, and a sum per file. Only five numbers
(class token totals, class file counts and the vocabulary size) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import Corpus, attach
from wordtally.workspace import materialize

LANGUAGES = ("en", "es")
# Additive smoothing of the per-class word probabilities.
SMOOTHING = 1.0
# Files with fewer folded words than this get no prediction.
MIN_WORDS = 20


def labelled_files(corpus: Corpus) -> DataFrame:
    """file_id, path, label: label is the trimmed, lower-cased lang when 'en' or 'es'."""
    label = F.lower(F.trim("lang"))
    return corpus.current.select(
        "file_id", "path", F.when(label.isin(*LANGUAGES), label).alias("label")
    )


def predict_languages(corpus: Corpus) -> DataFrame:
    """file_id, path, label, pred, tokens for current files with at least MIN_WORDS
    folded words; each prediction leaves the file's own label and words out."""
    en, es = LANGUAGES
    files = labelled_files(corpus)
    per_file = C.count_words(K.folded_words(corpus.current_lines, keep=["file_id"]), ["file_id", "word"])
    per_file = materialize(per_file.join(files.select("file_id", "label"), "file_id"), "file-words")

    is_en, is_es = F.col("label") == en, F.col("label") == es
    by_word = per_file.filter(F.col("label").isNotNull()).groupBy("word").agg(
        F.sum(F.when(is_en, F.col("cnt")).otherwise(0)).alias("w_en"),
        F.sum(F.when(is_es, F.col("cnt")).otherwise(0)).alias("w_es"),
    )
    file_totals = per_file.groupBy("file_id", "label").agg(F.sum("cnt").alias("tokens"))
    totals = (
        file_totals.filter(F.col("label").isNotNull())
        .agg(
            F.sum(F.when(is_en, F.col("tokens")).otherwise(0)).alias("n_en"),
            F.sum(F.when(is_es, F.col("tokens")).otherwise(0)).alias("n_es"),
            F.count(F.when(is_en, 1)).alias("d_en"),
            F.count(F.when(is_es, 1)).alias("d_es"),
        )
        .first()
    )
    vocab = by_word.count()
    a = SMOOTHING

    own_en = F.when(is_en, F.col("cnt")).otherwise(0)
    own_es = F.when(is_es, F.col("cnt")).otherwise(0)
    w_en = F.coalesce(F.col("w_en"), F.lit(0)) - own_en
    w_es = F.coalesce(F.col("w_es"), F.lit(0)) - own_es
    evidence = (
        per_file.join(by_word, "word", "left")
        .groupBy("file_id")
        .agg(F.sum(F.col("cnt") * (F.log(w_en + a) - F.log(w_es + a))).alias("words_ratio"))
    )
    n_en = F.lit(float(totals["n_en"] or 0)) - F.when(is_en, F.col("tokens")).otherwise(0)
    n_es = F.lit(float(totals["n_es"] or 0)) - F.when(is_es, F.col("tokens")).otherwise(0)
    d_en = F.lit(float(totals["d_en"] or 0)) - F.when(is_en, 1).otherwise(0)
    d_es = F.lit(float(totals["d_es"] or 0)) - F.when(is_es, 1).otherwise(0)
    scored = file_totals.filter(F.col("tokens") >= MIN_WORDS).join(evidence, "file_id").withColumn(
        "score",
        F.col("words_ratio")
        - F.col("tokens") * (F.log(n_en + a * vocab) - F.log(n_es + a * vocab))
        + F.log((d_en + a) / (d_es + a)),
    )
    pred = F.when(F.col("score") >= 0, F.lit(en)).otherwise(F.lit(es))
    return attach(scored.select("file_id", "label", "tokens", pred.alias("pred")), files, "path")


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every current file with enough words: file_id, path, pred."""
    return predict_languages(Corpus.from_tables(spark, tables_dir)).select("file_id", "path", "pred")


def label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled current files whose declared language disagrees with the learned one:
    file_id, path, label, pred."""
    preds = predict_languages(Corpus.from_tables(spark, tables_dir))
    return preds.filter(F.col("label").isNotNull() & (F.col("label") != F.col("pred"))).select(
        "file_id", "path", "label", "pred"
    )
