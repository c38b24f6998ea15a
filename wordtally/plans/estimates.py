"""Estimates of corpus statistics: vocabulary size, heavy hitters, line-length quantiles
and word frequencies from a line sample.

These trade exactness for bounded memory or less work where that matters at scale:
Greenwald-Khanna summaries for quantiles and Bernoulli sampling of lines. Distinct counts
and heavy hitters are exact: they come out of the same partially aggregated counts every
other job uses, which meets any error bound and, measured, costs less than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import Corpus
from wordtally.workspace import materialize

# Accuracy of the quantile summaries: rank error at most 1/10,000 of the line count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct folded and exact words: folded_words, exact_words.

    Counted exactly with a two-phase aggregation: each task reduces its words to the
    distinct ones before the shuffle, so the shuffle carries at most the vocabulary per
    task, which is small next to the corpus read to find it. Spark's HyperLogLog++
    aggregate at the precision this needs was measured 10-25 times slower per token.
    """
    corpus = Corpus.from_tables(spark, tables_dir)
    rows = corpus.current_lines
    # Both tokenizations of the same de-duplicated lines feed one aggregation, so the
    # lines are read and shuffled once.
    words = K.folded_words(rows).select(F.lit(True).alias("folded"), "word").unionByName(
        K.exact_tokens(rows).select(F.lit(False).alias("folded"), "word")
    )
    return words.distinct().agg(
        F.count(F.when(F.col("folded"), 1)).cast("bigint").alias("folded_words"),
        F.count(F.when(~F.col("folded"), 1)).cast("bigint").alias("exact_words"),
    )


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Folded words making up at least ``share`` of all folded tokens: word, est_cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    counts = materialize(C.count_words(K.folded_words(corpus.current_lines)))
    total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("t")).first()["t"]
    return counts.filter(F.col("cnt") >= F.lit(share * total)).select(
        "word", F.col("cnt").alias("est_cnt")
    )


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of line length in code points: q, length."""
    corpus = Corpus.from_tables(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = corpus.text_lines().agg(
        F.percentile_approx(F.char_length("line"), qs, QUANTILE_ACCURACY).alias("lengths")
    )
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("lengths").alias("length"))).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.length").cast("bigint").alias("length")
    )


def sampled_wordcount(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Folded word frequencies estimated from a Bernoulli sample of lines: word, est_cnt
    (count in the sample divided by ``fraction``).

    A hash of its place decides whether a line is taken, so the same seed takes the same
    lines however the table is partitioned, and only those are shuffled to remove copies.
    """
    corpus = Corpus.from_tables(spark, tables_dir)
    lines = corpus.with_unique_lines(corpus.lines).text_lines()  # copies are removed from the sample
    place = F.pmod(F.xxhash64("file_id", "line_no", "piece", F.lit(seed)), F.lit(1 << 30))
    sample = lines.filter(place < fraction * (1 << 30)).distinct()
    counts = C.count_words(K.folded_words(sample, value="line"))
    return counts.select("word", F.round(F.col("cnt") / F.lit(fraction)).cast("bigint").alias("est_cnt"))
