"""Probable misspellings: rare words one slip away from a far more frequent word.

A slip inserts, deletes or replaces one letter, or swaps two neighbours. Words are never
compared in pairs. Each word is listed under patterns chosen so that all words of a pattern
are one slip apart: "h_use" for one replaced letter, "h~ouse" for two swapped
letters, and the word less one letter for an inserted one. The most frequent word of a
pattern is then the best correction the pattern has to offer, so the work grows with the
vocabulary, however many words resemble each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.plans.corpus_words import folded_counts
from wordtally.sources.corpus import Corpus

#: Shorter words resemble each other by chance.
LEAST_LETTERS = 5
#: A correction occurs at least this many times as often as the word.
TIMES = 10

#: How a word stands in a pattern: beside equals, as the word itself, or with one letter more.
_EQUAL, _WHOLE, _LONGER = 0, 1, 2


def _patterns(word: Column) -> Column:
    size = F.char_length(word)
    before = lambda i: F.substring(word, F.lit(1), i - 1)
    after = lambda i: F.substring(word, i + 1, size)
    letter = lambda i: F.substring(word, i, F.lit(1))
    places = F.sequence(F.lit(1), size)
    listed = lambda patterns, role: F.transform(patterns, lambda p: F.struct(p.alias("pattern"), F.lit(role).alias("role")))
    replaced = F.transform(places, lambda i: F.concat(before(i), F.lit("_"), after(i)))
    swapped = F.transform(
        F.filter(places, lambda i: (i < size) & (letter(i) != letter(i + 1))),
        lambda i: F.concat(before(i), F.lit("~"), F.least(letter(i), letter(i + 1)), F.greatest(letter(i), letter(i + 1)), after(i + 1)),
    )
    shorter = F.when(size > LEAST_LETTERS, F.array_distinct(F.transform(places, lambda i: F.concat(before(i), after(i))))).otherwise(F.array().cast("array<string>"))
    return F.concat(listed(replaced, _EQUAL), listed(swapped, _EQUAL), listed(F.array(word), _WHOLE), listed(shorter, _LONGER))


def corrections(counts: DataFrame) -> DataFrame:
    """Words (word, cnt; each word once) that a far more frequent one is a slip away from.

    Returns word, cnt, correction, correction_cnt: the most frequent such word, among equals
    the first in UTF-8 byte order. Only words of letters alone, at least five, take part.
    """
    words = counts.filter(F.col("word").rlike(rf"^\p{{L}}{{{LEAST_LETTERS},}}\z")).select("word", "cnt")
    listed = words.select("word", "cnt", F.inline(_patterns(F.col("word"))))
    # the least of these is the most frequent word, then the first one
    offer = F.struct((-F.col("cnt")).alias("less"), F.col("word").alias("correction"))
    together = Window.partitionBy("pattern")
    best = {role: F.min(F.when(F.col("role") == role, offer)).over(together) for role in (_EQUAL, _WHOLE, _LONGER)}
    offered = listed.select(
        "word", "cnt", F.when(F.col("role") == _EQUAL, best[_EQUAL]).when(F.col("role") == _WHOLE, best[_LONGER]).otherwise(best[_WHOLE]).alias("offer")
    )
    found = offered.filter(-F.col("offer.less") >= TIMES * F.col("cnt")).groupBy("word", "cnt").agg(F.min("offer").alias("offer"))
    return found.select("word", "cnt", "offer.correction", (-F.col("offer.less")).alias("correction_cnt"))


def spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable misspellings of the current corpus: word, cnt, correction, correction_cnt."""
    return corrections(folded_counts(Corpus.from_tables(spark, tables_dir)))
