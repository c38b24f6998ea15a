"""Ranked search: the best documents for each of many requests, answered together.

A document scores for every word it shares with a request: more for rare words and for words
it repeats, less the longer it is (BM25). The documents with a request's most telling words are
scored first; the last of the best gives a score that any other result has to reach. All scores
are then summed where a document's words lie, and only those that reach it are sorted and moved.
No step guesses, so the results are those of scoring every document for every request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.plans.corpus_sql import DOCUMENT_LINES_SQL, NON_BLANK_SQL, fold_sql
from wordtally.plans.tokens import documents_text
from wordtally.sources.corpus import read_table
from wordtally.workspace import materialize

#: Results for each request.
TOP = 10
#: How soon repeats of a word stop counting, and how much of the score depends on length.
REPEATS, LENGTH_SHARE = 1.2, 0.75
#: Documents scored first for each result wanted; any number gives the same results.
FIRST = 10
#: A task adds up the scores of so many pairs of a document and a request at most, on average.
PAIRS = 1 << 19
#: A task counts so many words of documents at most, on average.
WORDS = 1 << 20
#: Scores are rounded to these decimals; sums that differ by less than the slack may be equal.
DECIMALS, SLACK = 6, 1e-5


def _matched_words(documents: DataFrame, asked: DataFrame) -> tuple[DataFrame, int]:
    """What each requested word gives a document that has it (doc_id, word, gain), and the number of documents."""
    texts = documents.filter(F.col("text").isNotNull())
    # nearly every token starts with a printable ASCII character, which is seen sooner than by pattern
    size = F.size(F.filter(T.fold_pieces("text"), lambda t: ((t >= "!") & (t < "\x7f")) | T.is_non_blank(t))).cast("bigint")
    n_docs, mean = texts.agg(F.count(F.lit(1)), F.avg(size)).first()
    # dealt out before they are counted, so a task's counts don't grow with the share of a file that it reads
    texts = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism + int(n_docs * (mean or 0)) // WORDS, "doc_id")
    # the size is taken before the text is split into rows, or it would be counted again for each
    found = texts.withColumn("size", size).select("doc_id", "size", F.explode(T.fold_pieces("text")).alias("word")).withColumn("word", T.fold_case("word"))
    found = C.count_words(found.join(asked.select("word").distinct(), "word", "left_semi"), ["doc_id", "size", "word"])
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.lit(mean or 1.0)
    return found.select("doc_id", "word", ((REPEATS + 1) * F.col("cnt") / (F.col("cnt") + REPEATS * length)).alias("gain")), n_docs


def _score() -> Column:
    return F.round(F.sum(F.col("weight") * F.col("gain")), DECIMALS).alias("score")


def _scored(pairs: DataFrame, terms: DataFrame, matched: DataFrame) -> DataFrame:
    """The full score of (item_id, doc_id) pairs."""
    shared = pairs.join(terms.select("item_id", "word", "weight"), "item_id").join(matched, ["doc_id", "word"])
    return shared.groupBy("item_id", "doc_id").agg(_score())


def _parts(asked: DataFrame, n_docs: int) -> int:
    """Into how many parts to deal documents, so that what a task holds doesn't grow with them."""
    pairs = n_docs * asked.select("item_id").distinct().count()
    return asked.sparkSession.sparkContext.defaultParallelism + pairs // PAIRS


def search(documents: DataFrame, requests: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each request (item_id, text): item_id, position, doc_id, score.

    Equal scores are placed by ascending doc_id. Words are folded and count once in a request;
    texts of the same item_id are one request. Null texts are left out, as are requests without
    an item_id. A request that shares no word with any document has no rows.
    """
    asked = materialize(K.folded_words(requests.filter(F.col("item_id").isNotNull()), value="text", keep=["item_id"]).distinct(), "requests")
    matched, n_docs = _matched_words(documents, asked)
    matched = materialize(matched, "matched-words")

    words = matched.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("gain").alias("most"))
    weight = F.log1p((n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = asked.join(words, "word").select("item_id", "word", "n", weight.alias("weight"), (weight * F.col("most")).alias("most"))
    # documents listed under the more telling words of the request
    telling = Window.partitionBy("item_id").orderBy(F.col("most").desc(), "word").rowsBetween(Window.unboundedPreceding, -1)
    terms = materialize(terms.withColumn("before", F.coalesce(F.sum("n").over(telling), F.lit(0))), "request-words")

    first = terms.filter(F.col("before") < FIRST * k).join(matched, "word").select("item_id", "doc_id").distinct()
    best = C.top_k_per_group(_scored(first, terms, matched), ["item_id"], [F.col("score").desc(), F.col("doc_id")], k, "position")
    # written first, so that its size is known and scores needn't be moved to meet it
    reach = materialize(best.filter(F.col("position") == k).select("item_id", (F.col("score") - SLACK).alias("reach")), "reach")

    scores = matched.repartition(_parts(asked, n_docs), "doc_id").join(terms.select("item_id", "word", "weight"), "word").groupBy("item_id", "doc_id").agg(_score())
    able = scores.join(reach, "item_id", "left").filter(F.col("score") >= F.coalesce("reach", F.lit(0.0)))
    found = C.top_k_per_group(able, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k, "position")
    return found.select("item_id", "position", "doc_id", "score")


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item: item_id, position, doc_id, score."""
    return search(documents_text(spark, tables_dir), read_table(spark, tables_dir, "benchmark").select("item_id", "text"))


DOCUMENT_SEARCH_SQL = DOCUMENT_LINES_SQL + """
, tokens AS (SELECT doc_id, unnest(string_split(line, ' ')) AS token FROM dl),
held AS (
  SELECT doc_id, """ + fold_sql("token") + """ AS word, count(*) AS f
  FROM tokens WHERE regexp_matches(token, '""" + NON_BLANK_SQL + """') GROUP BY ALL),
sizes AS (SELECT doc_id, sum(f) AS len FROM held GROUP BY 1),
totals AS (SELECT count(*) AS n_docs, coalesce(sum(len), 0) / count(*) AS mean FROM documents LEFT JOIN sizes USING (doc_id) WHERE text IS NOT NULL),
spread AS (SELECT word, count(*) AS n FROM held GROUP BY 1),
request_tokens AS (
  SELECT item_id, unnest(string_split(line, ' ')) AS token
  FROM (SELECT item_id, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM benchmark)),
asked AS (SELECT DISTINCT item_id, """ + fold_sql("token") + """ AS word FROM request_tokens WHERE regexp_matches(token, '""" + NON_BLANK_SQL + """')),
scored AS (
  SELECT item_id, doc_id, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM asked JOIN held USING (word) JOIN spread USING (word) JOIN sizes USING (doc_id), totals GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS position, doc_id, score
FROM scored QUALIFY position <= 10"""
