"""The two word-count jobs, over a text folder or any string column.

* **folded** (case-insensitive): split lines at spaces, drop blank tokens, lower-case,
  count, order by count descending then word, and render dotted report lines.
* **exact** (case-sensitive): split lines at runs of space, tab, LF, CR and form feed,
  count, and store ``word<TAB>count`` lines in key order, replacing earlier output;
  then preview the last 20 stored lines.

Both are single DataFrame plans: a scan, an explode, a partially aggregated count and a
range-partitioned sort. Neither collects the vocabulary; the report is returned as a
DataFrame to be written or shown by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import sinks
from wordtally.operators import tokenize as K


def wordcount_folded(texts: DataFrame, column: str = "value") -> DataFrame:
    """Case-insensitive frequencies of a text column, most frequent first: word, cnt.

    Cells may hold several lines; null cells give nothing.
    """
    return C.sort_by_count(C.count_words(K.folded_words(texts, value=column)))


def wordcount_exact(texts: DataFrame, column: str = "value") -> DataFrame:
    """Case-sensitive counts of a text column in UTF-8 key order: word, cnt."""
    return C.sort_by_key(C.count_words(K.exact_tokens(texts, value=column)))


def folded_report(texts: DataFrame, column: str = "value") -> DataFrame:
    """The dotted report of the folded counts, in report order: report."""
    counts = wordcount_folded(texts, column)
    return counts.select(T.format_report("word", "cnt").alias("report"))


def folded_report_of_folder(spark: SparkSession, path: str) -> DataFrame:
    """The folded report of every visible text file under ``path``."""
    return folded_report(sinks.text_scan(spark, path))


def exact_count_of_folder(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count a text folder exactly, replace ``output_path`` with the result files, and
    return the last 20 stored lines (value)."""
    counts = C.count_words(K.exact_tokens(sinks.text_scan(spark, input_path)))
    sinks.kv_overwrite(counts, output_path, [input_path])
    return sinks.kv_tail(spark, output_path)


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add frequency tables (word, cnt) word by word."""
    stacked = tables[0]
    for t in tables[1:]:
        stacked = stacked.unionByName(t)
    return C.sum_by_key(stacked.select("word", F.col("cnt").cast("bigint").alias("cnt")))
