"""wordtally: word-frequency analysis of large text corpora on Apache Spark.

Reads text files or a table's string column, tokenizes it two ways (case-folded
space-split words, or exact whitespace-split words), counts with Spark aggregations,
orders the results, renders dotted reports, and stores or reads back ``word<TAB>count``
files. Every operator takes and returns DataFrames built from Spark built-ins.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
