"""Jobs over the corpus as it arrived: every staged version counts when it lands.

Unlike the current-corpus jobs, a path staged twice contributes both versions here, each
at its own arrival (``staged_at``) or event time (``written_at``). These batch jobs give
the exact answers of the arrival-order rules; ``wordtally.streaming`` runs the same
counts incrementally as files land.

Event-time windows follow a per-file watermark: when a file arrives, the watermark is the
latest ``written_at`` of the files staged strictly before it, minus two hours. A file whose
hourly window ended at or before that watermark is too late and is left out of the
windowed count (and listed by ``late_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.operators.ordered import max_before
from wordtally.sources.corpus import Corpus, attach
from wordtally.workspace import new_folder

WATERMARK_DELAY = "INTERVAL 2 HOURS"
WINDOW = "INTERVAL 1 HOUR"


def file_watermarks(versions: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every version with its hourly window and the watermark at its arrival.

    Adds window_start, window_end, watermark, late (window over at arrival) and
    behind_seconds (whole seconds the watermark had passed the window end).
    """
    before = max_before(versions, "staged_at", "written_at", "_seen")
    out = versions.join(before, "staged_at", "left")
    out = out.withColumn("watermark", F.col("_seen") - F.expr(delay)).drop("_seen")
    out = out.withColumn("window_start", T.utc_hour_start("written_at"))
    out = out.withColumn("window_end", F.col("window_start") + F.expr(WINDOW))
    late = F.col("written_at").isNotNull() & F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("window_end")) / F.lit(1_000_000))
    return out.withColumn("late", F.coalesce(late, F.lit(False))).withColumn(
        "behind_seconds", F.when(F.col("late"), behind.cast("bigint"))
    )


def windowed_counts(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Hourly event-time folded word counts and the versions dropped as late.

    Returns (counts: window_start, window_end, word, cnt; late: file_id, path,
    written_at, staged_at, behind_seconds).
    """
    marked = file_watermarks(corpus.visible)
    on_time = marked.filter(F.col("written_at").isNotNull() & ~F.col("late"))
    rows = corpus.rows(on_time, carry=("window_start", "window_end"))
    words = K.folded_words(rows, keep=["window_start", "window_end"])
    counts = C.count_words(words, ["window_start", "window_end", "word"])
    late = marked.filter("late").select("file_id", "path", "written_at", "staged_at", "behind_seconds")
    return counts, late


def windowed_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts per UTC hour of writing, without late versions."""
    counts, _ = windowed_counts(Corpus.from_tables(spark, tables_dir))
    return counts


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the windowed count, writing it and the late versions' side table; returns the
    side table: file_id, path, written_at, staged_at, behind_seconds."""
    counts, late = windowed_counts(Corpus.from_tables(spark, tables_dir))
    base = new_folder(spark, "windowed-wordcount")
    counts.write.parquet(f"{base}/counts")
    late.write.parquet(f"{base}/late")
    return spark.read.parquet(f"{base}/late")


def _daily_arrivals(corpus: Corpus) -> DataFrame:
    """Folded word counts per UTC day of writing over every visible version: day, word, cnt."""
    versions = corpus.visible.filter(F.col("written_at").isNotNull()).withColumn(
        "day", T.utc_date("written_at")
    )
    words = K.folded_words(corpus.rows(versions, carry=("day",)), keep=["day"])
    return C.count_words(words, ["day", "word"])


def window_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent folded words of each UTC day of writing: day, rank, word, cnt."""
    daily = _daily_arrivals(Corpus.from_tables(spark, tables_dir))
    return C.top_k_per_group(daily, ["day"], C.by_frequency(), k).select("day", "rank", "word", "cnt")


def trending_words(
    spark: SparkSession, tables_dir: str, min_count: int = 20, factor: int = 3
) -> DataFrame:
    """Folded words whose count on a day is at least ``min_count`` and at least ``factor``
    times (previous day's count + 1): day, word, cnt, prev_cnt."""
    daily = _daily_arrivals(Corpus.from_tables(spark, tables_dir))
    today = daily.filter(F.col("cnt") >= min_count)
    prev = daily.select(
        F.date_add("day", 1).alias("day"), "word", F.col("cnt").alias("prev_cnt")
    )
    joined = today.join(prev, ["day", "word"], "left").withColumn(
        "prev_cnt", F.coalesce("prev_cnt", F.lit(0)).cast("bigint")
    )
    return joined.filter(F.col("cnt") >= factor * (F.col("prev_cnt") + 1)).select("day", "word", "cnt", "prev_cnt")


def new_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each folded word first arrived: word, first_seen, path (ties on
    staged_at: smallest file_id)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    per_file = K.folded_words(corpus.arrival_lines, keep=["file_id"]).distinct()
    placed = attach(per_file, corpus.visible, "staged_at", "path")
    first = placed.groupBy("word").agg(
        F.min_by(F.struct("staged_at", "path"), F.struct("staged_at", "file_id")).alias("f")
    )
    return first.select("word", F.col("f.staged_at").alias("first_seen"), F.col("f.path").alias("path"))


def version_word_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each path staged more than once: exact word counts of the previous version
    against the current one, where they differ: path, word, old_cnt, new_cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    order = F.struct("staged_at", "file_id")
    vis = corpus.visible
    newest = vis.groupBy("path").agg(
        F.max_by("file_id", order).alias("new_id"), F.count(F.lit(1)).alias("versions")
    ).filter(F.col("versions") >= 2)
    older = vis.join(newest, "path").filter(F.col("file_id") != F.col("new_id"))
    previous = older.groupBy("path").agg(F.max_by("file_id", order).alias("old_id"))
    roles = newest.select("path", F.col("new_id").alias("file_id"), F.lit("new").alias("role")).unionByName(
        previous.select("path", F.col("old_id").alias("file_id"), F.lit("old").alias("role"))
    )
    rows = corpus.rows(roles, carry=("path", "role"))
    words = C.count_words(K.exact_tokens(rows, keep=["path", "role"]), ["path", "role", "word"])
    diff = words.groupBy("path", "word").agg(
        F.coalesce(F.sum(F.when(F.col("role") == "old", F.col("cnt"))), F.lit(0)).cast("bigint").alias("old_cnt"),
        F.coalesce(F.sum(F.when(F.col("role") == "new", F.col("cnt"))), F.lit(0)).cast("bigint").alias("new_cnt"),
    )
    return diff.filter(F.col("old_cnt") != F.col("new_cnt"))
