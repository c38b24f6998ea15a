"""Word-frequency jobs over the current corpus.

Every job here takes ``(spark, tables_dir)`` where ``tables_dir`` holds the corpus
catalogue and line tables, and returns a lazy DataFrame. The corpus is always the current
version of each visible path, each stored line once (see ``wordtally.sources.corpus``).

Word counts are computed as close to the scan as possible: tokens are exploded and
counted per task (partial aggregation) before anything is shuffled, and catalogue
columns (path, language, folder, day) are carried on each line from a broadcast of the
catalogue or attached after aggregation, whichever moves less data.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import Corpus, attach
from wordtally.workspace import materialize

# Occurrences that make a pair of words a set phrase, and the strength of its bond: chance
# alone reaches it once in a thousand pairs.
PHRASE_COUNT, PHRASE_SCORE = 5, 10.83

# --------------------------------------------------------------------------------------
# shared building blocks


def folded_counts(corpus: Corpus) -> DataFrame:
    """word, cnt of folded words over the current corpus."""
    return C.count_words(K.folded_words(corpus.current_lines))


def exact_counts(corpus: Corpus) -> DataFrame:
    """word, cnt of exact words over the current corpus."""
    return C.count_words(K.exact_tokens(corpus.current_lines))


def folded_file_counts(corpus: Corpus) -> DataFrame:
    """file_id, word, cnt of folded words per current file."""
    return C.count_words(K.folded_words(corpus.current_lines, keep=["file_id"]), ["file_id", "word"])


def normalized_lang(c: str = "lang"):
    """The declared language label trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(F.col(c)))


def folder_of(c: str = "path"):
    """The path up to, not including, its last '/'."""
    p = F.col(c)
    return p.substr(F.lit(1), F.char_length(p) - F.char_length(F.substring_index(p, "/", -1)) - 1)


# --------------------------------------------------------------------------------------
# counts per file, language, folder and day


def file_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts per current file: path, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    per_file = C.count_words(K.exact_tokens(corpus.current_lines, keep=["file_id"]), ["file_id", "word"])
    return attach(per_file, corpus.current, "path").select("path", "word", "cnt")


def _grouped_folded(corpus: Corpus, key: str, key_expr) -> DataFrame:
    versions = corpus.current.withColumn(key, key_expr)
    rows = corpus.rows(versions, carry=(key,))
    return C.count_words(K.folded_words(rows, keep=[key]), [key, "word"])


def language_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts per declared language (trimmed, lower-cased; null is a group)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return _grouped_folded(corpus, "lang", normalized_lang()).select("lang", "word", "cnt")


def folder_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts per folder (files directly in it, not in sub-folders)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return _grouped_folded(corpus, "folder", folder_of()).select("folder", "word", "cnt")


def daily_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts per UTC day on which the current file versions were staged."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return _grouped_folded(corpus, "day", T.utc_date("staged_at")).select("day", "word", "cnt")


def top_words_per_language(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent folded words of each declared language: lang, rank, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    per_lang = _grouped_folded(corpus, "lang", normalized_lang())
    top = C.top_k_per_group(per_lang, ["lang"], C.by_frequency(), k)
    return top.select("lang", "rank", "word", "cnt")


# --------------------------------------------------------------------------------------
# corpus-wide frequency tables


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent folded words: rank, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return C.top_k(folded_counts(corpus), C.by_frequency(), k).select("rank", "word", "cnt")


def frequency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every folded word with its place by count descending, then word: rank, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return C.with_position(folded_counts(corpus), C.by_frequency(), "rank").select("rank", "word", "cnt")


def key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact word with its place in UTF-8 byte order: pos, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return C.with_position(exact_counts(corpus), [F.col("word").asc()], "pos").select("pos", "word", "cnt")


def key_tail(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The last k exact word counts in key order, numbered ascending: pos, word, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return C.tail_by_key(exact_counts(corpus), k).select("pos", "word", "cnt")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded word counts rendered as dotted report lines: word, report."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return folded_counts(corpus).select("word", T.format_report("word", "cnt").alias("report"))


def folded_wordcount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case-insensitive word count report, most frequent first: position, report."""
    corpus = Corpus.from_tables(spark, tables_dir)
    ranked = C.with_position(folded_counts(corpus), C.by_frequency(), "position")
    return ranked.select("position", T.format_report("word", "cnt").alias("report")).orderBy("position")


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded words occurring exactly once, with the path and line_no holding them."""
    corpus = Corpus.from_tables(spark, tables_dir)
    words = K.folded_words(corpus.current_lines, keep=["file_id", "line_no"])
    # For a word seen once, the max of each position column is that single occurrence.
    once = (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("file_id").alias("file_id"), F.max("line_no").alias("line_no"))
        .filter(F.col("cnt") == 1)
    )
    return attach(once, corpus.current, "path").select("word", "path", "line_no")


def long_words(spark: SparkSession, tables_dir: str, width: int = T.REPORT_WIDTH) -> DataFrame:
    """Folded words longer than the report column, with length and count."""
    corpus = Corpus.from_tables(spark, tables_dir)
    words = K.folded_words(corpus.current_lines).filter(F.char_length("word") > width)
    return C.count_words(words).select(
        "word", F.char_length("word").cast("bigint").alias("length"), "cnt"
    )


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded word length: distinct words and occurrences of that length."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return (
        folded_counts(corpus)
        .groupBy(F.char_length("word").cast("bigint").alias("length"))
        .agg(F.count(F.lit(1)).alias("words"), F.sum("cnt").cast("bigint").alias("tokens"))
    )


def case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words written with more than one capitalisation: word, spellings, cnt, top_spelling."""
    corpus = Corpus.from_tables(spark, tables_dir)
    spellings = C.count_words(K.exact_tokens(corpus.current_lines, name="token"), ["token"])
    spellings = spellings.withColumn("word", T.fold_case("token"))
    return (
        spellings.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("cnt").cast("bigint").alias("cnt"),
            F.min_by("token", F.struct((-F.col("cnt")).alias("c"), F.col("token").alias("t"))).alias("top_spelling"),
        )
        .filter(F.col("spellings") >= 2)
    )


def job_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose folded count differs from the count of exact words lower-casing to them."""
    corpus = Corpus.from_tables(spark, tables_dir)
    folded = folded_counts(corpus).withColumnRenamed("cnt", "folded_cnt")
    exact = C.count_words(K.exact_tokens(corpus.current_lines, name="token").select(T.fold_case("token").alias("word")))
    exact = exact.withColumnRenamed("cnt", "exact_cnt")
    both = folded.join(exact, "word", "full_outer").select(
        "word",
        F.coalesce("folded_cnt", F.lit(0)).cast("bigint").alias("folded_cnt"),
        F.coalesce("exact_cnt", F.lit(0)).cast("bigint").alias("exact_cnt"),
    )
    return both.filter(F.col("folded_cnt") != F.col("exact_cnt"))


def _neighbours(lines: DataFrame) -> DataFrame:
    """Each word of an array column ``w`` with the next one: first, second."""
    n = F.size("w")
    heads = F.slice("w", F.lit(1), F.greatest(n - 1, F.lit(0)))
    tails = F.slice("w", F.lit(2), F.greatest(n - 1, F.lit(0)))
    pairs = lines.select(heads.alias("first"), tails.alias("second")).select(
        F.explode(F.arrays_zip("first", "second")).alias("p")
    )
    return pairs.select("p.first", "p.second")


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent exact word pairs within a line: first, second, cnt."""
    corpus = Corpus.from_tables(spark, tables_dir)
    lines = corpus.text_lines().select(T.exact_words("line").alias("w"))
    return C.count_words(_neighbours(lines), ["first", "second"])


def bond_strength(both: str, first: str, second: str, pairs: str) -> Column:
    """Log-likelihood ratio of two words following each other against chance.

    ``first`` and ``second`` are how many of all ``pairs`` start and end with the word; the
    ratio compares the four cells of that two-by-two table with what chance would give.
    """
    n, row, column, total = (F.col(c).cast("double") for c in (both, first, second, pairs))
    cells = [
        (n, row * column),
        (row - n, row * (total - column)),
        (column - n, (total - row) * column),
        (total - row - column + n, (total - row) * (total - column)),
    ]
    terms = [F.when(seen > 0, seen * F.log(seen * total / expected)).otherwise(0.0) for seen, expected in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def set_phrases(lines: DataFrame, min_count: int = PHRASE_COUNT, min_score: float = PHRASE_SCORE) -> DataFrame:
    """Pairs of folded words (lines: ``w``, arrays of words) that follow each other at least
    ``min_count`` times and more often than chance: first, second, cnt, score.

    Pairs are counted once. Totals of first and second places are summed from those counts, so
    a very common word costs a row for each word beside it, not for each occurrence.
    """
    counts = materialize(C.count_words(_neighbours(lines), ["first", "second"]), "pairs")
    firsts = C.sum_by_key(counts, ["first"]).withColumnRenamed("cnt", "n_first")
    seconds = C.sum_by_key(counts, ["second"]).withColumnRenamed("cnt", "n_second")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    table = counts.filter(F.col("cnt") >= min_count).join(firsts, "first").join(seconds, "second")
    table = table.withColumn("n_pairs", F.lit(total).cast("long"))
    scored = table.withColumn("score", bond_strength("cnt", "n_first", "n_second", "n_pairs"))
    more = F.col("cnt") > F.col("n_first").cast("double") * F.col("n_second") / F.col("n_pairs")
    return scored.filter(more & (F.col("score") >= min_score)).select("first", "second", "cnt", "score")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set phrases of the current corpus, with the strength of each bond: first, second, cnt, score."""
    corpus = Corpus.from_tables(spark, tables_dir)
    words = F.transform(F.filter(T.space_split("line"), T.is_non_blank), T.fold_case)
    return set_phrases(corpus.text_lines().select(words.alias("w")))


# --------------------------------------------------------------------------------------
# per-file views


def file_top_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent folded word of each current file (ties: smallest word): path, word,
    cnt, tokens."""
    corpus = Corpus.from_tables(spark, tables_dir)
    per_file = folded_file_counts(corpus)
    best = per_file.groupBy("file_id").agg(
        F.min_by(F.struct("word", "cnt"), F.struct((-F.col("cnt")).alias("c"), F.col("word").alias("w"))).alias("top"),
        F.sum("cnt").cast("bigint").alias("tokens"),
    )
    return attach(best, corpus.current, "path").select("path", "top.word", "top.cnt", "tokens")


def file_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current file: rows, exact words and code points, like a word-count utility."""
    corpus = Corpus.from_tables(spark, tables_dir)
    v = F.col("value")
    stats = corpus.current_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(v.isNull(), 0).otherwise(F.size(T.exact_words(v)))).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.char_length(v)), F.lit(0)).cast("bigint").alias("chars"),
    )
    return attach(stats, corpus.current, "path").select("path", "lines", "words", "chars")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded word: number of current files containing it and total occurrences."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return folded_file_counts(corpus).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tf * idf of folded words in each current file: path, word, tf, idf, tf_idf."""
    corpus = Corpus.from_tables(spark, tables_dir)
    # Per-file counts are written once: the number of files N and the three joins below
    # all read them, and they are far smaller than the lines they come from.
    per_file = materialize(folded_file_counts(corpus))
    totals = per_file.groupBy("file_id").agg(F.sum("cnt").alias("file_tokens"))
    df = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    n_docs = totals.count()
    scored = (
        per_file.join(totals, "file_id")
        .join(df, "word")
        .select(
            "file_id",
            "word",
            (F.col("cnt") / F.col("file_tokens")).alias("tf"),
            F.log(F.lit(float(n_docs)) / F.col("n_files")).alias("idf"),
        )
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
    )
    return attach(scored, corpus.current, "path").select("path", "word", "tf", "idf", "tf_idf")


def inverted_postings(corpus: Corpus) -> DataFrame:
    """Flat postings: word, path, line_no, cnt (occurrences of the word in that stored row).

    This row form is what scales: a very common word has about as many postings as the
    corpus has lines, which no single row should hold at large sizes.
    """
    words = K.folded_words(corpus.current_lines, keep=["file_id", "line_no"])
    per_row = C.count_words(words, ["word", "file_id", "line_no"])
    return attach(per_row, corpus.current, "path").select("word", "path", "line_no", "cnt")


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded word: the stored rows holding it as a sorted postings list."""
    corpus = Corpus.from_tables(spark, tables_dir)
    postings = inverted_postings(corpus)
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("path", "line_no"))).alias("postings"),
        F.sum("cnt").cast("bigint").alias("cnt"),
    )


# --------------------------------------------------------------------------------------
# corpus size and frequency laws


def _one_row(columns: list[str], *frames: DataFrame) -> DataFrame:
    """Side by side, the values of single-row aggregates, as one row.

    Each aggregate becomes (metric, value) rows; a pivot over the metric names lays them
    out as columns, so no join is needed to put them together.
    """
    stacked = None
    for frame in frames:
        pairs = frame.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in frame.columns])
            ).alias("m")
        ).select("m.metric", "m.value")
        stacked = pairs if stacked is None else stacked.unionByName(pairs)
    return stacked.groupBy().pivot("metric", columns).agg(F.first("value")).select(*columns)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, tokens and vocabulary of the current corpus under both tokenizations."""
    corpus = Corpus.from_tables(spark, tables_dir)
    files = corpus.current.agg(F.count(F.lit(1)).alias("files"))
    lines = corpus.text_lines().agg(F.count(F.lit(1)).alias("lines"))
    folded = folded_counts(corpus).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("folded_tokens"),
        F.count(F.lit(1)).alias("folded_words"),
    )
    exact = exact_counts(corpus).agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("exact_tokens"),
        F.count(F.lit(1)).alias("exact_words"),
    )
    columns = ["files", "lines", "folded_tokens", "folded_words", "exact_tokens", "exact_words"]
    return _one_row(columns, files, lines, folded, exact)


def ranked_frequencies(corpus: Corpus) -> DataFrame:
    """rank, word, cnt of folded words (count descending, then word)."""
    return C.with_position(folded_counts(corpus), C.by_frequency(), "rank")


def zipf_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of ln(count) on ln(rank) over all folded words: n_words, slope,
    intercept (null below two words)."""
    corpus = Corpus.from_tables(spark, tables_dir)
    ranked = ranked_frequencies(corpus)
    x, y = F.log(F.col("rank").cast("double")), F.log(F.col("cnt").cast("double"))
    sums = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    n = F.col("n").cast("double")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    ok = F.col("n") >= 2
    return sums.select(
        F.col("n").cast("bigint").alias("n_words"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, (F.col("sy") - slope * F.col("sx")) / n).alias("intercept"),
    )


def _zipf_sums(s: float, n: int) -> tuple[float, float]:
    """H = sum_{k=1..n} k^-s and G = sum_{k=1..n} k^-s ln k.

    Terms below 10,000 are added directly; the rest use the Euler-Maclaurin formula,
    whose error there is far below double precision.
    """
    m = min(n, 10_000)
    k = np.arange(1, m + 1, dtype=np.float64)
    t = k ** -s
    h = float(t.sum())
    g = float((t * np.log(k)).sum())
    if n <= m:
        return h, g

    def f(x):  # k^-s
        return x ** -s

    def fp(x):
        return -s * x ** (-s - 1)

    def gl(x):  # k^-s ln k
        return x ** -s * math.log(x)

    def gp(x):
        return x ** (-s - 1) * (1 - s * math.log(x))

    a, b = float(m), float(n)
    if abs(1 - s) < 1e-12:
        fi = math.log(b / a)
        gi = (math.log(b) ** 2 - math.log(a) ** 2) / 2
    else:
        fi = (b ** (1 - s) - a ** (1 - s)) / (1 - s)

        def gint(x):
            return x ** (1 - s) * (math.log(x) / (1 - s) - 1 / (1 - s) ** 2)

        gi = gint(b) - gint(a)
    # sum_{k=a+1..b} f(k) = integral + (f(b) - f(a))/2 + (f'(b) - f'(a))/12
    h += fi + (f(b) - f(a)) / 2 + (fp(b) - fp(a)) / 12
    g += gi + (gl(b) - gl(a)) / 2 + (gp(b) - gp(a)) / 12
    return h, g


def zipf_mle(n_words: int, tokens: int, sum_c_ln_r: float) -> float | None:
    """The s > 0 maximising sum_r c_r ln(r^-s / H_n(s)), by bisection on its derivative.

    The derivative is tokens * G/H - sum c_r ln r, which falls as s grows; its root is
    where the model's mean of ln(rank) equals the data's.
    """
    if n_words < 2 or tokens <= 0:
        return None
    target = sum_c_ln_r / tokens

    def mean_log_rank(s: float) -> float:
        h, g = _zipf_sums(s, n_words)
        return g / h

    lo, hi = 1e-9, 1.0
    if mean_log_rank(lo) <= target:
        return lo
    while mean_log_rank(hi) > target and hi < 1e4:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if mean_log_rank(mid) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    return (lo + hi) / 2


def zipf_exponent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood Zipf exponent of the folded word frequencies: n_words, tokens,
    exponent.

    Spark reduces the ranked vocabulary to three numbers; the one-dimensional search over
    the exponent then needs only those numbers.
    """
    corpus = Corpus.from_tables(spark, tables_dir)
    ranked = ranked_frequencies(corpus)
    stats = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.col("cnt") * F.log(F.col("rank").cast("double"))), F.lit(0.0)).alias("a"),
    ).first()
    s = zipf_mle(int(stats["n"]), int(stats["t"]), float(stats["a"]))
    return spark.createDataFrame(
        [(int(stats["n"]), int(stats["t"]), s)], "n_words bigint, tokens bigint, exponent double"
    )
