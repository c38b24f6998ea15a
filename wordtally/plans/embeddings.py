"""Word vectors learned from the neighbours of each folded word in the corpus lines.

Random indexing with positive pointwise mutual information (PPMI) weights:

1. Neighbour pairs: every folded word with each word up to ``WINDOW`` places before or
   after it on the same line (a sliding window, never all pairs of a line).
2. Pair counts c(a, b), word marginals c(a), and PPMI(a, b) = max(0, ln(c(a, b) * T /
   (c(a) * c(b)))) with T the number of pair occurrences.
3. Every word b has a fixed sparse random signature: ``NONZEROS`` of ``DIMENSIONS``
   coordinates set to +1 or -1, chosen by hashing b. The vector of a is the
   PPMI-weighted sum of its neighbours' signatures, scaled to unit length.

Random projections of this kind keep the geometry of the PPMI matrix (Johnson-
Lindenstrauss), so words used in similar contexts get similar vectors. Every step is an
explode, a join or a sum in Spark; no vocabulary or model passes through the driver, and a
word's vector is known as soon as its co-occurrence counts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.sources.corpus import Corpus
from wordtally.workspace import materialize

DIMENSIONS = 64
NONZEROS = 4
WINDOW = 2
MIN_COUNT = 5


def line_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """words: the folded words of each line, in order."""
    pieces = F.filter(T.space_split(column), lambda t: T.is_non_blank(t))
    return lines.select(F.transform(pieces, lambda t: F.lower(t)).alias("words")).filter(F.size("words") > 0)


def forward_pairs(sentences: DataFrame, window: int = WINDOW) -> DataFrame:
    """a, b for every word a and each word b up to ``window`` places after it on its line."""
    n = F.size("words")
    pairs = None
    for d in range(1, window + 1):
        length = F.greatest(n - d, F.lit(0))
        zipped = sentences.select(
            F.slice("words", F.lit(1), length).alias("a"), F.slice("words", F.lit(1 + d), length).alias("b")
        ).select(F.explode(F.arrays_zip("a", "b")).alias("p"))
        step = zipped.select(F.col("p.a").alias("a"), F.col("p.b").alias("b"))
        pairs = step if pairs is None else pairs.unionByName(step)
    return pairs


def neighbour_counts(sentences: DataFrame, window: int = WINDOW) -> DataFrame:
    """a, b, c: how often b stands within ``window`` places of a, either side.

    Both orders of two words are counted as one pair and written once; the mirrored rows are
    made when the counts are read.
    """
    either = forward_pairs(sentences, window).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    counts = materialize(C.count_words(either, ["a", "b"], "c"), "pair-counts")
    both = F.array(F.struct("a", "b", "c"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "c"))
    itself = F.array(F.struct("a", "b", (2 * F.col("c")).alias("c")))
    return counts.select(F.inline(F.when(F.col("a") == F.col("b"), itself).otherwise(both)))


def signature(word: str = "b", dimensions: int = DIMENSIONS, nonzeros: int = NONZEROS) -> F.Column:
    """The fixed sparse random signature of a word: array of (dim, sign) structs."""
    return F.array(
        *[
            F.struct(
                F.pmod(F.xxhash64(F.col(word), F.lit(j)), F.lit(dimensions)).cast("int").alias("dim"),
                F.when(F.pmod(F.xxhash64(F.col(word), F.lit(j), F.lit("sign")), F.lit(2)) == 0, 1.0)
                .otherwise(-1.0)
                .alias("sign"),
            )
            for j in range(nonzeros)
        ]
    )


def embed(sentences: DataFrame, min_count: int = MIN_COUNT, dimensions: int = DIMENSIONS) -> DataFrame:
    """word, cnt, vector for every word of the sentences seen at least ``min_count``
    times (a zero vector when no neighbour has positive PMI)."""
    counts = C.count_words(sentences.select(F.explode("words").alias("word")))
    frequent = counts.filter(F.col("cnt") >= min_count)
    all_pairs = neighbour_counts(sentences)
    # Both directions of every pair are counted, so row and column marginals coincide.
    marginal = materialize(all_pairs.groupBy("a").agg(F.sum("c").alias("m")), "word-sums")
    total = marginal.agg(F.sum("m")).first()[0] or 0
    wanted = marginal.join(frequent.select(F.col("word").alias("a")), "a", "left_semi").withColumnRenamed("m", "ma")
    # joined by a last, so that all of a word's pairs lie together and its vector is summed there
    weights = (
        all_pairs.join(marginal.select(F.col("a").alias("b"), F.col("m").alias("mb")), "b")
        .join(wanted, "a")
        .select("a", "b", F.log(F.col("c") * F.lit(float(total)) / (F.col("ma") * F.col("mb"))).alias("pmi"))
        .filter(F.col("pmi") > 0)
    )
    spread = weights.select("a", "pmi", F.explode(signature("b", dimensions)).alias("s")).select(
        "a", F.col("s.dim").alias("dim"), (F.col("pmi") * F.col("s.sign")).alias("v")
    )
    coords = spread.groupBy("a", "dim").agg(F.sum("v").alias("v"))
    vectors = coords.groupBy("a").agg(F.map_from_entries(F.collect_list(F.struct("dim", "v"))).alias("m")).select(
        F.col("a").alias("word"),
        F.transform(F.sequence(F.lit(0), F.lit(dimensions - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias(
            "raw"
        ),
    )
    norm = F.sqrt(F.aggregate(F.transform("raw", lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))
    unit = vectors.select("word", F.when(norm > 0, F.transform("raw", lambda x: x / norm)).otherwise(F.col("raw")).alias("vector"))
    zeros = F.array_repeat(F.lit(0.0), dimensions)
    return frequent.join(unit, "word", "left").select("word", "cnt", F.coalesce("vector", zeros).alias("vector"))


def word_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, cnt, vector (array of doubles, unit length) for every folded word seen at
    least MIN_COUNT times in the current corpus."""
    corpus = Corpus.from_tables(spark, tables_dir)
    return embed(line_words(corpus.text_lines()))


def cosine(a: F.Column, b: F.Column) -> F.Column:
    """Cosine similarity of two unit vectors (their dot product)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
