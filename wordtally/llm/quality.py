"""Text quality by weak supervision: rules vote or abstain, and what they agree on decides.

No rule has to be right, and none can reject a text alone. Each looks at one trait of a text
and votes good or bad, or abstains. Expectation-maximisation over the votes on all texts
estimates how often each rule votes what on good and on bad texts; a text's quality is then
the posterior probability that it is good, given its votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents, sliced
from wordtally.llm.words import SPACES, Words, line_numbers, windows
from wordtally.workspace import materialize

#: Texts with fewer words fail at once, as do those with a larger share of repeated words.
MIN_WORDS, MAX_REPEATED = 20, 0.3
#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 8
#: Bytes of a short word. Every language's running text is full of them.
SHORT = 4
#: Traits of a text as counted from its bytes; all are 0 for a null text.
TRAITS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_short"]

_SYMBOL, _UPPER, _MARK, _START = (np.zeros(256, np.int64) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER[65:91] = 1
_MARK[list(b"!?#*$%&|<>=_~^{}[]\\")] = 1
_START[:128] = _START[192:] = 1  # each code point has one such byte


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[offsets])


def _seen_before(row: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row had it earlier, and how often its row has it."""
    order = np.lexsort((number, row))
    same = np.zeros(len(order), bool)
    same[1:] = (row[order][1:] == row[order][:-1]) & (number[order][1:] == number[order][:-1])
    group = np.cumsum(~same) - 1
    again, times = np.empty(len(order), bool), np.empty(len(order), np.int64)
    again[order], times[order] = same, np.bincount(group)[group] if len(group) else 0
    return again, times


def traits(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``TRAITS`` of each text of a column."""
    words = Words(column)
    text, offsets, first = words.text, words.offsets, words.first
    counts = np.diff(first)
    inside = _START[text] * ~SPACES[text]
    line_row, line, with_word = line_numbers(words)
    again, _ = _seen_before(line_row[with_word], line[with_word])
    window = windows(words.number, WINDOW)
    row = words.row
    within = row[: len(window)] == row[WINDOW - 1 :] if len(window) else np.zeros(0, bool)
    at = np.flatnonzero(within)
    _, times = _seen_before(row[at], window[at])
    covered = np.zeros(len(row) + 1, np.int64)
    repeated = at[times > 1]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, np.minimum(repeated + WINDOW, len(row)), -1)
    rows = len(counts)
    return {
        "n_words": counts,
        "word_chars": _per_row(inside, offsets),
        "n_symbols": _per_row(_SYMBOL[text], offsets),
        "n_dup_lines": np.bincount(line_row[with_word][again], minlength=rows),
        "n_repeat_words": _per_row(np.cumsum(covered[:-1]) > 0, first),
        "n_lines": np.bincount(line_row[with_word], minlength=rows),
        "n_upper": _per_row(_UPPER[text], offsets),
        "n_marks": _per_row(_MARK[text], offsets),
        "n_short": _per_row(words.end - words.start <= SHORT, first),
    }


def _trait_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        found = traits(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[t], pa.int64()) for t in TRAITS)], ["doc_id", *TRAITS])


def _vote(bad: Column | None = None, good: Column | None = None) -> Column:
    vote = F.lit(0) if good is None else F.when(good, 1).otherwise(0)
    return vote if bad is None else F.when(bad, -1).otherwise(vote)


def _share(part: str, of: str) -> Column:
    return F.col(part) / F.greatest(F.col(of), F.lit(1))


def rules() -> dict[str, Column]:
    """The rules: 1 for good, -1 for bad, 0 to abstain. Freedom from one fault is no merit."""
    length, short = _share("word_chars", "n_words"), _share("n_short", "n_words")
    return {
        "symbols": _vote(bad=_share("n_symbols", "n_words") > 0.2),
        "marks": _vote(bad=_share("n_marks", "word_chars") > 0.06),
        "capitals": _vote(bad=_share("n_upper", "word_chars") > 0.3),
        "repeated words": _vote(bad=_share("n_repeat_words", "n_words") > 0.15),
        "repeated lines": _vote(bad=_share("n_dup_lines", "n_lines") > 0.2),
        "short words": _vote(bad=short < 0.12, good=short.between(0.2, 0.7)),
        "word length": _vote(bad=(length < 2.5) | (length > 11), good=length.between(3.5, 8.5)),
    }


def fit(votes: np.ndarray, texts: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The probability that a text is good, for each pattern of votes.

    ``votes`` has a row for each pattern that occurs, ``texts`` how many texts show it. Starts
    from the majority of votes and repeats until no probability moves any more; each class
    keeps a pseudo-count in every rule, so that no single vote decides.
    """
    good = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
    while True:
        log_odds = np.zeros(len(votes))
        for weight, sign in ((good * texts, 1), ((1 - good) * texts, -1)):
            log_odds += sign * np.log(weight.sum() + 1)
            for rule in votes.T:
                cast = np.array([weight[rule == v].sum() for v in (-1, 0, 1)]) + 1
                log_odds += sign * np.log(cast / cast.sum())[rule + 1]
        after = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(after - good).max(initial=0) < tolerance:
            return after
        good = after


def assess(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The traits of each text, whether it fails the base rules, its quality, and the verdict.

    Returns doc_id, the ``TRAITS``, base_failed, quality (0 to 1) and kept. Null and empty
    texts have no words and fail; repeated rows are judged each; ties (0.5) are kept; other
    columns are ignored and an empty table gives an empty result.
    """
    read = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{t} long" for t in TRAITS)
    seen = materialize(read.mapInArrow(_trait_rows, schema), "quality-traits")
    names = list(rules())
    pattern = F.concat_ws(",", *(rule.cast("string") for rule in rules().values()))
    seen = seen.withColumn("votes", pattern)
    patterns = seen.where("n_words > 0").groupBy("votes").count().collect()  # at most 3 ** rules
    spark = docs.sparkSession
    if patterns:
        votes = np.array([[int(v) for v in p.votes.split(",")] for p in patterns]).reshape(-1, len(names))
        good = fit(votes, np.array([p["count"] for p in patterns], float))
    else:
        good = []
    quality = spark.createDataFrame([(p.votes, float(g)) for p, g in zip(patterns, good, strict=True)], "votes string, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED) * F.col("n_words"))
    judged = seen.join(F.broadcast(quality), "votes", "left").withColumn("base_failed", failed)
    judged = judged.withColumn("quality", F.when(F.col("n_words") > 0, F.col("quality")).otherwise(0.0))
    return judged.select("doc_id", *TRAITS[:5], "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality", *TRAITS[5:], "votes")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return assess(documents(spark, tables_dir))
