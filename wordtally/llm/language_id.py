"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs. Three letters in a row are bound by multiplying
their vectors, each permuted by its place, which gives every trigram a vector unlike all
others. A text's profile is the bundle (sum) of its trigrams' vectors, a language's profile
the bundle of its texts'. A text belongs to the language with the closest profile by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents, sliced
from wordtally.llm.words import raw_text

#: Length of all vectors.
DIMENSIONS = 512
#: The language of texts without a letter.
UNDETERMINED = "und"
_CODES = 4096
_made: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For each code point: 0 if it isn't a letter, else a code of its lower-case form."""
    if "letters" not in _made:
        codes = np.zeros(0x110000, np.int16)
        for i in range(0x110000):
            if chr(i).isalpha():
                codes[i] = 1 + ord(chr(i).lower()[0]) % (_CODES - 1)
        _made["letters"] = codes
    return _made["letters"]


def _signs() -> np.ndarray:
    """Each code's vector, permuted for the first, second and third place."""
    if "signs" not in _made:
        signs = np.random.default_rng(20_011).integers(0, 2, (_CODES, DIMENSIONS), np.int8) * 2 - 1
        _made["signs"] = np.stack([np.roll(signs, place, axis=1) for place in range(3)])
    return _made["signs"]


def _distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and for each value its place among them; without a sort if few are possible."""
    if bound > 1 << 21:
        return np.unique(values, return_inverse=True)
    found = np.flatnonzero(np.bincount(values, minlength=1))
    place = np.zeros(bound + 1, np.int32)
    place[found] = np.arange(len(found))
    return found, place[values]


def profiles(column: pa.Array) -> np.ndarray:
    """The profile of each text at length 1 (all zero without a letter)."""
    raw, offsets = raw_text(column)
    rows = len(offsets) - 1
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    row = np.repeat(np.arange(rows), np.diff(before[offsets]))
    code = _letters()[points]
    # what lies between words is one sign, also at both ends of a text
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 0) | (code[:-1] != 0) | (row[1:] != row[:-1])
    code, row = code[keep], row[keep]
    edge = np.flatnonzero(np.diff(row, prepend=-1, append=rows))
    code = np.concatenate([[0], np.insert(code, edge, 0), [0]]) if len(code) else np.zeros(0, np.int16)
    row = np.insert(row, edge, np.concatenate([row[edge[:-1]], row[-1:]])) if len(row) else row
    used = np.flatnonzero(np.bincount(code, minlength=1))
    place = np.zeros(_CODES, np.int64)
    place[used] = np.arange(len(used))
    dense, many = place[code], len(used)
    gram = (dense[:-2] * many + dense[1:-1]) * many + dense[2:]
    real = code[1:-1] != 0
    grams, gram = _distinct(gram[real], many**3)
    signs = _signs()
    first, second, third = used[grams // many**2], used[grams // many % many], used[grams % many]
    vectors = (signs[0, first] * signs[1, second] * signs[2, third]).astype(np.float32)
    out = np.zeros((rows, DIMENSIONS), np.float32)
    row = row[real]
    step = max(1, 2_000_000 // max(1, len(grams)))
    for a in range(0, rows, step):
        part = slice(*np.searchsorted(row, [a, a + step]))
        n = min(step, rows - a)
        counts = np.bincount((row[part] - a) * len(grams) + gram[part], minlength=n * len(grams)).reshape(n, -1)
        out[a : a + n] = counts.astype(np.float32) @ vectors
    size = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, size, out=np.zeros_like(out), where=size > 0)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in sliced(batches):
        found, langs = profiles(batch.column("text")), np.array(batch.column("lang").to_pylist())
        for lang in np.unique(langs):
            sums[lang] = sums.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=float)
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "profile"])


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language from texts and their labels (columns text and lang)."""
    parts = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(_bundled, "lang string, profile array<double>")
    summed = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("profile")).collect()  # one per language
    found = {r.lang: np.array([x.value for x in r.profile]) for r in sorted(rows, key=lambda r: r.lang)}
    return {lang: v / np.linalg.norm(v) for lang, v in found.items() if v.any()}


def predict(docs: DataFrame, languages: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Add lang_pred and score (the cosine, 0 at least) to the ``keep`` columns of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as all are when no
    language has been learned. Ties go to the language first in order.
    """
    names = np.array([*languages, UNDETERMINED], object)
    matrix = np.array([*languages.values()], np.float32).reshape(-1, DIMENSIONS)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = profiles(batch.column("text"))
            near = found @ matrix.T if len(matrix) else np.zeros((len(found), 1), np.float32)
            best = np.where(found.any(axis=1), near.argmax(axis=1), len(languages))
            score = np.clip(near.max(axis=1), 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score)], [*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(closest, f"{schema}, lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of documents that no profile is learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and predict all.

    Returns doc_id, held_out, lang_pred and score. Repeated rows get a row each, documents
    without an id are held out, other columns are ignored, an empty table gives an empty result.
    """
    read = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    return predict(read, learn(read.where("not held_out")), ["doc_id", "held_out"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(documents(spark, tables_dir))
