"""Ranked search of many requests over all documents, by groups of matched terms.

One pass over the texts keeps, for the terms that requests use, which documents hold them and
how often, in blocks of some thousand documents. In each block a bit mask says which terms of
a request a document matches. Documents with the same mask share a highest possible score, so
masks are scored from the highest down until no mask left can reach the results found.

Scores are whole numbers and exact: no document that belongs to the results is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import documents, release_memory, table
from wordtally.llm.words import NON_ALNUM, Words, pieces
from wordtally.operators.counts import top_k_per_group
from wordtally.workspace import materialize

#: Results for each request.
TOP = 20
#: Share of a document's length in its weight, in percent, and how much a repeated term counts.
LENGTH_SHARE, REPEATS = 25, 12
#: Documents and postings of a block.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 14, 1 << 20
#: Text of the requests that one pass answers; more requests take more passes.
REQUEST_BYTES = 4 << 20

_INDEX = (
    "doc_id array<long>, n array<long>, term array<int>, held array<int>, place array<int>, tf array<long>,"
    " n_docs long, n_terms long"
)


@dataclass
class Request:
    """The terms of a request, as places in the sorted vocabulary of all requests, and their repeats."""

    terms: np.ndarray
    times: np.ndarray


def requests_of(texts: list[list[str]]) -> tuple[np.ndarray, list[Request]]:
    """The sorted term numbers of all requests, and each request; a request may have several texts."""
    counts = [Counter(n for text in each for n in Words(pa.array([text]), True, NON_ALNUM).number.tolist()) for each in texts]
    vocabulary = np.array(sorted(set().union(*counts)), np.uint64)
    found = []
    for count in counts:
        numbers = np.array(sorted(count), np.uint64)
        found.append(Request(np.searchsorted(vocabulary, numbers), np.array([count[int(n)] for n in numbers], np.int64)))
    return vocabulary, found


class _Block:
    """Documents that hold terms of the vocabulary, gathered until they fill a block."""

    def __init__(self) -> None:
        self.ids, self.lengths, self.doc, self.term = [], [], [], []
        self.documents = self.postings = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray) -> None:
        self.doc.append(doc + self.documents)
        self.term.append(term)
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.documents += len(ids)
        self.postings += len(doc)

    def row(self) -> pa.RecordBatch:
        ids, n = np.concatenate(self.ids), np.concatenate(self.lengths)
        key = np.concatenate(self.term).astype(np.int64) * len(ids) + np.concatenate(self.doc)
        key, tf = np.unique(key, return_counts=True)
        term, place = np.divmod(key, max(len(ids), 1))
        terms, held = np.unique(term, return_counts=True)
        used = np.zeros(len(ids), bool)
        used[place] = True
        place = (np.cumsum(used) - 1)[place]
        lists = [ids[used], n[used], terms.astype(np.int32), held.astype(np.int32), place.astype(np.int32), tf]
        counts = [np.count_nonzero(n), n.sum()]
        columns = [pa.array([values]) for values in lists] + [pa.array([int(c)], pa.int64()) for c in counts]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "term", "held", "place", "tf", "n_docs", "n_terms"])


def build_index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The documents (doc_id, text) that hold each term of the vocabulary, a row per block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            ids, lengths = batch.column("doc_id").to_numpy(), np.zeros(len(batch), np.int64)
            docs_found, terms_found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, texts in pieces(batch.column("text"), NON_ALNUM):
                words = Words(texts, True, NON_ALNUM)
                np.add.at(lengths, row, np.diff(words.first))
                at = np.minimum(np.searchsorted(vocabulary, words.number), len(vocabulary) - 1)
                hit = vocabulary[at] == words.number
                docs_found.append(row[words.row[hit]])
                terms_found.append(at[hit])
            block.add(ids, lengths, np.concatenate(docs_found), np.concatenate(terms_found))
            if block.documents >= BLOCK_DOCUMENTS or block.postings >= BLOCK_POSTINGS:
                yield block.row()
                block = _Block()
        if block.documents:
            yield block.row()
        release_memory()

    return docs.mapInArrow(rows, _INDEX)


def _masks(request: Request, lists: dict[int, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents with a term of the request, the group of each, and the mask of each group as bits."""
    words = np.zeros((size, -(-len(request.terms) // 64)), np.uint64)
    for bit, term in enumerate(request.terms.tolist()):
        if term in lists:
            words[lists[term], bit // 64] |= np.uint64(1 << bit % 64)
    matched = np.flatnonzero(words.any(axis=1))
    group = np.zeros(len(matched), np.int64)
    for column in words[matched].T:
        _, part = np.unique(column, return_inverse=True)
        _, group = np.unique(group * (part.max(initial=0) + 1) + part, return_inverse=True)
    masks = np.zeros((group.max(initial=-1) + 1, words.shape[1]), np.uint64)
    masks[group] = words[matched]
    bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, : len(request.terms)]
    return matched, group, bits.astype(bool)


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _search_block(
    request: Request, worth: np.ndarray, ids: np.ndarray, lists: dict, gains: dict, found: tuple, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best results (ids, scores) of a request after one more block; ``worth`` has its terms' weights."""
    matched, group, masks = _masks(request, lists, len(ids))
    highest = np.array([gains[t].max() if t in gains else 0 for t in request.terms.tolist()], np.int64)
    reach = masks @ (worth * highest)
    members = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[members], np.arange(len(reach) + 1))
    order, done, width = np.argsort(-reach, kind="stable"), 0, 16
    while done < len(order):
        least = max(int(found[1][-1]), 1) if len(found[1]) == top else 1
        near = order[done : done + width]
        near = near[reach[near] >= least]
        if not len(near):
            break
        chosen = np.sort(np.concatenate([matched[members[edges[g] : edges[g + 1]]] for g in near]))
        score = np.zeros(len(chosen), np.int64)
        for term, weight in zip(request.terms.tolist(), worth.tolist(), strict=True):
            if term in lists:
                at = np.minimum(np.searchsorted(lists[term], chosen), len(lists[term]) - 1)
                score += np.where(lists[term][at] == chosen, weight * gains[term][at], 0)
        above = score > 0
        found = _best(np.append(found[0], ids[chosen[above]]), np.append(found[1], score[above]), top)
        done, width = done + width, 2 * width
    return found


def _results(index: DataFrame, requests: list[Request], size: int, top: int) -> DataFrame:
    """The best documents of each request and task: request, doc_id, score."""
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    holders = np.zeros(size, np.int64)
    pairs = index.select(F.explode(F.arrays_zip("term", "held")).alias("p")).groupBy("p.term").agg(F.sum("p.held").alias("df"))
    for row in pairs.collect():  # at most the terms of the requests
        holders[row.term] = row.df
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in requests]
        for batch in batches:
            for i in range(len(batch)):
                ids, n, term, held, place, tf = (batch.column(c)[i].values.to_numpy() for c in ("doc_id", "n", "term", "held", "place", "tf"))
                if not len(ids):
                    continue
                exact = n.astype(object) if int(n.max()) * LENGTH_SHARE * n_docs >= 1 << 63 else n
                length = (100 - LENGTH_SHARE + LENGTH_SHARE * exact * n_docs // n_terms).astype(np.int64)
                gain = 10**9 * tf // (1000 * tf + REPEATS * length[place])
                cuts = np.cumsum(held)[:-1]
                lists = dict(zip(term.tolist(), np.split(place, cuts), strict=True))
                gains = dict(zip(term.tolist(), np.split(gain, cuts), strict=True))
                for r, request in enumerate(requests):
                    found[r] = _search_block(request, weight[request.terms] * request.times, ids, lists, gains, found[r], top)
        number = np.repeat(np.arange(len(requests)), [len(ids) for ids, _ in found])
        columns = [pa.array(number), *(pa.array(np.concatenate(part)) for part in zip(*found, strict=True))]
        yield pa.RecordBatch.from_arrays(columns, ["request", "doc_id", "score"])

    return index.mapInArrow(rows, "request long, doc_id long, score long")


def search(docs: DataFrame, requests: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", request: str = "item_id") -> DataFrame:
    """The documents that match each request best: item_id, rank, doc_id, score.

    Terms are runs of letters and digits, A-Z as a-z. Rare terms and short documents score
    higher; equal scores go by document id. Requests that share an id are one request with
    the different texts of all; null and empty texts match nothing, and a request without
    matches has no rows. Documents without an id are left out; repeated ones are ranked each.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    read = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    asked = requests.select(F.col(request).alias("item"), F.col(text).alias("text")).where("text is not null").distinct()
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // REQUEST_BYTES
    kind = asked.schema["item"].dataType.simpleString()
    answers = spark.createDataFrame([], f"item {kind}, doc_id long, score long")
    for i in range(passes):
        texts: dict[object, list[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).collect():  # about REQUEST_BYTES
            texts.setdefault(row.item, []).append(row.text)
        vocabulary, terms = requests_of(list(texts.values()))
        if len(vocabulary):
            index = materialize(build_index(read, vocabulary), "search-index")
            names = spark.createDataFrame(list(enumerate(texts)), f"request long, item {kind}")
            found = _results(index, terms, len(vocabulary), top)
            answers = answers.unionAll(found.join(F.broadcast(names), "request").select("item", "doc_id", "score"))
    ranked = top_k_per_group(answers, ["item"], [F.col("score").desc(), F.col("doc_id").asc()], top)
    return ranked.select(F.col("item").alias(request), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(key), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
