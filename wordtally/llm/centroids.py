"""Exact k-means over whole-number vectors whose components are packed by bit plane.

Bit i of a vector's 64 components forms one 64-bit word, its plane i. The dot product of two
vectors is then a weighted sum of the bits that their planes share, counted by AND and
popcount, so distances are exact integers and the same on every machine. A vector takes 8
bytes a plane, and only planes are written, read and summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import table
from wordtally.workspace import materialize

#: Components of a vector: the bits of one machine word.
COMPONENTS = 64
#: A component x stands for the whole number floor(SCALE * x).
SCALE = 1024
CLUSTERS, ROUNDS = 8, 10
#: Planes beyond which a squared distance could leave 64 bits.
_MOST_PLANES = 28


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes (rows x planes) of whole numbers (rows x 64) in two's complement."""
    out = np.empty((len(values), planes), np.uint64)
    for i in range(planes):
        bits = np.packbits((values >> i & 1).astype(np.uint8), axis=1, bitorder="little")
        out[:, i] = bits.view(np.uint64)[:, 0]
    return out


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the sign."""
    worth = 1 << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of every row of planes ``a`` with every row of planes ``b``."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(weights(a.shape[1])):
        for j, right in enumerate(weights(b.shape[1])):
            total += left * right * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return total


def total(planes: np.ndarray) -> np.ndarray:
    """The sum of vectors, component by component."""
    bits = np.unpackbits(planes.view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return weights(planes.shape[1]) @ bits.reshape(-1, COMPONENTS)


def _planes_of(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, planes)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and the squared distance to it."""
    packed = pack(centroids, vectors.shape[1])
    own = np.zeros(len(vectors), np.int64)
    worth = weights(vectors.shape[1])
    for i, left in enumerate(worth):
        for j, right in enumerate(worth[: i + 1]):
            shared = np.bitwise_count(vectors[:, i] & vectors[:, j]).astype(np.int64)
            own += left * right * shared * (1 if i == j else 2)
    squares = own[:, None] - 2 * dot(vectors, packed) + (centroids**2).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(best)), best]


def _packed(vectors: DataFrame, planes: int) -> DataFrame:
    """id, planes of vectors given as id, whole (64 whole numbers)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whole").flatten().to_numpy().reshape(-1, COMPONENTS)
            packed = [row.tobytes() for row in pack(values, planes)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "planes"])

    return vectors.mapInArrow(rows, f"id {vectors.schema['id'].dataType.simpleString()}, planes binary")


def _moved(vectors: DataFrame, centroids: np.ndarray, planes: int) -> np.ndarray:
    """The centroids after one round; those without a vector stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, added = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            read = _planes_of(batch.column("planes"), planes)
            cluster, _ = _nearest(read, centroids)
            held += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                added[c] += total(read[cluster == c])
        columns = [pa.array(np.arange(len(centroids))), pa.array(held), pa.array(list(added), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "held", "added"])

    parts = vectors.select("planes").mapInArrow(sums, "cluster long, held long, added array<long>")
    each = [F.sum(F.col("added")[i]).alias(f"c{i}") for i in range(COMPONENTS)]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("held").alias("held"), *each).where("held > 0").collect():  # a row a cluster
        moved[row.cluster] = [row[f"c{i}"] // row.held for i in range(COMPONENTS)]
    return moved


def cluster(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS
) -> DataFrame:
    """Group vectors around centroids: key, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors with other than 64 components, or with a null or non-finite one, are left out;
    those left count as whole numbers floor(1024 * x). Centroids start as the vectors whose
    keys have the smallest SHA-256, and after each round are the floor of their vectors' mean.
    Fewer vectors than clusters give fewer clusters, no vectors no rows. Repeated rows count
    each; other columns are ignored. Components of 65,536 and more are refused, as squared
    distances between them may not fit 64 bits.
    """
    spark = vectors.sparkSession
    read = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = read.where((F.size("v") == COMPONENTS) & finite).select("id", F.transform("v", lambda x: F.floor(SCALE * x)).alias("whole"))
    largest = whole.agg(F.max(F.greatest(F.array_max("whole"), -1 - F.array_min("whole")))).first()[0]
    planes = int(largest or 0).bit_length() + 1
    if planes > _MOST_PLANES:
        raise ValueError(f"a component of about {largest / SCALE:.3g} is too large for exact distances")
    order = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "whole").limit(clusters).collect()
    centroids = np.array([row.whole for row in first], np.int64).reshape(-1, COMPONENTS)
    packed = materialize(_packed(whole, planes), "bit-planes")
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(packed, centroids, planes)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, squares = _nearest(_planes_of(batch.column("planes"), planes), centroids)
            columns = [batch.column("id"), pa.array(best, pa.int32()), pa.array(squares, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    kind = packed.schema["id"].dataType.simpleString()
    placed = materialize(packed.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    found = placed.join(F.broadcast(of_clusters), "cluster")  # a row a cluster
    return found.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of the embeddings table."""
    return cluster(table(spark, tables_dir, "embeddings"))
