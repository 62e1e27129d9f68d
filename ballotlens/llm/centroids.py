"""Group vectors around centroids with exact integer arithmetic.

The distances of every vector to a few fixed pivots are worked out once and stored. Seen from
the pivots, a vector is the apex of a simplex: its coordinates inside the pivots' own space and
its height above it. Two apexes give a lower and an upper bound on the distance of their
vectors, since only the angle between the two heights is unknown. In every round, a centroid
whose lower bound exceeds the smallest upper bound cannot be the nearest; the others are
compared exactly.

Vectors are turned into whole numbers, ``floor(scale * x)``. Vectors that are null, of another
length, or hold null or infinite components or NaN take no part, nor do those with a whole
number beyond 2**26, whose squared distances could exceed 64 bits. Repeated rows count as often
as they occur. With fewer vectors than clusters, every vector starts one. An empty table gives
no rows. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import stored

LARGEST = 2**26
# Pivots, taken from the first centroids.
PIVOTS = 8
# Vectors compared at a time: bounds the memory of a task.
PIECE_ROWS = 8192


def whole_vectors(table: DataFrame, id_column: str, vector: str, size: int, scale: int) -> DataFrame:
    """The id and the whole numbers of every vector that takes part."""
    numbers = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False))
    usable = table.where(F.size(vector) == size).where(F.forall(vector, fits))
    return usable.select(F.col(id_column).alias("id"), F.transform(numbers, lambda x: x.cast("int")).alias("numbers"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every point."""
    return np.stack([((vectors - point) ** 2).sum(axis=1) for point in points], axis=1)


class PivotSpace:
    """Turns squared distances to pivots into apex coordinates."""

    def __init__(self, pivots: np.ndarray) -> None:
        edges = (pivots[1:] - pivots[0]).astype(float)
        self.used, rows = [], []
        for k, edge in enumerate(edges, 1):  # a pivot in the space of the earlier ones adds nothing
            rest = edge.copy()
            for _ in range(2):
                for row in rows:
                    rest -= (rest @ row) * row
            if np.linalg.norm(rest) > 1e-6 * (1 + np.linalg.norm(edge)):
                rows.append(rest / np.linalg.norm(rest))
                self.used.append(k)
        kept = edges[[k - 1 for k in self.used]]
        self.lengths = (kept ** 2).sum(axis=1)
        self.solve = np.linalg.inv(np.array(rows) @ kept.T) if rows else np.zeros((0, 0))

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' space, then the height above it."""
        squared = squared.astype(float)
        inner = (squared[:, :1] + self.lengths - squared[:, self.used]) / 2 @ self.solve
        height = np.sqrt(np.maximum(squared[:, 0] - (inner ** 2).sum(axis=1), 0))
        return np.concatenate([inner, height[:, None]], axis=1)


def possible(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Whether each centroid can be the nearest of each vector, both given by their apexes."""
    inner = ((vectors[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(axis=2)
    height, other = vectors[:, -1:], centroids[:, -1]
    lower, upper = inner + (height - other) ** 2, inner + (height + other) ** 2
    # The margin covers rounding, which grows with the distances to the pivots.
    margin = 1e-6 * (1 + (vectors ** 2).sum(axis=1, keepdims=True) + (centroids ** 2).sum(axis=1))
    return lower - margin <= (upper + margin).min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, squared: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest, if several are as near) and squared distance."""
    space = PivotSpace(pivots)
    candidates = possible(space.apexes(squared), space.apexes(squared_distances(centroids, pivots)))
    best, cluster = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), dtype=np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(candidates[:, k])
        found = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = found < best[rows]
        best[rows[closer]], cluster[rows[closer]] = found[closer], k
    return cluster, best


def _first(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    hashed = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(hashed.alias("hash"), "numbers").orderBy("hash", "numbers").limit(clusters).collect()
    return np.array([row["numbers"] for row in rows], dtype=np.int64)


def _moved(cached: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), size)
            cluster, _ = nearest(vectors, _matrix(batch.column(1), len(pivots)), centroids, pivots)
            np.add.at(total, cluster, np.append(vectors, np.ones((len(vectors), 1), dtype=np.int64), axis=1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "value"])

    # One row per centroid and component reaches the driver.
    found = cached.select("numbers", "distances").mapInArrow(sums, "at long, value long").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(k * (size + 1), dtype=np.int64)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    total = total.reshape(k, size + 1)
    filled = total[:, -1:] > 0
    return np.where(filled, total[:, :-1] // np.where(filled, total[:, -1:], 1), centroids)


def clustered(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
              clusters: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster and squared distance of every vector, with the inertia and digest of its centroid."""
    schema = f"{id_column} {dict(table.dtypes)[id_column]}, cluster int, distance long"
    whole = whole_vectors(table, id_column, vector, size, scale)
    centroids = _first(whole, clusters)
    if not len(centroids):
        empty = table.sparkSession.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
        return empty
    pivots = centroids[:PIVOTS]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PIECE_ROWS):
                yield batch.slice(at, PIECE_ROWS)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = squared_distances(_matrix(batch.column(1), size), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], names=["id", "numbers", "distances"])

    id_type = whole.schema["id"].dataType.simpleString()
    cached = stored(whole.mapInArrow(measured, f"id {id_type}, numbers array<int>, distances array<long>"), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(cached, centroids, pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = nearest(_matrix(batch.column(1), size), _matrix(batch.column(2), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=[id_column, "cluster", "distance"])

    result = stored(cached.mapInArrow(assigned, schema), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    by_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return result.withColumns({
        "cluster_inertia": by_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long"),
        "inertia": F.lit(sum(inertia.values())).cast("long"),
        "centroid_sha256": by_cluster(digests)})


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of the embeddings of a folder."""
    return clustered(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
