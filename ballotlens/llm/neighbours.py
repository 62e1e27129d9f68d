"""Find the vectors with the largest inner products, by random projections and a kd-tree.

Every vector gets a place in a space of few dimensions by a Gaussian projection. There, the
squared distance of two places, divided by that of the vectors, follows a chi-square
distribution. A query therefore looks at candidates in the order of their distance in that
space and stops once a nearer neighbour would have to lie outside an unlikely tail.

Inner products become distances by giving every candidate one more component, which brings all
candidates to the length of the longest one; queries are scaled to that length.

The cells of the kd-tree are fitted on a bounded sample, and every vector is indexed. Candidates
are packed into blocks of one cell, and queries into blocks too. Each query block first
searches one block of its own cell. The neighbours found there bound the cells it must visit.

Only vectors of the most common length take part. Those that are null or zero, hold null or
infinite components or NaN, have no id, or a length too great for a double, take no part.
Repeated rows count once. An id with several vectors is searched with each and found by the
best of them. Of equal vectors, only the smallest ids can be among the nearest, so no more
than those are indexed. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.storage import stored

DIMENSIONS = 8
# Chance, for each true neighbour, that the search has not stopped before reaching it.
CONFIDENCE = 0.97
# Places on which the tree is fitted, and the fewest of them in a cell.
SAMPLE_ROWS = 20_000
CELL_SAMPLE = 16
BLOCK_ROWS = 4096
LEAF_ROWS = 128
QUERY_ROWS = 512
# Queries with equal vectors are searched once in each of so many groups, which spreads their results.
GROUPS = 16


def chi_square_bound(share: float, dimensions: int) -> float:
    """The value below which this share of a chi-square distribution lies, for even dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        term = total = 1.0
        for k in range(1, dimensions // 2):
            term *= middle / 2 / k
            total += term
        low, high = (middle, high) if 1 - exp(-middle / 2) * total < share else (low, middle)
    return high


def box_distances(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every place to every box."""
    total = np.zeros((len(places), len(low)))
    for k in range(places.shape[1]):
        at = places[:, k, None]
        total += np.maximum(np.maximum(low[:, k] - at, at - high[:, k]), 0) ** 2
    return total


class Tree:
    """A complete kd-tree, cut at the medians of the widest dimensions."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        d = points.shape[1]
        self.axes, self.cuts = [], []
        self.low, self.high = np.full((1, d), -np.inf), np.full((1, d), np.inf)
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(depth):
            n = len(self.low)
            axes, cuts = np.zeros(n, dtype=np.int64), np.zeros(n)
            for k in range(n):
                inside = points[node == k]
                if len(inside):
                    axes[k] = np.argmax(np.ptp(inside, axis=0))
                    cuts[k] = np.median(inside[:, axes[k]])
            self.axes.append(axes)
            self.cuts.append(cuts)
            node = self._below(node, points, axes, cuts)
            self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            self.high[2 * np.arange(n), axes] = cuts
            self.low[2 * np.arange(n) + 1, axes] = cuts

    @staticmethod
    def _below(node: np.ndarray, points: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return 2 * node + (points[np.arange(len(points)), axes[node]] > cuts[node])

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell of every place."""
        node = np.zeros(len(points), dtype=np.int64)
        for axes, cuts in zip(self.axes, self.cuts):
            node = self._below(node, points, axes, cuts)
        return node


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


@dataclass
class Space:
    """The projection of vectors of one size, the longest of which has the length ``longest``."""

    size: int
    longest: float
    neighbours: int

    def _projection(self) -> np.ndarray:
        return np.random.default_rng(5).normal(size=(self.size + 1, DIMENSIONS))

    def candidate_places(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1, keepdims=True), 0))
        return np.concatenate([scaled, rest], axis=1) @ self._projection()

    def query_places(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self._projection()[:-1]

    def reach(self, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Squared distance between places at which the search for inner products above ``least`` stops."""
        share = np.maximum(least / np.linalg.norm(vectors, axis=1) / self.longest, -1)
        return chi_square_bound(CONFIDENCE, DIMENSIONS) * (2 - 2 * share) + 1e-9

    def search(self, queries: np.ndarray, least: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look through one block of candidates, which lie in the order of their leaves.

        Returns the raised bounds, and the query and candidate of each pair that reaches them.
        """
        starts = np.arange(0, len(vectors), LEAF_ROWS)
        places = self.candidate_places(vectors)
        low, high = np.minimum.reduceat(places, starts), np.maximum.reduceat(places, starts)
        gaps = box_distances(self.query_places(queries), low, high)
        order, row = np.argsort(gaps, axis=1), np.arange(len(queries))
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * self.longest
        best, least = np.full((len(queries), self.neighbours), -np.inf), least.copy()
        pairs = [np.zeros((3, 0))]
        for turn in range(len(starts)):
            leaf = order[:, turn]
            open_rows = gaps[row, leaf] <= self.reach(queries, least)
            if not open_rows.any():
                break
            for k in np.unique(leaf[open_rows]):
                rows, at = np.flatnonzero(open_rows & (leaf == k)), starts[k]
                products = queries[rows] @ vectors[at: at + LEAF_ROWS].T
                best[rows] = -np.partition(-np.concatenate([best[rows], products], axis=1), self.neighbours - 1, axis=1)[:, : self.neighbours]
                least[rows] = np.maximum(least[rows], best[rows].min(axis=1) - slack[rows])
                q, c = np.nonzero(products >= least[rows, None] - slack[rows, None])
                pairs.append(np.stack([rows[q], c + at, products[q, c]]))
        q, c, product = np.concatenate(pairs, axis=1)
        q, c = q.astype(np.int64), c.astype(np.int64)
        kept = product >= least[q] - slack[q]
        return least, q[kept], c[kept]


def _packed(rows: DataFrame, tree: Tree, places, size: int, columns: dict[str, str], block_rows: int) -> DataFrame:
    """Blocks of rows of one cell, numbered within it: lists of ``columns`` and all components in one list.

    Rows of a cell lie together, and a block ends where the next cell begins, so a task holds one
    block at a time, however large a cell is.
    """
    names, types = list(columns), list(columns.values())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.cells(places(_matrix(batch.column(len(names)), size)))
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *batch.columns], names=["cell", *names, "vector"])

    def block(cell: int, number: int, rows: pa.Table) -> pa.RecordBatch:
        vectors = _matrix(rows["vector"].combine_chunks(), size)
        own = places(vectors)
        leaves = Tree(own, max(0, int(np.ceil(np.log2(len(own) / LEAF_ROWS))))).cells(own)
        order = np.argsort(leaves, kind="stable")
        lists = [pa.ListArray.from_arrays([0, len(rows)], rows[name].combine_chunks().take(order)) for name in names]
        flat = pa.ListArray.from_arrays([0, vectors.size], pa.array(vectors[order].ravel()))
        return pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), pa.array([number], pa.int32()), *lists, flat],
                                          names=["cell", "number", *names, "vectors"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, held = None, 0, []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for first, last in zip(bounds, bounds[1:]):
                if first == last:
                    continue
                if held and cells[first] != current:
                    yield block(current, number, pa.Table.from_batches(held))
                    held = []
                if cells[first] != current:
                    current, number = int(cells[first]), 0
                while first < last:
                    take = min(last - first, block_rows - sum(map(len, held)))
                    held.append(batch.slice(first, take))
                    first += take
                    if sum(map(len, held)) == block_rows:
                        yield block(current, number, pa.Table.from_batches(held))
                        held, number = [], number + 1
        if held:
            yield block(current, number, pa.Table.from_batches(held))

    fields = ", ".join(f"{name} {kind}" for name, kind in zip(names, types))
    lists = ", ".join(f"{name} array<{kind}>" for name, kind in zip(names, types))
    in_cells = rows.select(*names, "vector").mapInArrow(placed, f"cell int, {fields}, vector {dict(rows.dtypes)['vector']}")
    return in_cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(blocks, f"cell int, number int, {lists}, vectors array<double>")


def _usable(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = table.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).where("id is not null")
    return rows.where(F.forall("vector", finite)).withColumn("square", squares).where((F.col("square") > 0) & (F.col("square") < float("inf")))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a digest of the components, equal for equal vectors."""
    for batch in batches:
        vectors = _matrix(batch.column(1), len(batch.column(1)[0])) + 0.0 if len(batch) else []
        digests = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in vectors]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=["id", "vector", "digest"])


def nearest_neighbours(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", every: int = 20,
                       neighbours: int = 20) -> DataFrame:
    """The nearest rows of every row whose id is divisible by ``every``: query_id, rank, the id and score."""
    kinds = dict(table.dtypes)
    schema = f"query_id {kinds[id_column]}, rank int, {id_column} {kinds[id_column]}, score double"
    usable = _usable(table, id_column, vector)
    common = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("square").alias("square")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    # One more than asked for, since a query finds itself.
    size, wanted = common["size"], neighbours + 1
    space = Space(size, float(np.sqrt(common["square"])), wanted)
    rows = stored(usable.where(F.size("vector") == size).select("id", "vector")
                  .mapInArrow(_digested, f"id {kinds[id_column]}, vector {kinds[vector]}, digest binary"), "vectors")

    equal = Window.partitionBy("digest").orderBy("id")
    candidates = stored(rows.withColumn("place", F.dense_rank().over(equal)).where(F.col("place") <= wanted)
                        .dropDuplicates(["digest", "id"]).drop("place"), "candidates")
    sample = candidates.orderBy("digest", "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    points = space.candidate_places(_matrix(sample, size))
    depth = int(np.ceil(np.log2(max(1, min(common["n"] / BLOCK_ROWS, len(points) / CELL_SAMPLE)))))
    tree = Tree(points, depth)
    blocks = stored(_packed(candidates, tree, space.candidate_places, size, {"id": kinds[id_column]}, BLOCK_ROWS), "blocks")

    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS)).cast("string").cast("binary")
    asked = rows.where(F.col("id") % every == 0).withColumn("query", F.concat("digest", group))
    questions = _packed(asked.dropDuplicates(["query"]), tree, space.query_places, size, {"query": "binary"}, QUERY_ROWS)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                queries, near = (_matrix(batch.column(c).slice(k, 1), size) for c in (1, 2))
                least = np.full(len(queries), -np.inf)
                if len(near):
                    least = space.search(queries, least, near)[0]
                gaps = box_distances(space.query_places(queries), tree.low, tree.high)
                cells = np.flatnonzero((gaps <= space.reach(queries, least)[:, None]).any(axis=0))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(k, 1) for c in (0, 1)), pa.array([least]), pa.array([cells.astype(np.int32)])],
                                                 names=["query", "queries", "least", "cells"])

    first = blocks.where("number = 0").select("cell", F.col("vectors").alias("near"))
    questions = questions.withColumnRenamed("vectors", "queries").join(first, "cell", "left").select("query", "queries", "near")
    questions = stored(questions.mapInArrow(bounded, "query array<binary>, queries array<double>, least array<double>, cells array<int>"), "questions")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                query, least, ids = (batch.column(c)[k].values for c in (0, 2, 3))
                queries, vectors = (_matrix(batch.column(c).slice(k, 1), size) for c in (1, 4))
                _, q, c = space.search(queries, least.to_numpy(zero_copy_only=False), vectors)
                # Summed row by row, so that equal vectors get equal scores.
                scores = (queries[q] * vectors[c]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([query.take(pa.array(q)), ids.take(pa.array(c)), pa.array(scores)], names=["query", "id", "score"])

    visits = questions.select("query", "queries", "least", F.explode("cells").alias("cell")).join(blocks, "cell")
    pairs = visits.select("query", "queries", "least", "id", "vectors").mapInArrow(searched, f"query binary, id {kinds[id_column]}, score double")
    best = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "id"))
    answers = pairs.withColumn("rank", best("query")).where(F.col("rank") <= wanted).drop("rank")
    found = asked.select(F.col("id").alias("query_id"), "query").join(answers, "query").where("id != query_id")
    found = found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", best("query_id")).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of a twentieth of the embeddings of a folder."""
    return nearest_neighbours(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
