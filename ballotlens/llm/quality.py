"""Score documents for quality with a Gaussian kernel over simple statistics of the text.

Random Fourier features turn the kernel into a linear model. Its ridge solution needs only
sums over the labelled rows, which every partition adds up for itself. Isotonic regression
over the scores of the same rows then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import annotated, documents, stored, summed
from ballotlens.llm.text_bytes import SPACED, row_of, text_pieces, word_hashes

N_STATISTICS = 12
N_FEATURES = 256
RIDGE = 1e-3
# Steps of the raw score over which calibration is fitted.
STEPS = 1000

_code = np.arange(256)
_GROUPS = [  # byte classes whose share of a text is a statistic
    (_code >= 0x41) & (_code <= 0x5A),
    np.isin(_code, list(b".,;:'\"()-")),
    np.isin(_code, list(b"!?")),
    np.isin(_code, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    (_code >= 0x30) & (_code <= 0x39),
    _code >= 0x80,
    _code == 0x0A,
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, word length, repetition, and shares of byte classes."""
    out = [np.zeros((0, N_STATISTICS))]
    for first, last, data, offsets in text_pieces(texts):
        n = last - first
        words, bounds = word_hashes(data, offsets, SPACED)
        count, size = np.diff(bounds), np.diff(offsets)
        rows = row_of(bounds)
        shares = np.zeros((n, N_STATISTICS))
        # The row in the top bits keeps equal words of different texts apart.
        seen = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
        different = np.bincount((seen >> np.uint64(40)).astype(np.int64), minlength=n)[:n]
        again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1]))
        some, filled = np.maximum(count, 1), np.maximum(size, 1)
        shares[:, 0] = np.log1p(count)
        shares[:, 1] = np.log1p(size / some)
        shares[:, 2] = different / some
        shares[:, 3] = np.bincount(rows[again], minlength=n)[:n] / some
        shares[:, 4] = np.log1p(count / np.maximum(different, 1))
        for k, group in enumerate(_GROUPS, 5):
            sums = np.append(0, np.cumsum(group[data], dtype=np.int64))
            shares[:, k] = np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / filled)
        out.append(shares)
    return np.concatenate(out)


@dataclass
class KernelModel:
    """A ridge model over random Fourier features, with calibrated output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(7)
        directions = draw.normal(size=(N_STATISTICS, N_FEATURES - 1)) / np.sqrt(N_STATISTICS)
        phases = draw.uniform(0, 2 * np.pi, N_FEATURES - 1)
        z = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ directions + phases) * np.sqrt(2 / N_FEATURES)
        return np.concatenate([waves, np.ones((len(z), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Between 0 and 1; 0.5 where nothing was learned."""
        if self.weights is None or not len(statistics):
            return np.full(len(statistics), 0.5)
        raw = np.concatenate([self.features(statistics[k: k + 8192]) @ self.weights for k in range(0, len(statistics), 8192)])
        return np.interp(raw, self.raw, self.calibrated)


def rising(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The means ``total / count`` made non-decreasing by pooling neighbours that violate the order."""
    pools: list[list[float]] = []
    for t, c in zip(total, count):
        pools.append([t, c, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t1, c1, n1 = pools.pop()
            pools[-1] = [pools[-1][0] + t1, pools[-1][1] + c1, pools[-1][2] + n1]
    return np.concatenate([np.full(int(n), t / c) for t, c, n in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def fit(labelled: DataFrame) -> KernelModel:
    """Learn from rows of ``statistics`` and ``label`` (0 or 1), all of them."""
    d, n = N_STATISTICS, N_FEATURES

    def moments(batch: pa.RecordBatch, total: np.ndarray) -> None:
        x = _matrix(batch.column(0))
        total += np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)])

    rows, *sums = np.split(summed(labelled, 1 + 2 * d, moments), [1, 1 + d])
    if rows[0] == 0:
        return KernelModel(np.zeros(d), np.ones(d))
    centre = sums[0] / rows[0]
    model = KernelModel(centre, np.sqrt(np.maximum(sums[1] / rows[0] - centre ** 2, 1e-6)))

    def equations(batch: pa.RecordBatch, total: np.ndarray) -> None:
        z, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
        total[: n * n] += (z.T @ z).ravel()
        total[n * n:] += z.T @ y

    found = summed(labelled, n * n + n, equations)
    model.weights = np.linalg.solve(found[: n * n].reshape(n, n) + RIDGE * rows[0] / n * np.eye(n), found[n * n:])

    def histogram(batch: pa.RecordBatch, total: np.ndarray) -> None:
        raw, y = model.features(_matrix(batch.column(0))) @ model.weights, batch.column(1).to_numpy(zero_copy_only=False)
        step = np.clip(((raw + 0.5) / 2 * STEPS).astype(int), 0, STEPS - 1)
        total += np.concatenate([np.bincount(step, minlength=STEPS), np.bincount(step, weights=y, minlength=STEPS)])

    count, total = np.split(summed(labelled, 2 * STEPS, histogram), 2)
    used = np.flatnonzero(count)
    model.raw = (used + 0.5) / STEPS * 2 - 0.5
    model.calibrated = rising(total[used], count[used])
    return model


def document_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with the statistics of its text."""
    listed = lambda t: [pa.array(list(text_statistics(t)), pa.list_(pa.float64()))]
    return annotated(docs, text, keep, "statistics array<double>", listed)


def learnable(key: str) -> F.Column:
    """Whether a document's label may be learned; the others are held out."""
    return F.crc32(F.col(key).cast("string")) % 3 != 1


def _labelled(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where(F.col("quality").isNotNull() & learnable("doc_id"))
    known = known.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").cast("double").alias("label"))
    return statistics.join(known, F.col("row.doc_id") == F.col("labelled_id")).select("statistics", "label")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score between 0 and 1 for every document, learned from the labels that are not held out."""
    statistics = stored(document_statistics(documents(spark, folder), ["doc_id"]), "statistics")
    model = fit(stored(_labelled(statistics, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")), "labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=["doc_id", "score"])

    id_type = statistics.schema["row"].dataType["doc_id"].dataType.simpleString()
    scores = statistics.select("row.doc_id", "statistics").mapInArrow(score, f"doc_id {id_type}, score double")
    return scores.select("doc_id", F.coalesce(~learnable("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least 0.5, with all their columns; all of them if no label is known."""
    statistics = document_statistics(docs, ["doc_id"], text)
    model = fit(stored(_labelled(statistics, labels), "labelled"))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    # Only the texts go to Python; the rows stay where they are.
    return docs.where(score(docs[text].cast("string")) >= 0.5)
