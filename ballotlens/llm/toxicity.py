"""Score texts for toxicity with a factorization machine over hashed terms.

A word counts by a weight of its own and, with every other word of the text, by the product
of their factors. So a harmless word can turn a text toxic next to certain others, which sums
of single weights miss. Terms are whole words and their first letters, which also catch
inflected forms that no labelled text has.

The fit has two steps. The first learns weights and factors of the terms that tell something
by themselves. The second learns further factors of every term that is not rare, on what the
first leaves unexplained: two words that are harmless alone can only be told by their pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import annotated, documents
from ballotlens.llm.text_bytes import ALPHANUMERIC, row_of, text_pieces, word_hashes

TERM_BITS = 20
STEM_BYTES = (4, 5)
FACTORS = 4
# Labelled documents that the model is fitted on, chosen by a hash of their ids.
SAMPLE_ROWS = 12_000
# The most frequent terms always take part: they give other words their context.
CONTEXT_TERMS = 300
EPOCHS = 15
# Texts a term must stand in for factors of its own, and the pull to zero that removes the factors of all terms without use.
PAIR_TEXTS = 10
PAIR_PULL = 0.05
# Spread of these factors at the start: large enough that a useful pair grows before the pull removes it.
PAIR_START = 0.03
# Steps that the pull needs to remove the random start; small samples are gone through more often.
PAIR_STEPS = 700
# Toxic documents are few; each counts as so many.
TOXIC_WEIGHT = 3.0
BATCH = 256


def terms(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of each text, as pairs of row and hashed term; only ``known`` ones if given."""
    words, bounds, *stems = word_hashes(data, offsets, ALPHANUMERIC, STEM_BYTES)
    rows, found = row_of(bounds).astype(np.uint64), []
    for hashes in (words, *stems):
        ids = hashes >> np.uint64(64 - TERM_BITS)
        used = slice(None) if known is None else known[ids]
        found.append((rows[used] << np.uint64(TERM_BITS)) | ids[used])
    pairs = np.unique(np.concatenate(found))
    return (pairs >> np.uint64(TERM_BITS)).astype(np.int64), (pairs & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64)


@dataclass
class FactorizationMachine:
    bias: float
    ids: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of ``n`` texts whose terms stand at ``at`` in the model, and their factor sums."""
        sums = np.stack([np.bincount(rows, f[at], n) for f in self.factors.T], axis=1)
        squares = np.bincount(rows, (self.factors ** 2).sum(axis=1)[at], n)
        return self.bias + np.bincount(rows, self.weights[at], n) + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        place = np.full(1 << TERM_BITS, -1)
        place[self.ids] = np.arange(len(self.ids))
        out = [np.zeros(0)]
        for first, last, data, offsets in text_pieces(texts):
            rows, ids = terms(data, offsets, place >= 0)
            out.append(self.raw(rows, place[ids], last - first)[0])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


def chosen_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose texts differ from the others in label by more than chance explains, but for a few in all.

    This keeps words that happen to stand in a few toxic texts from being learned by heart.
    """
    count = np.bincount(np.concatenate(texts).astype(np.int64), minlength=1 << TERM_BITS)
    toxic = np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y] or [np.zeros(0)]).astype(np.int64), minlength=1 << TERM_BITS)
    used = np.flatnonzero(count)
    usual = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    own = np.clip(toxic[used] / count[used], 1e-9, 1 - 1e-9)
    surprise = count[used] * (own * np.log(own / usual) + (1 - own) * np.log((1 - own) / (1 - usual)))
    frequent = used[np.argsort(-count[used], kind="stable")[:CONTEXT_TERMS]]
    return np.union1d(used[surprise > np.log(len(used) + 1) - 3], frequent)


def fit(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit to the terms and labels (0 or 1) of a sample."""
    return with_pairs(fit_telling(texts, labels), texts, labels) if len(labels) else fit_telling(texts, labels)


def fit_telling(texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit the terms that :func:`chosen_terms` names, in small batches with step sizes per weight."""
    empty = FactorizationMachine(-5.0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)))
    if not len(labels):
        return empty
    sizes, every = np.array([len(t) for t in texts]), np.concatenate(texts).astype(np.int64)
    ids = chosen_terms(texts, labels)
    place = np.full(1 << TERM_BITS, -1)
    place[ids] = np.arange(len(ids))
    kept = place[every] >= 0
    sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes))
    every, bounds = place[every[kept]], np.append(0, np.cumsum(sizes))
    draw = np.random.default_rng(3)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorizationMachine(float(np.log(share / (1 - share))), ids, np.zeros(len(ids)), draw.normal(0, 0.01, (len(ids), FACTORS)))
    seen_w, seen_f = np.full(len(ids), 1e-2), np.full((len(ids), FACTORS), 1e-2)
    for epoch in range(EPOCHS):
        order = draw.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            chosen = order[start: start + BATCH]
            at = np.concatenate([every[bounds[k]: bounds[k + 1]] for k in chosen])
            rows = np.repeat(np.arange(len(chosen)), sizes[chosen])
            raw, sums = model.raw(rows, at, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * np.where(labels[chosen] > 0, TOXIC_WEIGHT, 1.0) / len(chosen) * 32
            model.bias -= 0.02 * float(error.sum()) / 32
            slope = np.bincount(at, error[rows], len(ids))
            seen_w += slope ** 2
            rate = 0.3 / np.sqrt(seen_w)
            moved = model.weights - rate * slope
            # Weights that the labels do not hold up return to zero.
            model.weights = np.where(slope != 0, np.sign(moved) * np.maximum(np.abs(moved) - rate * 0.005, 0), moved)
            for f in range(FACTORS):
                slope_f = np.bincount(at, error[rows] * sums[rows, f], len(ids)) - slope * model.factors[:, f]
                seen_f[:, f] += slope_f ** 2
                rate = 0.05 / np.sqrt(seen_f[:, f])
                moved = model.factors[:, f] - rate * slope_f
                model.factors[:, f] = np.where(slope_f != 0, np.sign(moved) * np.maximum(np.abs(moved) - rate * 0.005, 0), moved)
    used = (model.weights != 0) | (model.factors != 0).any(axis=1)
    return FactorizationMachine(model.bias, ids[used], model.weights[used], model.factors[used])


def with_pairs(model: FactorizationMachine, texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Add factors of every term in at least ``PAIR_TEXTS`` texts, fitted to what ``model`` leaves unexplained."""
    every = np.concatenate(texts).astype(np.int64)
    ids = np.union1d(model.ids, np.flatnonzero(np.bincount(every, minlength=1 << TERM_BITS) >= PAIR_TEXTS))
    place = np.full(1 << TERM_BITS, -1)
    place[ids] = np.arange(len(ids))
    old = place[model.ids]
    weights, told = np.zeros(len(ids)), np.zeros((len(ids), FACTORS))
    weights[old], told[old] = model.weights, model.factors
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    kept = place[every] >= 0
    rows, every = rows[kept], place[every[kept]]
    sizes = np.bincount(rows, minlength=len(texts))
    bounds = np.append(0, np.cumsum(sizes))
    known = FactorizationMachine(model.bias, ids, weights, told).raw(rows, every, len(texts))[0]
    draw = np.random.default_rng(4)
    factors, seen = draw.normal(0, PAIR_START, (len(ids), FACTORS)), np.full((len(ids), FACTORS), 1e-2)
    local = np.zeros(len(ids), np.int64)
    for epoch in range(max(EPOCHS, -(-PAIR_STEPS * BATCH // len(labels)))):
        order = draw.permutation(len(labels))
        for start in range(0, len(order), BATCH):
            chosen = order[start: start + BATCH]
            at = np.concatenate([every[bounds[k]: bounds[k + 1]] for k in chosen])
            rows = np.repeat(np.arange(len(chosen)), sizes[chosen])
            # Only the terms of the batch move.
            here = np.flatnonzero(np.bincount(at, minlength=len(ids)))
            local[here] = np.arange(len(here))
            at, own = local[at], factors[here]
            raw, sums = FactorizationMachine(0.0, here, np.zeros(len(here)), own).raw(rows, at, len(chosen))
            raw += known[chosen]
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * np.where(labels[chosen] > 0, TOXIC_WEIGHT, 1.0) / len(chosen) * 32
            slope = np.bincount(at, error[rows], len(here))
            for f in range(FACTORS):
                slope_f = np.bincount(at, error[rows] * sums[rows, f], len(here)) - slope * own[:, f]
                seen[here, f] += slope_f ** 2
                rate = 0.05 / np.sqrt(seen[here, f])
                moved = own[:, f] - rate * slope_f
                factors[here, f] = np.sign(moved) * np.maximum(np.abs(moved) - rate * PAIR_PULL, 0)
    factors = np.hstack([told, factors])
    used = (weights != 0) | (factors != 0).any(axis=1)
    return FactorizationMachine(model.bias, ids[used], weights[used], factors[used])


def learned(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> FactorizationMachine:
    """Fit to at most ``SAMPLE_ROWS`` labelled rows (``labels`` has ``doc_id`` and ``toxic``)."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).withColumnRenamed("doc_id", "labelled_id")
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text")).join(
        F.broadcast(sample), F.col("key") == F.col("labelled_id")).select("toxic", "text")

    def describe(texts: pa.Array) -> list[pa.Array]:
        out = []
        for first, last, data, offsets in text_pieces(texts):
            row, ids = terms(data, offsets)
            out += np.split(ids.astype(np.int32), np.searchsorted(row, np.arange(1, last - first)))
        return [pa.array(out, pa.list_(pa.int32()))]

    found = annotated(rows, "text", ["toxic"], "terms array<int>", describe).select("row.toxic", "terms").toArrow()
    return fit([t.values.to_numpy() for t in found["terms"]], found["toxic"].to_numpy().astype(float))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score between 0 and 1 for every document, learned from the labels that are not held out."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learned(docs, labels.where(~held_out))
    found = annotated(docs, "text", ["doc_id"], "score double", lambda t: [pa.array(model.score(t))]).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
