"""Topics learned from the words that posts share: latent Dirichlet allocation by online variational Bayes.

Each step draws posts anew, spreads every word of a drawn post over the topics, and moves the
topics towards these sums. Tasks work on blocks of posts of similar length at once and send
only sums per word, so a step costs one pass over the posts and the model's size in memory.
Several random starts share each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as S

# A post's topics are settled when their weights, which add up to about its number of words, move less than this on average.
TOLERANCE = 1e-3
# Words of the posts worked on at once: their weights for all topics nearly fit in a core's cache.
BLOCK_WORDS = 1 << 14
# Words of the posts kept in one row.
ROW_WORDS = 1 << 16
# How fast later steps count for less.
DECAY = 0.51
# Keeps divisions defined for words that no topic of a post explains.
TINY = np.float32(1e-30)


@dataclass
class TopicModel:
    """``weights`` has a row per topic and a column per word; ``prior`` is each topic's weight in a post before reading it."""

    vocabulary: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per word with its weight in each topic; the row without a word holds the prior."""
        rows = [(None, self.prior.tolist()), *zip(self.vocabulary, self.weights.T.tolist())]
        spark.createDataFrame(rows, "word string, weights array<double>").write.parquet(path)


def digamma(x: np.ndarray) -> np.ndarray:
    z = 1 / (x + 6)
    y = z * z
    return -np.log(z) - z / 2 - y * (1 / 12 - y * (1 / 120 - y / 252)) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 6
    return 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + 1 / (42 * z**7) + sum(1 / (x + i)**2 for i in range(6))


def log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + 6
    rising = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(rising)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) with one exponential, exact to single precision."""
    z = 1 / (x + 4)
    t = x * (x + 3)
    return np.exp(-z * (0.5 + z * (1 / 12 - z * z / 120)) - (2 * x + 3) * (2 * t + 2) / (t * (t + 2))) / z


def _log_likely(weights: np.ndarray) -> np.ndarray:
    return digamma(weights) - digamma(weights.sum(axis=1, keepdims=True))


def _likely(weights: np.ndarray) -> np.ndarray:
    """How likely each topic is to use a word, relative to the likeliest topic; a last column of zeros fills up short posts."""
    logs = _log_likely(weights)
    return np.pad(np.exp(logs - logs.max(axis=0)), ((0, 0), (0, 1))).astype(np.float32)


def topic_weights(likely: np.ndarray, prior: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Topics by posts: the settled topic weights of posts given as columns of word ``places``."""
    base, words = prior.astype(np.float32)[:, None], likely.take(places, axis=1)
    found, rest = np.empty((len(prior), places.shape[1]), np.float32), np.arange(places.shape[1])
    weights = np.ones_like(found)
    while rest.size:
        share = _exp_digamma(weights)
        part = 1 / (np.einsum("kwp,kp->wp", words, share) + TINY)
        after = base + share * np.einsum("kwp,wp->kp", words, part)
        moving = np.abs(after - weights).mean(axis=0) > TOLERANCE
        weights = after
        # Settled posts leave once they are many, since this copies the others; take and compress keep posts side by side in memory.
        if moving.sum() <= 0.8 * rest.size:
            found[:, rest[~moving]] = weights[:, ~moving]
            rest, weights, words = rest[moving], weights.compress(moving, axis=1), words.compress(moving, axis=2)
    return found


def _blocks(offsets: np.ndarray, flat: np.ndarray, chosen: np.ndarray, fill: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``chosen`` posts that have words, longest first, with their places as columns filled up with ``fill``."""
    lengths = np.diff(offsets)
    chosen = chosen[lengths[chosen] > 0]
    chosen = chosen[np.argsort(-lengths[chosen], kind="stable")]
    while chosen.size:
        longest = lengths[chosen[0]]
        posts, chosen = np.split(chosen, [max(1, BLOCK_WORDS // longest)])
        at = np.arange(longest)[:, None]
        yield posts, np.where(at < lengths[posts], flat[np.minimum(offsets[posts] + at, flat.size - 1)], fill)


def _places(words: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each post's distinct known words as places in the vocabulary: where each post starts, and all places."""
    words = words.cast(pa.list_(pa.string()))
    post = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
    place = pc.fill_null(pc.index_in(words.flatten(), vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = np.unique((post * len(vocabulary) + place)[place >= 0])
    ends = np.cumsum(np.bincount(distinct // len(vocabulary), minlength=len(words)))
    return np.append(0, ends), distinct % len(vocabulary)


def known_words(posts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The words of all posts that are in the vocabulary, each once a post; a row holds the ``places`` of many posts, dealt evenly."""
    def row(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        lengths = np.concatenate([np.diff(offsets) for offsets, _ in parts])
        columns = np.append(0, np.cumsum(lengths)), np.concatenate([flat for _, flat in parts])
        return pa.RecordBatch.from_arrays([pa.array([column], pa.list_(pa.int32())) for column in columns], ["offsets", "places"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts = pa.array(vocabulary, pa.string()), []
        for batch in batches:
            parts.append(_places(batch.column(0), known))
            if sum(flat.size for _, flat in parts) >= ROW_WORDS:
                yield row(parts)
                parts = []
        if parts:
            yield row(parts)

    return (posts.select("words").mapInArrow(placed, "offsets array<int>, places array<int>")
            .repartition(posts.sparkSession.sparkContext.defaultParallelism))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for offsets, places in zip(*batch.columns):
            yield offsets.values.to_numpy(), places.values.to_numpy()


def _step_sums(places: DataFrame, starts: list[TopicModel], rate: float, seed: list[int]) -> np.ndarray:
    """Per start, topic and word, the drawn posts' sums; two more columns hold the sum of log topic shares and the number of posts."""
    k, size = starts[0].weights.shape
    models = [(_likely(start.weights), start.prior) for start in starts]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        total = np.zeros((len(models), k, size + 2))
        for offsets, flat in _rows(batches):
            for (likely, prior), into in zip(models, total):
                times = draw.poisson(rate, offsets.size - 1)
                for posts, words in _blocks(offsets, flat, np.flatnonzero(times), size):
                    weights = topic_weights(likely, prior, words)
                    share, n = _exp_digamma(weights), times[posts]
                    part = n / (np.einsum("kwp,kp->wp", likely.take(words, axis=1), share) + TINY)
                    for topic in range(k):
                        into[topic, :size] += np.bincount(words.ravel(), (share[topic] * part).ravel(), size + 1)[:size]
                    exact = weights.astype(float)
                    into[:, size] += (digamma(exact) - digamma(exact.sum(axis=0))) @ n
                    into[:, size + 1] += n.sum()
        at = np.flatnonzero(total.any(axis=(0, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, total[:, :, at].reshape(len(names), at.size))], ["place", *names])

    names = [f"s{i}" for i in range(len(models) * k)]
    found = (places.mapInArrow(sums, f"place long, {', '.join(f'{name} double' for name in names)}")
             .groupBy("place").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
    total = np.zeros((len(names), size + 2))
    total[:, found["place"].to_numpy()] = [found[name].to_numpy() for name in names]
    return total.reshape(len(models), k, size + 2)


def _next_prior(prior: np.ndarray, log_shares: np.ndarray, posts: float, pace: float) -> np.ndarray:
    """The prior after one Newton step towards the topic shares of the drawn posts."""
    slope = posts * (digamma(prior.sum()) - digamma(prior) + log_shares / posts)
    bend, common = -posts * trigamma(prior), posts * trigamma(prior.sum())
    moved = prior - pace * (slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    return moved if (moved > 0).all() else prior


def _bounds(places: DataFrame, models: list[TopicModel]) -> np.ndarray:
    """Per model, the lower bound of the log likelihood of all posts."""
    k, size = models[0].weights.shape
    ready = [(_likely(model.weights), np.append(_log_likely(model.weights).max(axis=0), 0), model.prior) for model in models]

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ready))
        for offsets, flat in _rows(batches):
            for at, (likely, scale, prior) in enumerate(ready):
                for _, words in _blocks(offsets, flat, np.arange(offsets.size - 1), size):
                    weights = topic_weights(likely, prior, words).astype(float)
                    logs = digamma(weights) - digamma(weights.sum(axis=0))
                    fits = np.log(np.einsum("kwp,kp->wp", likely.take(words, axis=1), np.exp(logs)) + TINY) + scale[words]
                    total[at] += (fits[words < size].sum() + ((prior[:, None] - weights) * logs + log_gamma(weights)).sum()
                                  - log_gamma(weights.sum(axis=0)).sum() + words.shape[1] * (log_gamma(prior.sum()) - log_gamma(prior).sum()))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(ready)), pa.int32()), pa.array(total)], ["model", "bound"])

    found = places.mapInArrow(bounds, "model int, bound double").groupBy("model").agg(F.sum("bound")).collect()
    even = 1 / k
    return np.array([bound + ((even - model.weights) * _log_likely(model.weights) + log_gamma(model.weights) - log_gamma(even)).sum()
                     + (log_gamma(even * size) - log_gamma(model.weights.sum(axis=1))).sum()
                     for (_, bound), model in zip(sorted(found), models)])


def learn_topics(places: DataFrame, vocabulary: list[str], k: int, starts: int, steps: int, rate: float, offset: float,
                 prior: float, seed: int) -> TopicModel:
    """The best of several random ``starts``; every step draws posts with replacement, ``rate`` of their number."""
    models = [TopicModel(vocabulary, np.random.default_rng([seed, start]).gamma(100, 0.01, (k, len(vocabulary))), np.full(k, prior))
              for start in range(starts)]
    for step in range(1, steps + 1):
        pace = (offset + step) ** -DECAY
        for model, sums in zip(models, _step_sums(places, models, rate, [seed, step])):
            log_shares, posts = sums[:, -2], sums[0, -1]
            if posts:
                model.weights = (1 - pace) * model.weights + pace * (sums[:, :-2] * _likely(model.weights)[:, :-1] / rate + 1 / k)
                model.prior = _next_prior(model.prior, log_shares, posts, pace)
    return models[int(np.argmax(_bounds(places, models)))]


def with_main_topic(model: TopicModel, posts: DataFrame) -> DataFrame:
    """Adds each post's heaviest ``topic`` and its share there as ``weight``; posts without a known word are left out."""
    likely, prior, vocabulary = _likely(model.weights), model.prior, model.vocabulary
    at = posts.columns.index("words")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            topic, weight = np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows)
            for rows, words in _blocks(*_places(batch.column(at), known), np.arange(batch.num_rows), len(vocabulary)):
                weights = topic_weights(likely, prior, words)
                topic[rows], weight[rows] = weights.argmax(axis=0), weights.max(axis=0) / weights.sum(axis=0)
            found = pa.RecordBatch.from_arrays([*batch.columns, pa.array(topic), pa.array(weight)], [*batch.schema.names, "topic", "weight"])
            yield found.filter(pa.array(topic >= 0))

    return posts.mapInArrow(placed, S.StructType([*posts.schema, S.StructField("topic", S.IntegerType()), S.StructField("weight", S.DoubleType())]))
