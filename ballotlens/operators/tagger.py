"""Part-of-speech tags learned from hand-tagged sentences.

The tagger is a hidden Markov model: how often each tag follows another, and how often a
word, or the ending and shape of a word, has each tag. All of these are counts, so learning
is one pass over the sentences, added up by Spark, and the model is the table of counts. Its
size follows the vocabulary of the hand-tagged text, not the number of sentences.

A sentence gets its most likely sequence of tags. Known words lean on their own counts,
rare and unknown ones on their endings. Entities are maximal runs of proper nouns, as with
tags from the lexicon.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.terms import entity_array

COUNTS = "kind string, given string, tag string, n long"
WORD, ENDING, AFTER = "word", "ending", "after"
# The tag before the first word of a sentence.
START = "^"
ENDINGS = (3, 2, 1, 0)
# Weights of the next more general counts, in words, wherever counts are few.
WORD_WEIGHT, ENDING_WEIGHT, AFTER_WEIGHT = 0.5, 3.0, 5.0
# Sentences tagged at a time: bounds the memory of a task.
BATCH_SENTENCES = 2000


def endings(word: str, first: bool, capitals: bool) -> list[str]:
    """A word's shape with its last letters, the most general last.

    A capital counts as part of the shape only where it tells something: not at the start of a
    sentence (``first``), nor in one written in capitals throughout.
    """
    shape = "0" if word[:1].isdigit() else "A" if word[:1].isupper() and not first and not capitals else "a"
    return [shape + word.lower()[len(word) - k if len(word) > k else 0:] if k else shape for k in ENDINGS]


def _all_capitals(words: list[str]) -> bool:
    return all(word == word.upper() for word in words)


def count_tags(sentences: DataFrame) -> DataFrame:
    """The model of hand-tagged sentences with ``tokens`` and ``tags``: one count per row.

    Sentences without tags, or with arrays of unequal length, are left out. Null words and
    words without a tag are skipped, and no tag is taken to follow them.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for tokens, tags in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                before, capitals = START, _all_capitals([word for word in tokens if word is not None])
                for k, (word, tag) in enumerate(zip(tokens, tags)):
                    if word is None or tag is None:
                        before = None
                        continue
                    found[WORD, word.lower(), tag] += 1
                    for ending in endings(word, k == 0, capitals):
                        found[ENDING, ending, tag] += 1
                    if before is not None:
                        found[AFTER, before, tag] += 1
                    before = tag
            rows = [(*key, n) for key, n in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate([pa.string()] * 3 + [pa.int64()])],
                                             names=["kind", "given", "tag", "n"])

    usable = sentences.where(F.size("tokens") == F.size("tags")).select("tokens", "tags")
    return usable.mapInArrow(counted, COUNTS).groupBy("kind", "given", "tag").agg(F.sum("n").alias("n"))


class Tagger:
    """Tags lists of words with the counts of :func:`count_tags`."""

    def __init__(self, counts: DataFrame) -> None:
        table = counts.select("kind", "given", "tag", "n").toArrow()
        self.tags = sorted(set(table["tag"].to_pylist()))
        place = {tag: k for k, tag in enumerate(self.tags)}
        self.counts: dict[tuple[str, str], np.ndarray] = {}
        for kind, given, tag, n in zip(*(table[c].to_pylist() for c in ("kind", "given", "tag", "n"))):
            self.counts.setdefault((kind, given), np.zeros(len(self.tags), dtype=np.int64))[place[tag]] = n
        total = sum((n for (kind, _), n in self.counts.items() if kind == WORD), np.zeros(len(self.tags)))
        self.share = total / max(1, total.sum())
        after = np.array([self._mixed(AFTER, tag, self.share, AFTER_WEIGHT) for tag in [START, *self.tags]])
        self.first, self.next = np.log(after[0]), np.log(after[1:])

    def _mixed(self, kind: str, given: str, general: np.ndarray, weight: float) -> np.ndarray:
        """Shares of the tags by their counts, filled up with ``weight`` words of the general shares."""
        n = self.counts.get((kind, given))
        return general if n is None else (n + weight * general) / (n.sum() + weight)

    def fit_of(self, word: str, first: bool, capitals: bool) -> np.ndarray:
        """How well each tag fits a word, whatever stands around it."""
        shares = self.share
        for ending in reversed(endings(word, first, capitals)):
            shares = self._mixed(ENDING, ending, shares, ENDING_WEIGHT)
        return np.log(self._mixed(WORD, word.lower(), shares, WORD_WEIGHT) + 1e-6) - np.log(self.share)

    def tag(self, sentences: list[list[str]]) -> list[list[str]]:
        """The most likely tags of every sentence, worked out for all of them word by word."""
        order = sorted(range(len(sentences)), key=lambda k: -len(sentences[k]))
        capitals = [_all_capitals(words) for words in sentences]
        known: dict[tuple[str, bool, bool], np.ndarray] = {}

        def fit(k: int, at: int) -> np.ndarray:
            key = (sentences[k][at], at == 0, capitals[k])
            if key not in known:
                known[key] = self.fit_of(*key)
            return known[key]

        best, back = np.zeros((0, len(self.tags))), []
        for at in range(len(sentences[order[0]]) if order else 0):
            here = [k for k in order[: len(best) or None] if len(sentences[k]) > at]
            fits = np.stack([fit(k, at) for k in here])
            if at == 0:
                best = self.first + fits
                continue
            paths = best[: len(here), :, None] + self.next
            back.append(paths.argmax(axis=1))
            best = np.concatenate([paths.max(axis=1) + fits, best[len(here):]])
        out: list[list[str]] = [[] for _ in sentences]
        for row, k in enumerate(order):
            if sentences[k]:
                path = [int(best[row].argmax())]
                for step in reversed(back[: len(sentences[k]) - 1]):
                    path.append(int(step[row][path[-1]]))
                out[k] = [self.tags[t] for t in reversed(path)]
        return out

    def column(self, tokens: Column) -> Column:
        """The tags of an array of words, as long as the array; a null word gets a null tag."""
        @F.arrow_udf("array<string>")
        def tagged(column: pa.Array) -> pa.Array:
            out = []
            for at in range(0, len(column), BATCH_SENTENCES):
                rows = [row or [] for row in column.slice(at, BATCH_SENTENCES).to_pylist()]
                tags = map(iter, self.tag([[word for word in row if word is not None] for row in rows]))
                out += [[None if word is None else next(found) for word in row] for row, found in zip(rows, tags)]
            return pa.array(out, pa.list_(pa.string()))

        # A filter on the result must not tag the texts a second time.
        return tagged.asNondeterministic()(tokens)


def tag_and_chunk(posts: DataFrame, tags: Column) -> DataFrame:
    """Token rows with tag and the start and text of the entity run each belongs to.

    ``posts`` needs ``msg_id`` and a ``tokens`` array; ``tags`` is a column of
    tag arrays for those tokens.
    """
    tagged = posts.withColumn("tags", tags).withColumn(
        "_ents", entity_array(F.col("tokens"), F.col("tags")))
    spans = F.transform("_ents", lambda e: F.named_struct(
        F.lit("start"), e["start"], F.lit("entity"), e["word"],
        F.lit("stop"), e["start"] + F.size(F.split(e["word"], " ")) - 1))
    rows = tagged.select("msg_id", spans.alias("_spans"),
                         F.posexplode(F.arrays_zip("tokens", "tags")).alias("position", "_z"))
    hit = F.filter("_spans", lambda s: (s["start"] <= F.col("position")) & (F.col("position") <= s["stop"]))
    return rows.select("msg_id", F.col("position").cast("int").alias("position"),
                       F.col("_z.tokens").alias("word"), F.col("_z.tags").alias("tag"),
                       F.try_element_at(hit, F.lit(1))["start"].alias("entity_start"),
                       F.try_element_at(hit, F.lit(1))["entity"].alias("entity"))
