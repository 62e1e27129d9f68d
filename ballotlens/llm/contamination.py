"""Find passages of benchmark items in documents.

A document word is *hit* when it lies inside 13 consecutive words that also stand in an
item; an item of fewer words counts as one passage of its own length. Both sides are
fingerprinted by winnowing: of every six consecutive hashes of eight words, the smallest
is kept. Six such hashes span 13 words, so a shared passage always shares a fingerprint.
A match is then extended to the whole passage and compared on all of its words.

The items are the query set. They are held in blocks of bounded size, and each block meets
every document, so neither side is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import annotated, documents
from ballotlens.llm.text_bytes import (ALPHANUMERIC, row_of, sequence_hashes, starts_inside, text_pieces,
                                       word_hashes)

PASSAGE_WORDS = 13
FINGERPRINT_WORDS = 8
# Characters of item texts held by a task at a time.
BLOCK_CHARS = 16 << 20


def winnowed(words: np.ndarray, passage: int, gram: int) -> np.ndarray:
    """For ``passage`` words from each position on, the smallest hash of ``gram`` words."""
    hashes = sequence_hashes(words, gram)
    span = passage - gram + 1
    n = max(0, len(hashes) - span + 1)
    least = hashes[:n].copy()
    for k in range(1, span):
        np.minimum(least, hashes[k: k + n], out=least)
    return least


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted ``known``; a table of the top bits settles most."""
    possible = np.zeros(1 << 16, dtype=bool)
    possible[known >> np.uint64(48)] = True
    found = possible[values >> np.uint64(48)]
    at = np.flatnonzero(found)
    where = np.searchsorted(known, values[at])
    found[at] = known[np.minimum(where, len(known) - 1)] == values[at] if len(known) else False
    return found


@dataclass
class Passages:
    """The passages of one length of a block of items: sorted hashes and the items of each."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    fingerprints: np.ndarray | None

    def starts(self, words: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Positions at which one of the passages begins."""
        if self.fingerprints is None:
            at = np.flatnonzero(inside)
            return at[_among(sequence_hashes(words, self.length)[at], self.hashes)]
        least = winnowed(words, self.length, FINGERPRINT_WORDS)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1])) if len(least) else np.zeros(0, np.int64)
        runs = np.diff(np.append(first, len(least)))
        at = np.flatnonzero(np.repeat(_among(least[first], self.fingerprints), runs) & inside)
        return at[_among(passage_hashes(words, at, self.length), self.hashes)]


def passage_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words at some positions only."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    return sequence_hashes(words[at[:, None] + np.arange(length)].ravel(), length)[::length]


def block_passages(texts: list[str | None], passage: int) -> list[Passages]:
    """All passages of a block of items, by length."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for first, _, data, offsets in text_pieces(pa.array(texts, pa.large_string())):
        words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
        for row in range(len(bounds) - 1):
            own = words[bounds[row]: bounds[row + 1]]
            length = min(passage, len(own))
            if length:
                hashes = sequence_hashes(own, length)
                least = winnowed(own, passage, FINGERPRINT_WORDS) if length == passage else hashes
                found.setdefault(length, []).append((hashes, np.full(len(hashes), first + row), least))
    out = []
    for length, parts in found.items():
        hashes, items, least = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        out.append(Passages(length, hashes[order], items[order], np.unique(least) if length == passage else None))
    return out


def _matches(texts: pa.Array, block: list[Passages], names: list[str]) -> list[pa.Array]:
    n_words, spans, items = [], [], []
    for first, last, data, offsets in text_pieces(texts):
        words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
        rows = row_of(bounds)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for passages in block:
            at = passages.starts(words, starts_inside(bounds, passages.length))
            np.add.at(change, at, 1)
            np.add.at(change, at + passages.length, -1)
            # Each different passage of a row once, then every item that has it.
            seen = np.stack([rows[at].astype(np.uint64), passage_hashes(words, at, passages.length)], axis=1)
            seen = np.unique(seen, axis=0) if len(seen) else seen
            low = np.searchsorted(passages.hashes, seen[:, 1], side="left")
            many = np.searchsorted(passages.hashes, seen[:, 1], side="right") - low
            owner = np.repeat(low - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum()) if len(seen) else low
            pairs.append(np.stack([np.repeat(seen[:, 0].astype(np.int64), many), passages.items[owner]], axis=1))
        hit = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        n_words.append(np.diff(bounds))
        owned = np.unique(np.concatenate(pairs), axis=0)
        cuts = np.searchsorted(owned[:, 0], np.arange(last - first + 1))
        # A run of hit words may cross from one row to the next; cut it at the border.
        starts, ends = edges[::2], edges[1::2]
        for row in range(last - first):
            a, b = bounds[row], bounds[row + 1]
            i, j = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b, side="left")
            spans.append([int(x) for s, e in zip(starts[i:j], ends[i:j]) for x in (max(s, a) - a, min(e, b) - a)]
                         if j > i and b > a else [])
            items.append(sorted({names[k] for k in owned[cuts[row]: cuts[row + 1], 1]}) if cuts[row + 1] > cuts[row] else [])
    flat = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
    return [pa.array(flat, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], list[str | None]]]:
    names, texts, size = [], [], 0
    rows = benchmark.select(F.coalesce(benchmark[item].cast("string"), F.lit("")), benchmark[text].cast("string"))
    for name, words in rows.toLocalIterator():
        if size > BLOCK_CHARS:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(words)
        size += len(words or "")
    yield names, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                      item: str = "item_id", item_text: str = "text", passage: int = PASSAGE_WORDS) -> DataFrame:
    """Every row of ``docs`` with its word count, hit words and the items found in it.

    Returns ``row`` (the columns ``keep``), ``n_words``, ``n_hit``, ``spans`` (start and end of each run of hit words,
    flattened) and ``items`` (sorted). A null or empty text has no words and no hits; a null item id reads as the
    empty string, and items without words match nothing. An empty benchmark gives no hits.
    """
    out = None
    for names, texts in _blocks(benchmark, item, item_text):
        block = block_passages(texts, passage)
        found = annotated(docs, text, keep, "n_words bigint, spans array<bigint>, items array<string>",
                          lambda t, block=block, names=names: _matches(t, block, names))
        out = found if out is None else _merged(out, found)
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("bigint"),
                      lambda a, x: a + x)
    return out.select("row", "n_words", hit.alias("n_hit"), "spans", "items")


def _merged(left: DataFrame, right: DataFrame) -> DataFrame:
    """The matches of two blocks of items, by row. Rows alike in all kept columns stay apart by a count."""
    rows = left.unionByName(right).groupBy("row", "n_words").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count("*") / 2).cast("int").alias("copies"))

    def union(spans: pa.Array) -> pa.Array:
        out = []
        for flat in spans.to_pylist():
            joined: list[int] = []
            for a, b in sorted(zip(flat[::2], flat[1::2])):
                if joined and a <= joined[-1]:
                    joined[-1] = max(joined[-1], b)
                else:
                    joined += [a, b]
            out.append(joined)
        return pa.array(out, pa.list_(pa.int64()))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", union(batch.column("spans")))

    whole = rows.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
    return whole.select("row", "n_words", "spans", "items").mapInArrow(each, whole.select("row", "n_words", "spans", "items").schema)


def contaminated() -> F.Column:
    """A document is contaminated when at least a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    return benchmark_matches(docs, benchmark, docs.columns, text).where(~contaminated()).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, hit words, the number of items found and a digest of their ids."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = benchmark_matches(documents(spark, folder), benchmark, ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), "spans", "items")
