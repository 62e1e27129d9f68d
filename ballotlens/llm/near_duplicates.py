"""Join documents whose sets of word n-grams are nearly equal.

Documents with equal sets are one class from the start; the rest works on one document per
class. The n-grams of a set are ordered from rare to frequent. Two sets of the wanted Jaccard
similarity must then share an n-gram of their short prefixes, so only documents that meet
there are compared, after filters on length, on the position of the shared n-gram, and on the
remaining n-grams: their parities in a row of cells, two or more for each n-gram, differ in no
more cells than the sets differ in n-grams.

A large group of near copies has far more similar pairs than it takes to connect it. So a
first round compares only the pairs of a spanning tree of each meeting, the most similar
first. A second round compares every pair that the filters leave between documents that
are not connected yet. No link between two groups is lost, and pairs within a group are
not written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.graph import components
from ballotlens.llm.storage import Scratch, annotated, documents, stored, summed
from ballotlens.llm.text_bytes import SPACED, sequence_hashes, text_pieces, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 80
# Hash ranges whose frequencies order the n-grams.
RANGE_BITS = 16
# Cells of the smallest and the largest sets.
LEAST_CELLS, MOST_CELLS = 64, 1 << 13
# Documents that meet at one n-gram are compared in blocks of about this many.
BLOCK_ROWS = 2000
# In a meeting of so few, every pair is compared at once.
SMALL_MEETING = 8
FAR = 1 << 30


def shingles(texts: pa.Array, words: int, classes: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted set of n-grams of each text; with ``classes``, the rarest come first.

    A text of fewer words is one n-gram as a whole; a text without words has none.
    """
    for first, last, data, offsets in text_pieces(texts):
        hashes, bounds = word_hashes(data, offsets, SPACED)
        found = ordered(sequence_hashes(hashes, words), classes)
        for row in range(last - first):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= words:
                yield np.unique(found[a: b - words + 1])
            else:
                yield ordered(sequence_hashes(hashes[a:b], int(b - a)), classes) if b > a else np.zeros(0, np.int64)


def ordered(hashes: np.ndarray, classes: np.ndarray | None) -> np.ndarray:
    """Positive 64-bit keys that sort by frequency class, then by hash."""
    keys = hashes >> np.uint64(6)
    if classes is not None:
        keys = keys | (classes[hashes >> np.uint64(64 - RANGE_BITS)] << np.uint64(58))
    return keys.view(np.int64)


def frequency_classes(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """A class from 0 (usual) to 31 (very frequent) for each range of hashes, from all texts."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, data, offsets in text_pieces(batch.column(0)):
            hashes, _ = word_hashes(data, offsets, SPACED)
            total += np.bincount(sequence_hashes(hashes, words) >> np.uint64(64 - RANGE_BITS), minlength=1 << RANGE_BITS)

    counts = summed(docs.select(docs[text].cast("string")), 1 << RANGE_BITS, count)
    usual = max(1.0, float(np.median(counts)))
    return np.clip(np.floor(8 * np.log2(np.maximum(counts, 1) / usual)), 0, 31).astype(np.uint64)


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The n-grams that sets of ``a`` and ``b`` n-grams must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def signatures(docs: DataFrame, text: str, key: str, words: int, percent: int, classes: np.ndarray) -> DataFrame:
    """Per row: the size of its set, a digest of it, its prefix and its cells."""

    def describe(texts: pa.Array) -> list[pa.Array]:
        size, low, high, prefix, cells = [], [], [], [], []
        for s in shingles(texts, words, classes):
            n = len(s)
            size.append(n)
            low.append(int(np.bitwise_xor.reduce(s * np.int64(0x9E3779B97F4A7C1))) if n else 0)
            high.append(int(np.add.reduce((s ^ (s >> 29)) * np.int64(0x2545F4914F6CDD1D))) if n else 0)
            prefix.append(s[: n - -(-percent * n // 100) + 1] if n else s)
            width = min(MOST_CELLS, max(LEAST_CELLS, 1 << (2 * n - 1).bit_length())) if n else LEAST_CELLS
            odd = np.bincount(s & (width - 1), minlength=width) & 1
            cells.append(np.packbits(odd.astype(np.uint8)).tobytes() if n else b"")
        return [pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                pa.array(prefix, pa.list_(pa.int64())), pa.array(cells, pa.binary())]

    found = annotated(docs, text, [key], "n_shingles bigint, low bigint, high bigint, prefix array<bigint>, cells binary", describe)
    return found.select(F.col(f"row.{key}").alias("id"), "n_shingles", "low", "high", "prefix", "cells")


def _differing(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """In how many cells ``one`` differs from each; wider rows are folded to the narrower width."""
    out = np.empty(len(others), dtype=np.int64)
    widths = np.array([len(o) for o in others])
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        rows, least = np.stack([others[k] for k in at]), min(width, len(one))
        folded = np.bitwise_xor.reduce(rows.reshape(len(at), -1, least), axis=1) ^ np.bitwise_xor.reduce(one.reshape(-1, least), axis=0)
        out[at] = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
    return out


def _distances(size: np.ndarray, place: np.ndarray, cells: list[np.ndarray], side: np.ndarray, one: int, percent: int) -> np.ndarray:
    """Cells in which document ``one`` differs from each, or ``FAR`` where the filters exclude similarity."""
    need = least_overlap(size, size[one], percent)
    # Length: the smaller set must hold the overlap. Position: so must the n-grams from the shared one on.
    rest = np.minimum(size - place, size[one] - place[one])
    near = np.flatnonzero((np.minimum(size, size[one]) >= need) & (rest >= need) & ((side != side[one]) | (side < 0)))
    apart = _differing(cells[one], [cells[k] for k in near])
    out = np.full(len(size), FAR)
    out[near] = np.where(apart <= size[near] + size[one] - 2 * need[near], apart, FAR)
    out[one] = FAR
    return out


def _tree(distance: Callable[[int], np.ndarray], n: int, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """The edges of a spanning tree of each part of the graph, growing by the smallest distance; all of a small one."""
    if n <= SMALL_MEETING:
        yield from _open_pairs(distance, n, group)
        return
    best, parent, waiting = np.full(n, FAR), np.zeros(n, np.int64), np.ones(n, dtype=bool)
    at = 0
    for _ in range(n):
        waiting[at] = False
        found = distance(at)
        better = waiting & (found < best)
        best[better], parent[better] = found[better], at
        left = np.where(waiting, best, FAR + 1)
        at = int(np.argmin(left))
        if left[at] < FAR:
            yield at, int(parent[at])


def _open_pairs(distance: Callable[[int], np.ndarray], n: int, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs within reach that lie in different groups."""
    for one in range(n - 1):
        for other in np.flatnonzero((distance(one)[one + 1:] < FAR) & (group[one + 1:] != group[one])):
            yield one, one + 1 + int(other)


def meetings(rows: DataFrame, percent: int, choose: Callable) -> DataFrame:
    """Pairs of documents (``a`` < ``b``) that ``choose`` takes among those that meet at a token.

    ``rows`` has ``token``, ``n_docs`` (how many meet there), ``id``, ``place``, ``n_shingles``, ``cells`` and
    ``group``. Above ``BLOCK_ROWS`` documents, each pair of blocks is a task of its own.
    """
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.select("token", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own",
                       "id", "place", "n_shingles", "cells", "group")
    rows = rows.repartition("token", "first", "second").sortWithinPartitions("token", "first", "second", "id")

    def pairs(table: pa.Table) -> Iterator[tuple[int, int]]:
        token, first, second, own, ids, place, size, group = (
            table[c].to_numpy() for c in ("token", "first", "second", "own", "id", "place", "n_shingles", "group"))
        cells = [np.frombuffer(c, np.uint64) for c in table["cells"].to_pylist()]
        side = np.where(first == second, -1, own)
        new = (token[1:] != token[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        cuts = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = slice(a, b)
            near = lambda one, p=part: _distances(size[p], place[p], cells[p], side[p], one, percent)
            for x, y in choose(near, b - a, group[part]):
                if ids[a + x] != ids[a + y]:
                    yield min(ids[a + x], ids[a + y]), max(ids[a + x], ids[a + y])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            keys = [kept[c].to_numpy() for c in ("token", "first", "second")]
            done = int(np.flatnonzero(np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0)))[-1]) if len(kept) else 0
            if done:
                yield _pair_batch(set(pairs(kept.slice(0, done))))
                kept = kept.slice(done)
        if kept is not None and len(kept):
            yield _pair_batch(set(pairs(kept)))

    return rows.mapInArrow(each, "a bigint, b bigint").distinct()


def _pair_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*sorted(pairs)) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def similar(pairs: DataFrame, docs: DataFrame, text: str, key: str, words: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs whose sets are similar, each compared once on the whole sets.

    A filter of the ids in ``pairs``, of 16 bits an id and 64 MB at most, spares the other documents the way into the
    join; ids that pass it by chance do no harm.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bits = 1 << min(29, max(12, (16 * ids.count()).bit_length()))
    spot = F.pmod(F.xxhash64("id"), F.lit(bits))
    marks = ids.groupBy(F.floor(spot / 64).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64(id), {bits}), 64) as int))")).alias("mark")).toArrow()
    filter_ = np.zeros(bits // 64, dtype=np.int64)
    filter_[marks["at"].to_numpy()] = marks["mark"].to_numpy()
    filter_ = filter_.view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).to_numpy()
            known = (filter_[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            rows = batch.filter(pa.array(known.astype(bool)))
            for part in range(0, len(rows), 500):
                some = rows.slice(part, 500)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(list(shingles(some.column(2), words)), pa.list_(pa.int64()))], names=["id", "grams"])

    narrow = docs.where(docs[key].isNotNull()).select(docs[key].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    grams = narrow.select("id", spot.alias("spot"), "text").mapInArrow(sets, "id bigint, grams array<bigint>")
    grams = scratch.stored(grams, "grams")
    sides = (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
             .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    sides = sides.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return sides.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` with the group of near duplicates it belongs to.

    Two documents link when their sets of ``words``-grams share at least ``percent`` per cent of their union; groups
    are what links connect. Words are runs of characters other than white space, A-Z as a-z. A text with fewer words is
    one n-gram as a whole. Empty and null texts link with nothing. Rows of equal id are one document, and a row
    without id has no group. Returns the id, ``n_shingles`` and ``component_id``, the smallest id of the group.
    """
    scratch = Scratch(docs.sparkSession)
    classes = frequency_classes(docs, text, words)
    found = scratch.stored(signatures(docs, text, key, words, percent, classes).withColumn("id", F.col("id").cast("long")), "signatures")
    alike = ["n_shingles", "low", "high"]
    whole = F.min(F.struct("id", "prefix", "cells")).alias("one")
    one = scratch.stored(found.where("id is not null and n_shingles > 0").groupBy(*alike).agg(whole).select(*alike, "one.*"), "classes")

    places = one.select("id", F.posexplode("prefix").alias("place", "token"))
    common = places.groupBy("token").count().where("count > 1").select("token")
    common = scratch.stored(places.join(common, "token"), "meetings")
    # The same documents often meet at many n-grams; their first one is enough.
    lists = common.groupBy("token").agg(F.count("*").alias("n_docs"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    lists = lists.groupBy("n_docs", "x", "y").agg(F.min("token").alias("token")).select("token", "n_docs")
    rows = scratch.stored(common.join(lists, "token").join(one.select("id", "n_shingles", "cells"), "id"), "meeting_rows")

    tried = stored(meetings(rows.withColumn("group", F.col("id")), percent, _tree), "pairs")
    links = stored(similar(tried, docs, text, key, words, percent, scratch), "links")
    joined = components(links)

    group = F.coalesce("component", "id").alias("group")
    rows = rows.where(F.col("n_docs") > SMALL_MEETING).join(joined, F.col("id") == F.col("node"), "left").select(*rows.columns, group)
    mixed = rows.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    rest = meetings(rows.join(mixed.select("token"), "token", "left_semi"), percent, _open_pairs)
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        more = similar(rest, docs, text, key, words, percent, scratch)
        joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = one.join(joined, F.col("id") == F.col("node"), "left").select(*alike, F.coalesce("component", "id").alias("component_id"))
    own = found.select("id", *alike).join(groups, alike, "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    result = stored(own.select(F.col("id").alias(key), "n_shingles", group.alias("component_id")), "near-duplicates")
    scratch.clear()
    return result


def without_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, with all its columns. Rows without id stay."""
    groups = near_duplicates(docs, text, key)
    # Written first, so that the join below is planned with the size of the dropped ids alone.
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs[key] == F.col("dropped_id"), "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of 4-word n-grams and its group of documents at least 85 per cent alike."""
    return near_duplicates(documents(spark, folder), words=4, percent=85)
