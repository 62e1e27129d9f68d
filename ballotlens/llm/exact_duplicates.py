"""Group documents whose texts are equal but for white space.

Every partition builds a counting quotient filter over the fingerprints of its texts: a
fingerprint is split into a quotient, which names a slot, and a remainder, and each slot
keeps its remainders in order with their counts. Filters of the same quotient size merge
without loss by sorting remainders within slots and adding counts. Only texts whose
fingerprint counts more than one go on to be compared, by length and a SHA-256 digest of
all their bytes, so a fingerprint shared by different texts does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import documents, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Slots of a filter that are merged together in one group.
SLOT_BITS = 16


def pack(values: np.ndarray, counts: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """A filter over sorted, different fingerprints, cut into blocks of slots.

    Yields the block, its occupied slots, the length of each slot's run, and the remainders
    and counts in order.
    """
    rest = np.uint64(64 - quotient_bits)
    width = -(-int(rest) // 8)
    quotients = values >> rest
    remainders = (values & ((np.uint64(1) << rest) - np.uint64(1))).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    blocks = quotients >> np.uint64(SLOT_BITS)
    cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(values) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(values))):
        slots, runs = np.unique(quotients[a:b] & np.uint64((1 << SLOT_BITS) - 1), return_counts=True)
        yield (int(blocks[a]), slots.astype("<u2").tobytes(), runs.astype("<u4").tobytes(),
               np.ascontiguousarray(remainders[a:b]).tobytes(), counts[a:b].astype("<i8").tobytes())


def unpack(block: int, slots: bytes, runs: bytes, remainders: bytes, counts: bytes,
           quotient_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a packed block and their counts."""
    rest = 64 - quotient_bits
    width = -(-rest // 8)
    slot = np.repeat(np.frombuffer(slots, "<u2").astype(np.uint64), np.frombuffer(runs, "<u4"))
    low = np.zeros((len(slot), 8), dtype=np.uint8)
    low[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    high = (np.uint64(block << SLOT_BITS) + slot) << np.uint64(rest)
    return high | low.view("<u8").ravel(), np.frombuffer(counts, "<i8")


def merged(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort fingerprints by slot and remainder, and add up the counts of equal ones."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(values) else counts


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """The values of the one column ``fingerprint`` that occur more than once, each once.

    ``rows`` is the number of rows; it sets the number of slots, about one a row.
    """
    quotient_bits = min(48, max(SLOT_BITS, rows.bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = merged(np.concatenate([values, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        packed = list(pack(values, counts, quotient_bits))
        for at in range(0, len(packed), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*packed[at: at + 1000]), [pa.int64()] + [pa.binary()] * 4)],
                names=["block", "slots", "runs", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(*row.values(), quotient_bits) for row in table.to_pylist()]
        values, counts = merged(*(np.concatenate(x) for x in zip(*parts)))
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters = prints.mapInArrow(build, "block long, slots binary, runs binary, remainders binary, counts binary")
    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the document that stays for its text.

    Texts are equal when they differ in white space only; a null text is empty. Of equal texts, the longest original
    stays, then the smallest id (null last). Rows alike in id and text are all marked ``kept``. Returns the id,
    ``keep_id``, ``group_size``, ``kept``, and of the text without white space its digest ``text_sha256`` and its ``fingerprint``.
    """
    whole = F.coalesce(docs[text].cast("string"), F.lit(""))
    bare = F.regexp_replace(whole, WHITE_SPACE, "")
    narrow = stored(docs.select(docs[key].alias(key), F.xxhash64(bare).alias("fingerprint"),
                                F.sha2(bare, 256).alias("text_sha256"), F.length(whole).alias("n_chars")), "texts")
    repeated = repeated_fingerprints(narrow.select("fingerprint"), narrow.count())
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col(key).isNull().alias("unnamed"), F.col(key).alias("id")))
    groups = (narrow.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256")
              .agg(F.count("*").alias("copies"), best.alias("best")))
    rows = narrow.join(groups, "text_sha256", "left")
    keep = F.when(F.col("copies").isNull(), F.col(key)).otherwise(F.col("best.id"))
    return rows.select(key, keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                       keep.eqNullSafe(F.col(key)).alias("kept"), "text_sha256", "fingerprint")


def without_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns."""
    mark = F.xxhash64(F.regexp_replace(F.coalesce(docs[text].cast("string"), F.lit("")), WHITE_SPACE, ""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("id"), mark.alias("fingerprint"))
    found = exact_duplicates(docs, text, key).select(F.col(key).alias("own_id"), F.col("fingerprint").alias("own"), "kept")
    same = F.expr("id <=> own_id and fingerprint = own")
    # Written first, so that the joins are planned with the size of the rows to drop alone.
    dropped = stored(found.where("not kept").select("own_id", "own").distinct(), "dropped")
    kept = rows.join(dropped, same, "left_anti")
    # Rows alike in id and text were all kept: one of them stays.
    repeated = stored(found.where("kept").groupBy("own_id", "own").count().where("count > 1").select("own_id", "own"), "repeated")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["id", "fingerprint"])
    return kept.join(repeated, same, "left_anti").unionByName(once).select("row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays for its text, the group's size and the text's digest."""
    return exact_duplicates(documents(spark, folder))
