"""Measure how quality filters interact: what each removes in every order of application.

A document fails some of the five filters, which gives it one of 32 masks. What happens to a
mask in each of the 120 orders is worked out once and packed into one wide integer with a
field for each step of each order. Adding up the integers of a part then answers all 600
steps at once. Fields are 64 bits wide, so that sums of any real table stay inside them.

Filters: A under 100 words; B fewer than 80% different words; C over 10% capitals A-Z;
D holds one of ``#$%&*|``; E repeats the text of a document with a smaller id.

Null texts count as empty, null parts as the empty string. Repeated rows of one id are all
counted and are no copies of each other. A row without an id has no smaller id and is never a
copy. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.storage import documents, stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
FIELD_BYTES = 8
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SPACE = r"[\x20\x09-\x0D]+"


@lru_cache(maxsize=None)
def wide_mask(mask: int) -> int:
    """A number with a field for each step of each order: 1 where the step removes a document of this mask."""
    steps = [0] * (len(ORDERS) * len(FILTERS))
    for k, order in enumerate(ORDERS):
        failed = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        if failed:
            steps[k * len(FILTERS) + failed[0]] = 1
    return sum(removed << 8 * FIELD_BYTES * field for field, removed in enumerate(steps))


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of wide numbers, one row per order and one column per step."""
    size = len(ORDERS) * len(FILTERS)
    fields = np.frombuffer(total.to_bytes(size * FIELD_BYTES, "little"), dtype="<u8")
    return fields.astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def text_failures(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, _SPACE), "")
    count = lambda items: F.size(items).cast("long")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = [count(words) < 100,
                100 * count(F.array_distinct(words)) < 80 * count(words),
                100 * capitals.cast("long") > 10 * F.char_length(text),
                text.rlike("[#$%&*|]")]
    return sum((failed.cast("int") * 2 ** bit for bit, failed in enumerate(failures)), F.lit(0))


def _flags(labels: DataFrame) -> DataFrame:
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
    return known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))


def mask_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Number of documents per part, mask and label.

    Copies are found by looking up each row's own id and digest among the first ids of all
    digests, so the rows of a very common text spread over all tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = stored(docs.select(
        F.col("doc_id").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failures"), F.unhex(F.sha2(text, 256)).alias("digest")), "failures")
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marked = narrow.join(firsts, ["digest", "id"], "left").join(_flags(labels), "id", "left")
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    return marked.groupBy("part", (F.col("failures") + 16 * copy.cast("int")).alias("mask"),
                          F.coalesce("good", F.lit(False)).alias("good"),
                          F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("n"))


def _outcomes(counts: pa.Table) -> pa.Table:
    """All steps of one part, from its counts per mask and label: 128 rows at most."""
    rows = counts.select(["mask", "good", "toxic", "n"]).to_pylist()
    wide = [row["n"] * wide_mask(row["mask"]) for row in rows]
    removed, good, toxic = (unpacked(sum(w for w, row in zip(wide, rows) if keep(row)))
                            for keep in (lambda row: True, lambda row: row["good"], lambda row: row["toxic"]))
    letter = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter removes all that fail it when it comes first, and only its unique failures when last.
    failing, unique, shapley = (np.zeros(len(FILTERS), dtype=np.int64) for _ in range(3))
    failing[letter[:, 0]], unique[letter[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, letter, removed)
    kept = sum(row["n"] for row in rows) - np.cumsum(removed, axis=1)
    found = [kept, removed, failing[letter] - removed, unique[letter], good, toxic, shapley[letter]]
    n, steps = removed.size, len(FILTERS)
    return pa.table({"part": pa.array([counts["part"][0].as_py()] * n, pa.string()),
                     "filter_order": np.repeat(ORDERS, steps).tolist(),
                     "step": pa.array(np.tile(np.arange(1, steps + 1), len(ORDERS)), pa.int32()),
                     **{name: pa.array(values.ravel(), pa.int64()) for name, values in zip(COUNTS, found)}})


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost, as described above."""
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return mask_counts(docs, labels, part).groupBy("part").applyInArrow(_outcomes, schema)


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder, per language."""
    return filter_audit(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
