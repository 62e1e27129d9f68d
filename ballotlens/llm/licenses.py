"""Find licence statements in texts with ordered signatures.

Hundreds of signatures would be slow to try on every text. So a text must first contain a
mark that all of them share, and then the word that a signature asks for. Where detections
overlap, one that lies within another gives way to it, and of two at the same place the one
of higher priority stays: "MIT License" inside "licensed under the MIT License" counts once.
All work is done by Spark's own functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.license_rules import MARK_WORDS, MARKS, signatures
from ballotlens.llm.storage import documents

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Phrases that every scan counts, whatever the signatures find.
BASE = {"apache": "apache license", "cc-by": "cc by", "gpl": "gnu general public license", "mit": "mit license"}


def _phrase(words: str) -> str:
    return words.replace(" ", f"{_GAP}+")


def _standing(pattern: str) -> str:
    """The pattern as whole words, A-Z as a-z."""
    return f"(?i)(?<!{_LETTER})(?:{pattern})(?!{_LETTER})"


_ANY_BASE = _standing("|".join(map(_phrase, BASE.values())))


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_LETTER}+")).cast("long")


def base_places(text: Column) -> dict[str, Column]:
    """The places of the base phrases in a text: their number, first and last word, and labels."""
    n = F.regexp_count(text, F.lit(_ANY_BASE)).cast("long")
    before_first = F.regexp_extract(text, f"(?s)^(.*?){_ANY_BASE}", 1)
    before_last = F.regexp_extract(text, f"(?s)^(.*){_ANY_BASE}", 1)
    labels = F.array_compact(F.array(*[F.when(text.rlike(_standing(_phrase(p))), F.lit(k)) for k, p in BASE.items()]))
    return {"n_base": n, "before_first": before_first, "before_last": before_last, "found": labels}


def detections(rows: DataFrame) -> DataFrame:
    """Signature matches in rows of ``key`` and ``text``: ``label``, ``start``, ``stop`` and ``certainty``.

    Positions are characters of the text's lower-case words joined by spaces.
    """
    low = F.lower("text")
    marked = rows.where(F.greatest(*[F.contains(low, F.lit(m)) for m in MARK_WORDS]))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower("text"), f"{_GAP}+", " ")), F.lit(" "))
    marked = marked.select("key", plain.alias("plain")).where(F.greatest(*[F.contains("plain", F.lit(m)) for m in MARKS]))
    rules = [dict(zip(("priority", "label", "word", "pattern", "certainty"), s)) for s in signatures()]
    rule = "struct<priority:int,label:string,word:string,pattern:string,certainty:double>"
    table = F.from_json(F.lit(json.dumps(rules)), f"array<{rule}>")
    words = F.array_intersect(F.split("plain", " "), F.array(*[F.lit(w) for w in sorted({r["word"] for r in rules})]))
    tried = marked.withColumn("words", words).select(
        "key", "plain", F.explode(F.filter(table, lambda r: F.array_contains("words", r["word"]))).alias("rule"))
    pattern = F.concat(F.lit("(?<= )(?:"), "rule.pattern", F.lit(")(?= )"))
    tried = tried.withColumn("pattern", pattern).where("plain rlike pattern")
    # What stands between the matches gives their positions.
    parts = F.arrays_zip(F.expr("split(plain, pattern)").alias("gap"), F.expr("regexp_extract_all(plain, pattern, 0)").alias("match"))
    parts = tried.select("key", "rule", F.posexplode(parts).alias("nth", "part")).select(
        "key", "rule", "nth", F.length("part.gap").alias("gap"), F.coalesce(F.length("part.match"), F.lit(0)).alias("length"))
    so_far = Window.partitionBy("key", "rule").orderBy("nth")
    # Equal rows share a key, and their parts add up; each has one first part.
    stop = F.sum(F.col("gap") + F.col("length")).over(so_far) / F.count_if(F.col("nth") == 0).over(so_far)
    found = parts.withColumn("stop", stop.cast("long")).where("length > 0").withColumn("start", F.col("stop") - F.col("length"))
    earlier = Window.partitionBy("key").orderBy("start", F.desc("stop"), "rule.priority", "rule.label").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("stop").over(earlier) >= F.col("stop"), F.lit(False))
    return found.withColumn("covered", covered).where("not covered").select("key", "rule.label", "start", "stop", "rule.certainty")


def license_scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: words, places of the base phrases, and the labels of all licence statements.

    A null text is empty and has no labels, and equal rows get equal results. ``score`` is the certainty of the best detection, 0 without one.
    """
    rows = docs.select(docs[key].alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    found = detections(rows.select("key", "text")).groupBy("key").agg(
        F.collect_set("label").alias("more"), F.max("certainty").alias("certainty"))
    base = base_places(F.col("text"))
    some = F.col("n_base") > 0
    rows = rows.withColumn("n_base", base["n_base"]).select(
        "id", "key", _words(F.col("text")).alias("n_words"), "n_base",
        F.when(some, _words(base["before_first"])).alias("first_word"), F.when(some, _words(base["before_last"])).alias("last_word"),
        F.when(some, base["found"]).otherwise(F.array().cast("array<string>")).alias("found"))
    rows = rows.join(found, "key", "left")
    labels = F.array_sort(F.array_union("found", F.coalesce("more", F.array().cast("array<string>"))))
    return rows.select(F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word",
                       F.array_join("found", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
                       F.greatest(F.coalesce("certainty", F.lit(0.0)), F.when(some, 0.7).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements of all documents."""
    return license_scan(documents(spark, folder))
