"""Mix the sources of a corpus to target weights.

A source whose target exceeds its size is first taken in whole copies. The words still
wanted come from Pareto order sampling: every document draws a random number, its odds are
divided by the odds of the document's inclusion, and the documents with the smallest ratios
are taken until the words are reached. Longer documents have smaller inclusion odds, so
that single long texts are repeated less readily.

The draw depends on the document's id only, so a second run takes the same documents. The
cut is found from counts of ratio steps, and only the documents of the one step at which a
source is cut are put in order, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.storage import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
# How often a document may be taken.
MAX_COPIES = 3
# Steps of the ratio per doubling.
STEPS = 64
# Documents are cut in three rounds, the longest first, so that the last cut falls between short ones: lower bounds of
# a document's share of its source's words.
ROUNDS = (0.1, 0.01, 0.0)


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size``.

    The targets add up to the size of all sources and are in proportion to ``weight``, but none exceeds ``max_copies``
    times its source; what is cut off goes to the others by weight. ``weight`` may use ``place``, the source's rank
    from 1 in code-point order, null last.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", weight.cast("double"))
    # Fill the sources in the order in which a rising level reaches their caps.
    ranked = ranked.withColumn("cap", (max_copies * F.col("source_size")).cast("double"))
    rising = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("nth", F.row_number().over(rising)).withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("nth", "level"))
    ranked = ranked.withColumn("final", F.min(reached).over(everything)["level"])
    return ranked.select("source", "source_size", "place",
                         F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"))


def _taken_in_order(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """Mark as ``extra`` the rows of smallest ``ratio`` whose sizes come nearest to their source's ``goal``."""
    steps = rows.groupBy("place", "step").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("place").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.join(F.broadcast(goals), "place").withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    cuts = (steps.where("before + words > goal").groupBy("place")
            .agg(F.min(F.struct("step", "before", "goal")).alias("cut")))
    rows = rows.join(F.broadcast(cuts), "place", "left")
    settled = rows.where("cut is null or step != cut.step").withColumn("extra", F.expr("cut is null or step < cut.step"))
    ordered = Window.partitionBy("place").orderBy("ratio", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    near = F.col("cut.before") + F.coalesce(F.sum("size").over(ordered), F.lit(0)) + F.col("size") / 2 <= F.col("cut.goal")
    open_ = rows.where("step = cut.step").withColumn("extra", near)
    return settled.unionByName(open_).drop("cut")


def mix(docs: DataFrame, weight: Column, text: str = "text", key: str | Column = "doc_id", source: str = "source",
        max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs``, and how many words that gives.

    A null source is a source of its own. A text without words has size 0 and is taken 0 times if its source has no
    words at all. Rows alike in id draw the same number. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (of the source), ``copies`` and ``taken``.
    """
    words = F.regexp_count(F.coalesce(docs[text].cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    narrow = stored(docs.select((docs[key] if isinstance(key, str) else key).alias("doc_id"), docs[source].alias("source"), words.alias("size")), "sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes.drop("n_docs"), weight, max_copies).join(
        sizes.select(F.col("source").alias("same"), "n_docs"), F.expr("source <=> same")).drop("same")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(factor + 1e-9)).withColumn("part", F.greatest(F.lit(0.0), factor - F.col("whole")))
    targets = stored(targets, "targets")

    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    mean = F.col("source_size") / F.col("n_docs")
    inclusion_odds = F.col("part") / (1 - F.col("part")) * F.sqrt(mean / F.greatest("size", F.lit(1)))
    rows = narrow.withColumnRenamed("source", "own").join(F.broadcast(targets), F.expr("own <=> source")).drop("own")
    rows = rows.withColumn("ratio", F.when(F.col("part") > 0, draw / (1 - draw) / inclusion_odds).otherwise(F.lit(1e300)))
    rows = rows.withColumn("step", F.floor(F.log2("ratio") * STEPS))

    done, carried, upper = None, None, float("inf")
    for lower in ROUNDS:
        share = F.col("size") / F.greatest("source_size", F.lit(1))
        here = rows.where((share >= lower) & (share < upper))
        wanted = here.groupBy("place").agg(F.sum("size").alias("size"), F.first("part").alias("part"))
        wanted = targets.select("place", (F.col("part") * F.col("source_size")).alias("all")).join(wanted, "place")
        goal = F.col("part") * F.col("size")
        if carried is not None:
            # The last round makes up for what earlier rounds took too much or too little.
            wanted = wanted.join(carried, "place", "left")
            goal = goal + F.coalesce("missing", F.lit(0.0))
        chosen = stored(_taken_in_order(here, wanted.select("place", goal.alias("goal"))), "chosen")
        done = chosen if done is None else done.unionByName(chosen)
        carried = done.groupBy("place").agg(
            (F.first("part") * F.sum("size") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("missing"))
        upper = lower
    copies = (F.col("whole") + F.when(F.col("extra") & (F.col("part") > 0), 1).otherwise(0)).cast("int")
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).cast("long").alias("taken"))


def rotating_weight() -> Column:
    """Weights 1, 2, 3, 1, ... for the sources in order."""
    return (F.col("place") - 1) % 3 + 1


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole corpus: per document, its size and the words the mix takes of it."""
    return mix(documents(spark, folder), rotating_weight())


def taken_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns in ``document`` and the ``copies`` to take.

    Rows alike in id and text give one row with the copies of all of them; rows alike in id only stay apart.
    """
    key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text"))
    found = mix(docs, rotating_weight(), key=key).where("copies > 0").groupBy(F.col("doc_id").alias("taken_key"))
    found = found.agg(F.sum("copies").cast("int").alias("copies"), F.sum("taken").alias("taken"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), key.alias("key"))
    return rows.join(found, F.expr("key <=> taken_key")).dropDuplicates(["key"]).select(
        F.col("key.id").alias("doc_id"), "copies", "taken", "document")
