"""Render logged conversations as training text, each once and at its full length.

A chat service logs a conversation again after every turn, so most logged conversations are
the beginning of a longer one. Each turn gets a hash of all turns up to it. A conversation
whose last hash is the hash of an earlier turn elsewhere is such a snapshot and is dropped,
and of conversations alike to the end the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.storage import stored


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1, with two hashes of the conversation up to each.

    Rows alike in all four columns are one turn. Turns without a number come last; a null role reads as ``unknown``
    and a null text as empty.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id is not null").distinct().withColumn("nth", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("nth")
    for name in ("first_hash", "second_hash"):
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64("nth", "role", "text", F.lit(name))).over(so_far))
    return turns


def full_conversations(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that begin no longer one, with ``n_turns`` and ``n_logged`` equal ones."""
    whole = Window.partitionBy("conv_id")
    hashes = turns.select("conv_id", "nth", "first_hash", "second_hash").withColumn("n_turns", F.max("nth").over(whole))
    same = ["nth", "first_hash", "second_hash"]
    snapshots = hashes.where("nth < n_turns").select(*same).distinct()
    last = hashes.where("nth = n_turns").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    return last.join(snapshots, same, "left_anti").select("conv_id", F.col("nth").alias("n_turns"), "n_logged")


def render(turns: DataFrame, full: DataFrame) -> DataFrame:
    """One row per conversation of ``full``: its turns in order, each after a line that names its role."""
    turn = F.struct("nth", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n")).alias("line"))
    texts = turns.join(full.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["line"]), "").alias("text"))
    return texts.join(full, "conv_id").select("conv_id", "n_turns", "n_logged", "text")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The training texts of all logged conversations."""
    turns = stored(ordered_turns(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")), "turns")
    return render(turns, stored(full_conversations(turns), "conversations"))
