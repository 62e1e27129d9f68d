"""Prepare a corpus for language-model training, stage by stage.

Every stage works on the documents that the one before kept, and its result is written before
the next one starts, so a failed run repeats one stage at most. The last stage returns the mix:
the documents to take and how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlens.llm import contamination, exact_duplicates, mixing, near_duplicates, quality, storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights."""
    return mixing.taken_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = storage.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
