"""Shared pieces of the end-to-end jobs: inputs and the common post pipeline.

Every job takes the folder holding the landed tables. The pieces here are lazy
DataFrames, so each job reads only the columns and rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.labels import NO_LABEL
from ballotlens.operators import filters, ingest
from ballotlens.operators.classify import classify
from ballotlens.operators.replies import observations, parse_replies, score_posts
from ballotlens.operators.terms import with_tags
from ballotlens.sources.tables import join_large, read_table, spread


Span = tuple[str, str] | None


def messages(spark: SparkSession, root: str, span: Span = None) -> DataFrame:
    """Landed messages; ``span=(lo, hi)`` keeps ``lo <= msg_time < hi`` at the scan.

    Repeated deliveries share their message time, so bounding the scan before
    removing them gives the same messages as bounding afterwards.
    """
    df = read_table(spark, root, "post_messages")
    if span is not None:
        lo, hi = span
        df = df.filter((F.col("msg_time") >= F.lit(lo).cast("timestamp"))
                       & (F.col("msg_time") < F.lit(hi).cast("timestamp")))
    return df


def posts(spark: SparkSession, root: str, span: Span = None) -> DataFrame:
    """Typed posts, one row per valid landed message."""
    unique = ingest.unique_messages(
        messages(spark, root, span).select("msg_id", "payload", "msg_time", "landed_at"))
    return ingest.parse_posts(unique)


def tracked(spark: SparkSession, root: str, span: Span = None, among: DataFrame | None = None) -> DataFrame:
    """Posts of subscribed communities; here and below, ``among`` names the typed posts to take instead of all."""
    among = posts(spark, root, span) if among is None else among
    return filters.tracked(among, read_table(spark, root, "communities"))


def candidates(spark: SparkSession, root: str) -> list[tuple[str, list[str], list[str]]]:
    """Candidate labels with aliases and score keys (a small reference table)."""
    rows = read_table(spark, root, "candidates").select("label", "aliases", "metric_keys").collect()
    return sorted((r["label"], list(r["aliases"] or []), list(r["metric_keys"] or [])) for r in rows)


def labels(spark: SparkSession, root: str) -> list[str]:
    """Canonical party labels: the candidates and 'N/A'."""
    return [c[0] for c in candidates(spark, root)] + [NO_LABEL]


def scored(spark: SparkSession, root: str, span: Span = None, among: DataFrame | None = None) -> DataFrame:
    replies = spread(read_table(spark, root, "model_replies")
                     .select("call_id", "msg_id", "requested_at", "reply"))
    if among is not None:
        replies = join_large(replies, among.select("msg_id"), "msg_id", "left_semi")
    return score_posts(tracked(spark, root, span, among), parse_replies(replies))


def confident(spark: SparkSession, root: str, keep: list[str] | None = None,
              span: Span = None, among: DataFrame | None = None) -> DataFrame:
    return observations(scored(spark, root, span, among), keep=keep)


def classified(spark: SparkSession, root: str, span: Span = None, among: DataFrame | None = None) -> DataFrame:
    """Tracked posts outside the excluded community with their label-model party."""
    label_scores = read_table(spark, root, "label_scores").select(
        "call_id", "msg_id", "labels", "scores", "scored_at")
    return classify(filters.drop_community(tracked(spark, root, span, among)), label_scores)


def labelled(spark: SparkSession, root: str, span: Span = None, among: DataFrame | None = None) -> DataFrame:
    return classified(spark, root, span, among).filter(F.col("party") != F.lit(NO_LABEL))


def tagged(spark: SparkSession, root: str, span: Span = None, among: DataFrame | None = None) -> DataFrame:
    """Labelled posts with ``tokens`` and ``tags`` arrays."""
    lex = read_table(spark, root, "pos_lexicon")
    return with_tags(labelled(spark, root, span, among).select("msg_id", "msg_time", "text", "party"), lex)
