"""Turning the landed post topic into a typed posts table.

A landed message carries the post as a JSON payload. Repeated deliveries of one
message are byte-identical, so a message is identified by ``msg_id`` alone.

A payload is a valid post when it is exactly one strict JSON object whose ``id``
and ``subreddit`` are non-empty strings and whose ``created_utc`` is a number.
Every other message goes to the quarantine with a reason, so the job never fails
on bad input and no message is lost silently.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import json as J
from ballotlens.operators.once import evaluated_once
from ballotlens.schemas import POSTS_COLUMNS
from ballotlens.session import prepare

NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``; repeated deliveries are identical copies."""
    return messages.dropDuplicates(["msg_id"])


def _with_checks(messages: DataFrame) -> DataFrame:
    """Adds the parsed payload ``_v`` and the quarantine ``_reason`` (null when valid)."""
    prepare(messages.sparkSession)
    listed = evaluated_once(messages, _listed=J.parse_listed(F.col("payload")))
    parsed = evaluated_once(listed, _v=J.first_element(F.col("_listed")))
    v = F.col("_v")
    is_obj = J.single_object(F.col("payload"), F.col("_listed"))
    pid = J.field(v, "id")
    sub = J.field(v, "subreddit")
    created = J.field(v, "created_utc")
    has_fields = (
        J.is_string(pid) & (F.variant_get(pid, "$", "string") != "")
        & J.is_string(sub) & (F.variant_get(sub, "$", "string") != "")
        & J.is_number(created)
    )
    reason = (F.when(~is_obj, F.lit(NOT_JSON))
              .when(~F.coalesce(has_fields, F.lit(False)), F.lit(MISSING_FIELD)))
    return evaluated_once(parsed, _reason=reason).drop("_listed")


def _author(v) -> F.Column:
    a = J.field(v, "author")
    return (F.when(F.isnull(a) | F.is_variant_null(a), F.lit("None"))
             .when(J.is_string(a), F.variant_get(a, "$", "string"))
             .otherwise(F.to_json(a)))


def parse_posts(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid messages as typed posts (input must already be one row per msg_id).

    ``extra`` names message columns to carry along, such as ``landed_at``.
    """
    checked = _with_checks(messages.select("msg_id", "payload", "msg_time", *(extra or []))) \
        .filter(F.col("_reason").isNull())
    v = F.col("_v")
    score = J.field(v, "score")
    return checked.select(
        "msg_id",
        J.string_field(v, "id").alias("post_id"),
        J.string_field(v, "subreddit").alias("community"),
        J.string_field(v, "title").alias("title"),
        _author(v).alias("author"),
        J.string_field(v, "url").alias("url"),
        F.variant_get(J.field(v, "created_utc"), "$", "double").alias("created_utc"),
        F.when(J.is_integer(score), F.try_variant_get(score, "$", "bigint")).alias("score"),
        J.string_field(v, "selftext").alias("selftext"),
        "msg_time",
        *(extra or []),
    )


def quarantine_payloads(messages: DataFrame) -> DataFrame:
    """Invalid messages with the reason (input must already be one row per msg_id)."""
    return (_with_checks(messages)
            .filter(F.col("_reason").isNotNull())
            .select("msg_id", F.col("_reason").alias("reason"), "payload", "landed_at"))


def posts_with_landing(messages: DataFrame) -> DataFrame:
    """Posts plus the message's ``landed_at``, for ordering by arrival."""
    unique = unique_messages(messages.select("msg_id", "payload", "msg_time", "landed_at"))
    return parse_posts(unique, extra=["landed_at"])


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per post: the version with the latest ``landed_at`` (ties: larger msg_id).

    ``posts`` needs ``landed_at`` next to the post columns. A single hash
    aggregate with map-side partial aggregation picks the latest version, so a
    post republished many times does not pile up in one task.
    """
    latest = F.max_by(
        F.struct("msg_id", "community", "title", "author", "score", "selftext", "msg_time"),
        F.struct("landed_at", "msg_id"),
    )
    return (posts.groupBy("post_id")
            .agg(latest.alias("_l"),
                 F.count_distinct("msg_id").alias("versions"),
                 F.max("score").alias("max_score"))
            .select("post_id", "_l.msg_id", "_l.community", "_l.title", "_l.author",
                    "_l.score", "_l.selftext", "_l.msg_time", "versions", "max_score"))


def arrival_blocks(rows: DataFrame, order_col: str, blocks: int) -> DataFrame:
    """Adds ``_blk``: contiguous, similarly sized ranges of ``order_col``.

    Boundaries are approximate quantiles (a bounded list of ``blocks - 1``
    values), and each row finds its range by binary search. The block of a row
    depends only on its value, so every branch of a plan sees the same blocks,
    and a burst of arrivals spreads over several blocks instead of one.
    """
    us = rows.withColumn("_us", F.unix_micros(order_col).cast("double"))
    probs = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(us.approxQuantile("_us", probs, 1.0 / (4 * blocks)))) if probs else []
    splits = [float("-inf")] + cuts + [float("inf")]
    return (Bucketizer(splits=splits, inputCol="_us", outputCol="_bkt").transform(us)
            .withColumn("_blk", F.col("_bkt").cast("int")).drop("_us", "_bkt"))


def late_messages(posts: DataFrame, grace_seconds: int = 60, blocks: int | None = None) -> DataFrame:
    """Messages that arrive behind the allowed lateness.

    Messages are ordered by ``(landed_at, msg_id)``. For each one, the mark is the
    largest ``msg_time`` among strictly earlier messages, minus the grace. A
    message is late when its ``msg_time`` is below the mark.

    The running maximum is a distributed prefix scan: rows fall into ordered
    blocks of similar size, each block computes its local running maximum, and
    the per-block maxima (one row per block, a bounded table) supply the carry
    from earlier blocks.
    """
    rows = posts.select("msg_id", "msg_time", "landed_at")
    n = blocks or int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = arrival_blocks(rows, "landed_at", max(1, n))
    in_block = Window.partitionBy("_blk").orderBy("landed_at", "msg_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("msg_time").over(in_block))
    block_max = ranged.groupBy("_blk").agg(F.max("msg_time").alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(grace_seconds))
    marked = (local.join(F.broadcast(carry), "_blk", "left")
              .withColumn("_mark", F.greatest("_local", "_carry") - grace))
    return (marked.filter(F.col("msg_time") < F.col("_mark"))
            .select("msg_id", "msg_time", "landed_at",
                    ((F.unix_micros("_mark") - F.unix_micros("msg_time")) / 1000)
                    .cast("long").alias("behind")))


__all__ = ["parse_posts", "quarantine_payloads", "unique_messages",
           "latest_versions", "late_messages", "posts_with_landing", "POSTS_COLUMNS"]
