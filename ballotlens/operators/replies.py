"""Sentiment-model replies: extraction, quarantine, scored posts, observations.

A reply is free text that should contain one JSON object of scores. The span
from its first ``{`` to its last ``}`` sheds surrounding prose and code fences.
The span must be exactly one strict JSON object with a numeric ``confidence``;
otherwise the call goes to the quarantine with a reason instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions import json as J
from ballotlens.operators.once import evaluated_once
from ballotlens.session import prepare
from ballotlens.sources.tables import join_large

NO_REPLY = "no_reply"
NO_OBJECT = "no_object"
BAD_JSON = "bad_json"
NO_CONFIDENCE = "no_confidence"

CONFIDENCE = "confidence"
# Observations below this confidence are ignored by the rolling means.
MIN_CONFIDENCE = 0.5


def json_span(reply) -> F.Column:
    """From the first '{' to the last '}' inclusive; empty when there is none."""
    return F.regexp_extract(reply, r"(?s)\{.*\}", 0)


def _checked(replies: DataFrame) -> DataFrame:
    """Adds ``_span``, the parsed span ``_v`` and the quarantine ``_reason``."""
    prepare(replies.sparkSession)
    spanned = evaluated_once(replies, _span=json_span(F.col("reply")))
    listed = evaluated_once(spanned, _listed=J.parse_listed(F.col("_span")))
    parsed = evaluated_once(listed, _v=J.first_element(F.col("_listed")))
    v = F.col("_v")
    ok = J.single_object(F.col("_span"), F.col("_listed"))
    conf = J.field(v, CONFIDENCE)
    reason = (F.when(F.col("reply").isNull(), F.lit(NO_REPLY))
              .when(F.col("_span") == "", F.lit(NO_OBJECT))
              .when(~ok, F.lit(BAD_JSON))
              .when(~J.is_number(conf), F.lit(NO_CONFIDENCE)))
    return evaluated_once(parsed, _reason=reason).drop("_listed")


def judge_replies(replies: DataFrame) -> DataFrame:
    """Every call with ``reason`` (null for a usable reply); other columns are kept."""
    return _checked(replies).drop("_span", "_v").withColumnRenamed("_reason", "reason")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Valid calls with their scores as ``map<string,double>``."""
    return (_checked(replies).filter(F.col("_reason").isNull())
            .select("call_id", "msg_id", "requested_at",
                    J.numeric_map(F.col("_v")).alias("scores")))


def quarantine_replies(replies: DataFrame) -> DataFrame:
    """Calls whose reply cannot be used, with the reason."""
    return (_checked(replies).filter(F.col("_reason").isNotNull())
            .select("call_id", "msg_id", F.col("_reason").alias("reason"), "reply"))


def latest_call(parsed: DataFrame) -> DataFrame:
    """Per message, the valid call with the latest ``requested_at`` (ties: larger call_id)."""
    pick = F.max_by(F.struct("call_id", "scores"), F.struct("requested_at", "call_id"))
    return (parsed.groupBy("msg_id").agg(pick.alias("_c"))
            .select("msg_id", F.col("_c.call_id").alias("call_id"),
                    F.col("_c.scores").alias("model_result")))


def score_posts(posts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Posts with the scores of their latest usable reply; unscored posts are left out."""
    return with_scores(posts, latest_call(parsed))


def with_scores(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """Posts with their scores, given the :func:`latest_call` of each message."""
    return (join_large(posts, latest, "msg_id")
            .select("msg_id", "post_id", "community", "title", "msg_time", "call_id",
                    "model_result"))


def observations(scored: DataFrame, min_confidence: float = MIN_CONFIDENCE,
                 keep: list[str] | None = None) -> DataFrame:
    """One row per scored message and score key other than confidence.

    Confidence is copied to each row and rows below ``min_confidence`` are
    dropped (the bound itself is kept). Unexpected keys are kept. ``keep`` names
    extra columns of ``scored`` to carry along.
    """
    keep = keep or []
    conf = F.try_element_at("model_result", F.lit(CONFIDENCE))
    metrics = F.map_filter("model_result", lambda k, v: k != F.lit(CONFIDENCE))
    return (scored
            .withColumn("confidence", conf)
            .filter(F.col("confidence") >= F.lit(min_confidence))
            .select("msg_id", F.col("msg_time").alias("event_time"), *keep,
                    F.explode(metrics).alias("name", "value"), "confidence")
            .select("msg_id", "event_time", *keep, "name", "value", "confidence"))
