"""Sentiment jobs: model replies, scored posts, observations and rolling means.

The rolling means are the one-day mean of each metric advancing every minute
(see :mod:`ballotlens.operators.windows` for how 1,440 overlapping windows per
observation are computed without multiplying the input). Scored posts are
stored, so that re-aggregating never calls the model again.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.labels import NO_LABEL
from ballotlens.functions.time import epoch_ns
from ballotlens.operators import replies as R
from ballotlens.operators.reports import period_bounds, trend
from ballotlens.operators.windows import sliding_mean
from ballotlens.plans import common
from ballotlens.plans.posts import VALID_POSTS_CTE
from ballotlens.session import work_dir
from ballotlens.sources import points as P
from ballotlens.sources.tables import join_large, read_table, spread

DAY = 86_400
MINUTE = 60
AS_OF = "2026-11-04 00:00:00"


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "model_replies")
                  .select("call_id", "msg_id", "requested_at", "reply"))


def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """The score object of each usable sentiment-model reply."""
    return R.parse_replies(_replies(spark, root))


def quarantine_bad_replies(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment-model calls whose reply cannot be used, with the reason."""
    return R.quarantine_replies(_replies(spark, root))


def reply_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and UTC day of the call: calls, usable replies and each quarantine reason.

    Watches the hosted model: a new model version or prompt that starts wrapping
    its JSON differently shows up here before it thins out the rolling means.
    """
    replies = read_table(spark, root, "model_replies").select(
        "call_id", "msg_id", "model", "requested_at", "reply")
    judged = R.judge_replies(spread(replies))
    reasons = [R.NO_REPLY, R.NO_OBJECT, R.BAD_JSON, R.NO_CONFIDENCE]
    return (judged.groupBy("model", F.to_date("requested_at").alias("day"))
            .agg(F.count("*").alias("calls"),
                 F.count_if(F.col("reason").isNull()).alias("usable"),
                 *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in reasons]))


def score_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts with the scores of their latest usable reply, stored.

    Writes the scored posts and the reply quarantine, and returns the stored
    scored posts.
    """
    out = work_dir(spark, "scored")
    common.scored(spark, root).write.mode("append").parquet(f"{out}/scored_posts")
    R.quarantine_replies(_replies(spark, root)).write.mode("append").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/scored_posts")


def confident_observations(spark: SparkSession, root: str) -> DataFrame:
    """One observation per scored message and metric, confidence at least 0.5."""
    return common.confident(spark, root)


def rolling_means(obs: DataFrame, keys: list[str] | None = None, ends=None) -> DataFrame:
    """One-day means per metric advancing every minute, shaped for storage."""
    keys = keys or []
    m = sliding_mean(obs.withColumnRenamed("name", "metric"), keys + ["metric"], "event_time",
                     "value", size_s=DAY, step_s=MINUTE, ends=ends)
    return m.select(*keys, "metric", "window_start", "window_end",
                    F.col("mean").alias("average_1h"), "n_obs",
                    epoch_ns(F.col("window_end")).alias("timestamp"))


def means_points(means: DataFrame) -> DataFrame:
    """Rolling means as points: time from the window-end column, metric tag, one field."""
    shaped = means.select("average_1h", "timestamp", F.struct("metric").alias("tags"),
                          F.col("window_end").alias("_message_time"))
    return P.to_points(shaped, message_time="_message_time", time_column="timestamp") \
        .select("time", "metric", "average_1h", "date")


ROLLING_COLUMNS = ["metric", "window_start", "window_end", "average_1h", "n_obs", "timestamp"]


def rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The rolling-means job end to end: unpivot, gate, mean, store.

    Writes the rolling means and the time-series measurement, and returns the
    stored means.
    """
    out = work_dir(spark, "rolling")
    rolling_means(common.confident(spark, root)).write.mode("append").parquet(f"{out}/means")
    stored = spark.read.parquet(f"{out}/means")
    P.write_points(means_points(stored), f"{out}/{P.MEANS_MEASUREMENT}")
    return stored.select(*ROLLING_COLUMNS)


def rolling_sentiment_by_community(spark: SparkSession, root: str) -> DataFrame:
    """One-day rolling means kept apart per tracked community (lower-cased)."""
    obs = common.confident(spark, root, keep=["community"]) \
        .withColumn("community", F.lower("community"))
    return rolling_means(obs, keys=["community"]).select(
        "community", "metric", "window_end", "average_1h", "n_obs")


def community_sentiment_trend_24h(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means of the 24 hours to the report time, kept apart per tracked community and in order."""
    ends = period_bounds(AS_OF, timedelta(hours=24))
    obs = common.confident(spark, root, keep=["community"], span=reach(ends, timedelta(seconds=DAY)))
    means = rolling_means(obs.withColumn("community", F.lower("community")), keys=["community"], ends=ends)
    return means.select("community", F.col("window_end").alias("time"), "metric", "average_1h").orderBy("community", "time", "metric")


def reach(ends: tuple[str, str], size: timedelta) -> tuple[str, str]:
    """Event times that can fall in a window of ``size`` ending in ``(lo, hi]``."""
    lo, hi = ends
    return (datetime.fromisoformat(lo) - size).isoformat(sep=" "), hi


def _trend(spark: SparkSession, root: str, period: timedelta, as_of: str = AS_OF) -> DataFrame:
    ends = period_bounds(as_of, period)
    obs = common.confident(spark, root, span=reach(ends, timedelta(seconds=DAY)))
    return trend(rolling_means(obs, ends=ends), as_of, period)


def sentiment_trend_24h(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means of the 24 hours to the report time, in time order."""
    return _trend(spark, root, timedelta(hours=24))


def sentiment_trend_7d(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means of the seven days to the report time, in time order."""
    return _trend(spark, root, timedelta(days=7))


def store_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means persisted as the time-series measurement, partitioned by date."""
    out = work_dir(spark, "store-means")
    P.write_points(means_points(rolling_means(common.confident(spark, root))),
                   f"{out}/{P.MEANS_MEASUREMENT}")
    return spark.read.parquet(f"{out}/{P.MEANS_MEASUREMENT}").select(
        "time", "metric", "average_1h", "date")


def means_lines(points: DataFrame) -> DataFrame:
    return points.select("metric", "time",
                         P.line_protocol(points, P.MEANS_MEASUREMENT, ["metric"], ["average_1h"])
                         .alias("line"))


def line_protocol_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """The stored rolling-means measurement exported as line-protocol text files."""
    out = work_dir(spark, "lines-means")
    P.write_points(means_points(rolling_means(common.confident(spark, root))),
                   f"{out}/{P.MEANS_MEASUREMENT}")
    lines = means_lines(spark.read.parquet(f"{out}/{P.MEANS_MEASUREMENT}"))
    P.write_lines(lines, f"{out}/lines")
    return lines


def backfill(spark: SparkSession, obs: DataFrame, table: str, start: date, end: date) -> None:
    """Recompute stored rolling means for dates ``[start, end)`` and replace those partitions.

    Observations from the day before ``start`` reach into the range and are
    read. Points whose observations are gone disappear, nothing outside the range
    is rewritten, and running it twice gives the same table.
    """
    lo = (datetime.combine(start, time()) - timedelta(minutes=1)).isoformat(sep=" ")
    hi = datetime.combine(end, time()).isoformat(sep=" ")
    pts = means_points(rolling_means(obs, ends=(lo, hi))).filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    new = f"{work_dir(spark, 'backfill-points')}/points"
    pts.write.parquet(new)
    P.replace_dates(spark.read.schema(pts.schema).parquet(new), table, [start + timedelta(days=k) for k in range((end - start).days)])


BACKFILL_FROM = date(2026, 11, 1)
BACKFILL_TO = date(2026, 11, 8)


def backfill_rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Recompute stored rolling means for one date range, twice, and read the range back."""
    out = work_dir(spark, "backfill")
    table = f"{out}/{P.MEANS_MEASUREMENT}"
    obs = common.confident(spark, root)
    P.write_points(means_points(rolling_means(obs)), table)
    backfill(spark, obs, table, BACKFILL_FROM, BACKFILL_TO)
    backfill(spark, obs, table, BACKFILL_FROM, BACKFILL_TO)
    stored = spark.read.parquet(table)
    return stored.filter((F.col("date") >= F.lit(BACKFILL_FROM)) & (F.col("date") < F.lit(BACKFILL_TO))) \
        .select("time", "metric", "average_1h", "date")


def daily_sentiment_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each metric per UTC day among posts the label model assigned a candidate."""
    obs = common.confident(spark, root)
    parties = common.classified(spark, root).filter(F.col("party") != F.lit(NO_LABEL)) \
        .select("msg_id", "party")
    return (join_large(obs, parties, "msg_id")
            .groupBy(F.to_date("event_time").alias("day"), "party", F.col("name").alias("metric"))
            .agg(F.avg("value").alias("mean_value"), F.count("*").alias("n_obs")))


# --- the same results in SQL ------------------------------------------------------

# Replies judged as in parse_model_replies; scores keep the last of repeated keys.
REPLIES_CTE = """
raw_spans AS (
  SELECT call_id, msg_id, requested_at, reply,
         regexp_extract(reply, '\\{.*\\}', 0, 's') AS span
  FROM model_replies
),
spans AS (
  SELECT *, CASE WHEN json_valid(span) THEN span END AS good_span FROM raw_spans
),
judged_replies AS (
  SELECT *,
    CASE
      WHEN reply IS NULL THEN 'no_reply'
      WHEN span = '' THEN 'no_object'
      WHEN coalesce(json_type(good_span) <> 'OBJECT', true) THEN 'bad_json'
      WHEN coalesce(json_type(good_span, '$.confidence') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), true)
        THEN 'no_confidence'
    END AS reason
  FROM spans
),
reply_entries AS (
  SELECT r.call_id, e.key, e.type, CAST(e.atom AS VARCHAR) AS atom, e.id
  FROM judged_replies r, json_each(CASE WHEN r.reason IS NULL THEN r.good_span END) e
  WHERE r.reason IS NULL
),
last_entries AS (
  SELECT call_id, key, CAST(atom AS DOUBLE) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id, key ORDER BY id DESC) AS rn FROM reply_entries)
  WHERE rn = 1 AND type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
),
parsed AS (
  SELECT r.call_id, r.msg_id, r.requested_at, l.key, l.value
  FROM judged_replies r JOIN last_entries l USING (call_id)
  WHERE r.reason IS NULL
)
"""

PARSE_MODEL_REPLIES_SQL = "WITH " + REPLIES_CTE + """
SELECT call_id, msg_id, requested_at, map_from_entries(list((key, value))) AS scores
FROM parsed GROUP BY call_id, msg_id, requested_at
"""

QUARANTINE_BAD_REPLIES_SQL = "WITH " + REPLIES_CTE + """
SELECT call_id, msg_id, reason, reply FROM judged_replies WHERE reason IS NOT NULL
"""

# Observations of tracked posts from their latest usable reply.
OBSERVATIONS_CTE = VALID_POSTS_CTE + "," + REPLIES_CTE + """,
valid_calls AS (
  SELECT DISTINCT call_id, msg_id, requested_at FROM parsed
),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY requested_at DESC, call_id DESC) AS rn
    FROM valid_calls)
  WHERE rn = 1
),
scored_entries AS (
  SELECT t.msg_id, t.post_id, t.community, t.title, t.msg_time, c.call_id, p.key, p.value
  FROM tracked t JOIN chosen c USING (msg_id) JOIN parsed p ON p.call_id = c.call_id
),
obs AS (
  SELECT s.msg_id, s.msg_time AS event_time, s.community, s.key AS name, s.value, k.value AS confidence
  FROM scored_entries s JOIN scored_entries k ON k.msg_id = s.msg_id AND k.key = 'confidence'
  WHERE s.key <> 'confidence' AND k.value >= 0.5
)
"""

SCORE_POSTS_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT msg_id, post_id, community, title, msg_time, call_id,
       map_from_entries(list((key, value))) AS model_result
FROM scored_entries GROUP BY msg_id, post_id, community, title, msg_time, call_id
"""

CONFIDENT_OBSERVATIONS_SQL = "WITH " + OBSERVATIONS_CTE + """
SELECT msg_id, event_time, name, value, confidence FROM obs
"""

# Every window is expanded by brute force: an observation at minute m lies in the
# windows ending at minutes m+1 .. m+1440.
ROLLING_CTE = OBSERVATIONS_CTE + """,
expanded AS (
  SELECT o.name, o.community, o.value,
         (floor(epoch_us(o.event_time) / 60000000) + r.k) AS end_minute
  FROM obs o, range(1, 1441) r(k)
)
"""

ROLLING_SENTIMENT_SQL = "WITH " + ROLLING_CTE + """
SELECT name AS metric,
       make_timestamp(CAST((end_minute - 1440) * 60000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS window_end,
       avg(value) AS average_1h, count(*) AS n_obs,
       CAST(end_minute * 60000000000 AS BIGINT) AS timestamp
FROM expanded GROUP BY name, end_minute
"""

ROLLING_SENTIMENT_BY_COMMUNITY_SQL = "WITH " + ROLLING_CTE + """
SELECT lower(community) AS community, name AS metric,
       make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS window_end,
       avg(value) AS average_1h, count(*) AS n_obs
FROM expanded GROUP BY lower(community), name, end_minute
"""

COMMUNITY_SENTIMENT_TREND_24H_SQL = f"""
SELECT community, window_end AS time, metric, average_1h FROM ({ROLLING_SENTIMENT_BY_COMMUNITY_SQL})
WHERE window_end > TIMESTAMP '2026-11-03 00:00:00' AND window_end <= TIMESTAMP '2026-11-04 00:00:00'
ORDER BY community, time, metric
"""

SENTIMENT_TREND_24H_SQL = "WITH " + ROLLING_CTE + """
SELECT make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS time, name AS metric,
       avg(value) AS average_1h
FROM expanded
WHERE end_minute > epoch(TIMESTAMP '2026-11-03 00:00:00') / 60
  AND end_minute <= epoch(TIMESTAMP '2026-11-04 00:00:00') / 60
GROUP BY name, end_minute ORDER BY time, metric
"""

SENTIMENT_TREND_7D_SQL = "WITH " + ROLLING_CTE + """
SELECT make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS time, name AS metric,
       avg(value) AS average_1h
FROM expanded
WHERE end_minute > epoch(TIMESTAMP '2026-10-28 00:00:00') / 60
  AND end_minute <= epoch(TIMESTAMP '2026-11-04 00:00:00') / 60
GROUP BY name, end_minute ORDER BY time, metric
"""

STORE_ROLLING_MEANS_SQL = "WITH " + ROLLING_CTE + """
SELECT make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS time, name AS metric,
       avg(value) AS average_1h,
       CAST(make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS DATE) AS date
FROM expanded GROUP BY name, end_minute
"""

BACKFILL_ROLLING_SENTIMENT_SQL = "SELECT * FROM (" + STORE_ROLLING_MEANS_SQL + """
) WHERE date >= DATE '2026-11-01' AND date < DATE '2026-11-08'
"""

DAILY_SENTIMENT_BY_LABEL_SQL = "WITH " + OBSERVATIONS_CTE + """,
label_calls AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY scored_at DESC, call_id DESC) AS rn
    FROM label_scores)
  WHERE rn = 1
),
parties AS (
  SELECT t.msg_id, coalesce(list_filter(c.labels, lambda l, i: c.scores[i] > 0.7)[1], 'N/A') AS party
  FROM tracked t JOIN label_calls c USING (msg_id)
  WHERE t.community IS DISTINCT FROM 'AskAnything'
)
SELECT CAST(o.event_time AS DATE) AS day, p.party, o.name AS metric,
       avg(o.value) AS mean_value, count(*) AS n_obs
FROM obs o JOIN parties p USING (msg_id)
WHERE p.party <> 'N/A'
GROUP BY CAST(o.event_time AS DATE), p.party, o.name
"""

REPLY_QUALITY_SQL = "WITH " + REPLIES_CTE.replace(
    "SELECT call_id, msg_id, requested_at, reply,", "SELECT call_id, msg_id, model, requested_at, reply,") + """
SELECT model, CAST(requested_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) FILTER (WHERE reason = 'no_reply') AS no_reply,
       count(*) FILTER (WHERE reason = 'no_object') AS no_object,
       count(*) FILTER (WHERE reason = 'bad_json') AS bad_json,
       count(*) FILTER (WHERE reason = 'no_confidence') AS no_confidence
FROM judged_replies GROUP BY model, CAST(requested_at AS DATE)
"""
