"""Stored measurements: filling them, keeping them up to date, and reporting from them alone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators import filters, ingest, reports
from ballotlens.operators.replies import observations, parse_replies, score_posts
from ballotlens.operators.windows import panes, sliding_mean, windows_from_panes
from ballotlens.plans import common, sentiment, terms
from ballotlens.session import publish, published, work_dir
from ballotlens.sources import points as P
from ballotlens.sources.tables import join_large, read_table, spread

PERIODS = {"24 hours": timedelta(hours=24), "7 days": timedelta(days=7)}


def store_measurements(spark: SparkSession, root: str) -> None:
    """Store the rolling means and the term counts of all landed posts where later jobs find them."""
    for name, points in ((P.MEANS_MEASUREMENT, sentiment.means_points(sentiment.rolling_means(common.confident(spark, root)))),
                         (P.COUNTS_MEASUREMENT, terms.counts_points(terms.window_counts(terms.terms(spark, root))))):
        path = f"{work_dir(spark, 'measurements')}/{name}"
        P.write_points(points, path)
        publish(spark, root, name, path)


def dashboard(spark: SparkSession, root: str, as_of: str = sentiment.AS_OF) -> DataFrame:
    """The dashboard's charts from the stored measurements of a folder; no message or model reply is read."""
    span = reports.period_bounds(as_of, max(PERIODS.values()))
    means, counts = (P.read_points(spark, published(spark, root, name), span) for name in (P.MEANS_MEASUREMENT, P.COUNTS_MEASUREMENT))
    return reports.dashboard(means, counts, as_of, PERIODS)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Store both measurements, then answer the whole dashboard from the stored tables."""
    store_measurements(spark, root)
    return dashboard(spark, root)


# --- rolling means kept up to date ----------------------------------------------------

LEDGER = "observations"
UPDATE_FROM = "2026-11-04 00:00:00"
UPDATE_TO = "2026-11-05 00:00:00"


def add_observations(spark: SparkSession, obs: DataFrame, store: str) -> DataFrame:
    """Merge observations into the rolling means under ``store`` and return the points that changed.

    The store keeps every observation it has counted, by date. Observations of messages it
    already knows are left out, so a replay changes nothing and returns no rows. The means of
    the windows that gain observations are computed anew from all observations of their
    dates; all other points are carried over as they are. New observations are noted last: a
    run that breaks off before can be repeated, and comes to the same means.
    """
    table, ledger = f"{store}/{P.MEANS_MEASUREMENT}", f"{store}/{LEDGER}"
    columns = ["msg_id", "metric", "event_time", "value", "date"]
    scratch = work_dir(spark, "update-means")
    batch = obs.withColumnRenamed("name", "metric").withColumn("date", F.to_date("event_time")).select(*columns)
    known = spark.read.schema(batch.schema).parquet(ledger) if P.exists(spark, ledger) else None
    if known is not None:
        batch = join_large(batch, known.select("date", "msg_id"), ["date", "msg_id"], "left_anti").select(*columns)
    batch.write.parquet(f"{scratch}/new")
    new = spark.read.schema(batch.schema).parquet(f"{scratch}/new")

    gained = windows_from_panes(panes(new, ["metric"], "event_time", sentiment.MINUTE, "value"), ["metric"], sentiment.DAY, sentiment.MINUTE)
    gained = gained.select("metric", "window_end", F.col("_c").alias("gained"))
    # One row per day of the batch: late messages reach back, but never to more days than there are.
    days = {row["date"] for row in new.select("date").distinct().collect()}
    touched = sorted(days | {day + timedelta(days=1) for day in days})
    everything = new
    if known is not None:
        everything = new.unionByName(_of_dates(known, touched + [day - timedelta(days=1) for day in days]))
    means = sliding_mean(everything, ["metric"], "event_time", "value", sentiment.DAY, sentiment.MINUTE)
    changed = (join_large(means, gained, ["metric", "window_end"])
               .select("metric", F.col("window_end").alias("time"), F.col("mean").alias("average_1h"),
                       (F.col("n_obs") - F.col("gained")).alias("n_before"), "n_obs"))
    changed.write.parquet(f"{scratch}/changed")
    changed = spark.read.schema(changed.schema).parquet(f"{scratch}/changed")

    points = changed.select("time", "metric", "average_1h", "n_obs", F.to_date("time").alias("date"))
    if known is not None:
        before = _of_dates(P.read_points(spark, table), touched)
        points = points.unionByName(join_large(before, changed.select("metric", "time"), ["metric", "time"], "left_anti").select(*points.columns))
    points.write.parquet(f"{scratch}/points")
    P.write_points(spark.read.schema(points.schema).parquet(f"{scratch}/points"), table, mode="overwrite")
    P.write_points(new, ledger)
    return changed


def _of_dates(rows: DataFrame, dates: list[date]) -> DataFrame:
    return rows.filter(F.col("date").isin(dates))


def landed_observations(spark: SparkSession, root: str, since: str | None, until: str) -> DataFrame:
    """Confident observations of the messages that landed from ``since`` up to before ``until``."""
    messages = read_table(spark, root, "post_messages").filter(F.col("landed_at") < F.lit(until).cast("timestamp"))
    if since is not None:
        messages = messages.filter(F.col("landed_at") >= F.lit(since).cast("timestamp"))
    posts = ingest.parse_posts(ingest.unique_messages(messages.select("msg_id", "payload", "msg_time")))
    replies = spread(read_table(spark, root, "model_replies").select("call_id", "msg_id", "requested_at", "reply"))
    return observations(score_posts(filters.tracked(posts, read_table(spark, root, "communities")), parse_replies(replies)))


def update_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Store the rolling means of all messages up to a day, then add that day's and return the changed points."""
    store = work_dir(spark, "rolling-store")
    add_observations(spark, landed_observations(spark, root, None, UPDATE_FROM), store)
    return add_observations(spark, landed_observations(spark, root, UPDATE_FROM, UPDATE_TO), store)


# --- the same results in SQL ------------------------------------------------------


def _trend_sql(name: str, days: int) -> str:
    return f"""
SELECT '{name}' AS period, 'trend' AS chart, metric AS series,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY time) AS INTEGER) AS position,
       time, CAST(NULL AS VARCHAR) AS word, average_1h AS value
FROM means WHERE time > TIMESTAMP '{sentiment.AS_OF}' - INTERVAL {days} DAY AND time <= TIMESTAMP '{sentiment.AS_OF}'
"""


def _terms_sql(name: str, top: str) -> str:
    return f"""
SELECT '{name}', 'terms', party, rank, CAST(NULL AS TIMESTAMP), word, CAST(max AS DOUBLE) FROM ({top})
"""


REFRESH_DASHBOARD_SQL = f"WITH means AS ({sentiment.STORE_ROLLING_MEANS_SQL})" + " UNION ALL ".join([
    _trend_sql("24 hours", 1), _trend_sql("7 days", 7),
    _terms_sql("24 hours", terms.TOP_TERMS_24H_SQL), _terms_sql("7 days", terms.TOP_TERMS_7D_SQL)])

UPDATE_ROLLING_MEANS_SQL = "WITH " + sentiment.OBSERVATIONS_CTE + f""",
expanded AS (
  SELECT o.name, o.value, m.landed_at, floor(epoch_us(o.event_time) / 60000000) + r.k AS end_minute
  FROM obs o JOIN msgs m USING (msg_id), range(1, 1441) r(k)
  WHERE m.landed_at < TIMESTAMP '{UPDATE_TO}'
)
SELECT name AS metric, make_timestamp(CAST(end_minute * 60000000 AS BIGINT)) AS time, avg(value) AS average_1h,
       count(*) FILTER (WHERE landed_at < TIMESTAMP '{UPDATE_FROM}') AS n_before, count(*) AS n_obs
FROM expanded GROUP BY name, end_minute HAVING n_obs > n_before
"""
