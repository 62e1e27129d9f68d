"""Taking an author's posts out of the stored archive and measurements, as if they had never been written.

The archive decides which posts count: a post that an earlier removal took out of it stays
out of every later calculation, although the landed topic still holds it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators import ingest
from ballotlens.operators.windows import sliding_count
from ballotlens.plans import common, posts, sentiment, terms
from ballotlens.session import publish, published, work_dir
from ballotlens.sources import points as P
from ballotlens.sources.tables import join_large, read_table

AUTHOR = "roundup_bot"
PENDING = "pending-removal"
CHANGES = "measurement string, series string, word string, time timestamp, lost long, before double, after double"
DATES = "measurement string, date date"
STORED = {
    P.RAW_MEASUREMENT: "time timestamp, title string, author string, url string, created_utc double, score long, "
                       "id string, subreddit string, selftext string, date date",
    P.MEANS_MEASUREMENT: "time timestamp, metric string, average_1h double, date date",
    P.COUNTS_MEASUREMENT: "time timestamp, word string, party string, count long, timestamp long, date date",
}


def store_everything(spark: SparkSession, root: str, store: str) -> None:
    """Store the raw archive and both measurements of all landed posts under ``store``."""
    tables = {
        P.RAW_MEASUREMENT: posts.raw_points(common.posts(spark, root)),
        P.MEANS_MEASUREMENT: sentiment.means_points(sentiment.rolling_means(common.confident(spark, root))),
        P.COUNTS_MEASUREMENT: terms.counts_points(terms.window_counts(terms.terms(spark, root))),
    }
    for name, rows in tables.items():
        P.write_points(rows, f"{store}/{name}")


def stored(spark: SparkSession, store: str, name: str, dates: list[date] | None = None) -> DataFrame:
    """The points of one stored table, on some dates only if they are given."""
    rows = spark.read.schema(STORED[name]).parquet(f"{store}/{name}")
    return rows if dates is None else rows.where(F.col("date").isin(dates))


def withdraw_author(spark: SparkSession, root: str, store: str, author: str) -> DataFrame:
    """Remove an author's posts from the archive under ``store`` and correct both measurements there.

    Returns one row per measurement point that lost observations or term occurrences, with
    its value before and after; ``after`` is null where nothing is left and the point is gone.
    An author whose posts are not in the archive, or not any more, gives no rows.

    Everything that replaces stored rows is written to a folder of its own before the first
    stored row changes. A run that broke off in between is finished by the next one, whoever
    that removes. Only the dates of changed points are rewritten. Nothing else may write to
    the store meanwhile.
    """
    _finish(spark, store)
    folder = work_dir(spark, "removal")
    _write_replacements(spark, root, store, author, folder)
    publish(spark, store, PENDING, folder)
    _finish(spark, store)
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes")


def _finish(spark: SparkSession, store: str) -> None:
    """Put the replacements of a prepared removal in place, if there is one."""
    folder = published(spark, store, PENDING)
    if not folder:
        return
    for name, schema in STORED.items():
        dates = _days(spark.read.schema(DATES).parquet(f"{folder}/dates").where(F.col("measurement") == name), F.col("date"))
        if dates:
            P.replace_dates(spark.read.schema(schema).parquet(f"{folder}/{name}"), f"{store}/{name}", dates)
    publish(spark, store, PENDING, "")


def _days(rows: DataFrame, day: Column) -> list[date]:
    """The different dates among rows: one for each day that posts were written on."""
    return sorted(row[0] for row in rows.select(day).distinct().collect())


def _archived_posts(spark: SparkSession, root: str, store: str, which: Column, dates: list[date] | None = None) -> DataFrame:
    """Landed posts that the archive still holds."""
    landed = common.messages(spark, root).select("msg_id", "payload", "msg_time")
    if dates is not None:
        landed = landed.where(F.to_date("msg_time").isin(dates))
    held = stored(spark, store, P.RAW_MEASUREMENT, dates).where(which).select(F.col("id").alias("post_id"), F.col("time").alias("msg_time"), "author")
    return join_large(ingest.parse_posts(ingest.unique_messages(landed)).where(which), held, ["post_id", "msg_time", "author"], "left_semi")


def _write_replacements(spark: SparkSession, root: str, store: str, author: str, folder: str) -> None:
    """Work out what a removal changes: the list of changes, and the new rows of every date they touch."""
    own = _archived_posts(spark, root, store, F.col("author") == author)
    own.write.parquet(f"{folder}/posts")
    own = spark.read.schema(own.schema).parquet(f"{folder}/posts")

    observed = common.confident(spark, root, among=own).withColumnRenamed("name", "series")
    means = sliding_count(observed, ["series"], "event_time", sentiment.DAY, sentiment.MINUTE)
    means.select("series", F.col("window_end").alias("time"), F.col("count").alias("lost")).write.parquet(f"{folder}/lost-means")
    counts = terms.window_counts(terms.terms(spark, root, among=own))
    counts.select(F.col("party").alias("series"), "word", F.col("window_start").alias("time"), F.col("count").alias("lost")).write.parquet(f"{folder}/lost-counts")
    lost_means = spark.read.schema("series string, time timestamp, lost long").parquet(f"{folder}/lost-means")
    lost_counts = spark.read.schema("series string, word string, time timestamp, lost long").parquet(f"{folder}/lost-counts")

    dates = {P.RAW_MEASUREMENT: _days(own, F.to_date("msg_time")),
             P.MEANS_MEASUREMENT: _days(lost_means, F.to_date("time")),
             P.COUNTS_MEASUREMENT: _days(lost_counts, F.to_date("time"))}
    spark.createDataFrame([(name, day) for name, days in dates.items() for day in days], DATES).write.parquet(f"{folder}/dates")

    # A mean cannot be corrected by taking values away from it, so it is worked out anew from the posts that stay.
    touched = dates[P.MEANS_MEASUREMENT]
    reach = sorted({*touched, *(day - timedelta(days=1) for day in touched)})
    others = _archived_posts(spark, root, store, F.col("author") != author, reach)
    left = sentiment.rolling_means(common.confident(spark, root, among=others)).select(
        F.col("metric").alias("series"), F.col("window_end").alias("time"), F.col("average_1h").alias("after"))
    old_means = stored(spark, store, P.MEANS_MEASUREMENT, touched)
    old_counts = stored(spark, store, P.COUNTS_MEASUREMENT, dates[P.COUNTS_MEASUREMENT])
    before_means = old_means.select(F.col("metric").alias("series"), "time", F.col("average_1h").alias("before"))
    changed_means = (join_large(join_large(lost_means, before_means, ["series", "time"]), left, ["series", "time"], "left")
                     .withColumn("word", F.lit("")))
    before_counts = old_counts.select(F.col("party").alias("series"), "word", "time", F.col("count").cast("double").alias("before"))
    changed_counts = (join_large(lost_counts, before_counts, ["series", "word", "time"])
                      .withColumn("after", F.nullif(F.col("before") - F.col("lost"), F.lit(0.0))))
    columns = ["series", "word", "time", "lost", "before", "after"]
    (changed_means.select(F.lit(P.MEANS_MEASUREMENT).alias("measurement"), *columns)
     .unionByName(changed_counts.select(F.lit(P.COUNTS_MEASUREMENT).alias("measurement"), *columns)).write.parquet(f"{folder}/changes"))

    changes = spark.read.schema(CHANGES).parquet(f"{folder}/changes").select("measurement", "series", "word", "time", "after", F.lit(True).alias("changed"))
    for name, old, value, keys in ((P.MEANS_MEASUREMENT, old_means, "average_1h", {"series": "metric"}),
                                   (P.COUNTS_MEASUREMENT, old_counts, "count", {"series": "party", "word": "word"})):
        new = changes.where(F.col("measurement") == name).withColumnsRenamed(keys).select(*keys.values(), "time", "after", "changed")
        kept = join_large(old, new, [*keys.values(), "time"], "left").where(F.col("changed").isNull() | F.col("after").isNotNull())
        corrected = F.coalesce(F.col("after").cast(old.schema[value].dataType), F.col(value))
        kept.withColumn(value, corrected).select(*old.columns).write.parquet(f"{folder}/{name}")
    stored(spark, store, P.RAW_MEASUREMENT, dates[P.RAW_MEASUREMENT]).where(F.col("author") != author).write.parquet(f"{folder}/{P.RAW_MEASUREMENT}")


def remove_author(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive and both measurements, take a bot's posts out of them, and list the points that changed."""
    store = work_dir(spark, "author-store")
    store_everything(spark, root, store)
    return withdraw_author(spark, root, store, AUTHOR)


# --- the same result in SQL -------------------------------------------------------

REMOVE_AUTHOR_SQL = "WITH " + terms.TERMS_CTE + "," + sentiment.OBSERVATIONS_CTE.removeprefix(posts.VALID_POSTS_CTE + ",") + f""",
uses AS (
  SELECT '{P.MEANS_MEASUREMENT}' AS measurement, o.name AS series, '' AS word,
         (floor(epoch_us(o.event_time) / 60000000) + r.k) * 60000000 AS micros, o.value, p.author = '{AUTHOR}' AS own
  FROM obs o JOIN posts p USING (msg_id), range(1, 1441) r(k)
  UNION ALL
  SELECT '{P.COUNTS_MEASUREMENT}', a.party, a.word, (floor(epoch_us(a.event_time) / 300000000) - r.k) * 300000000, NULL, p.author = '{AUTHOR}'
  FROM all_terms a JOIN posts p USING (msg_id), range(0, 12) r(k)
)
SELECT measurement, series, word, make_timestamp(CAST(micros AS BIGINT)) AS time, count(*) FILTER (own) AS lost,
       CAST(coalesce(avg(value), count(*)) AS DOUBLE) AS before,
       CAST(coalesce(avg(value) FILTER (NOT own), nullif(count(*) FILTER (NOT own), 0)) AS DOUBLE) AS after
FROM uses GROUP BY measurement, series, word, micros HAVING lost > 0
"""
