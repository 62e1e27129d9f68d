"""Analyses of how posts react: typical terms, hourly sentiment, sentiment per term, posts left to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.operators.replies import judge_replies
from ballotlens.operators.reports import TOP_K
from ballotlens.plans import common, terms
from ballotlens.plans.sentiment import OBSERVATIONS_CTE, REPLIES_CTE
from ballotlens.plans.posts import VALID_POSTS_CTE
from ballotlens.session import work_dir
from ballotlens.sources.tables import join_large, read_table, spread

HOUR_SECONDS = 3_600
ELECTION_NIGHT = "2026-11-03 00:00:00"


def typical_terms(found: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per party, the ``k`` words that its posts use significantly more often than all others do.

    The weight is the log-likelihood ratio of the word's counts against equal use on both sides.
    """
    own = found.groupBy("party", "word").agg(F.count("*").alias("own"))
    words = own.withColumn("others", F.sum("own").over(Window.partitionBy("word")) - F.col("own"))
    # One row per party.
    sizes = found.groupBy("party").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("rest", F.sum("size").over(Window.partitionBy(F.lit(0))) - F.col("size"))
    a, b, size, rest = F.col("own"), F.col("others"), F.col("size"), F.col("rest")
    share = (a + b) / (size + rest)
    here, there = size * share, rest * share
    weight = 2 * (a * F.ln(a / here) + F.when(b > 0, b * F.ln(b / there)).otherwise(0.0))
    typical = words.join(F.broadcast(sizes), "party").where(rest > 0).where(a / size > b / rest).withColumn("weight", weight)
    rank = F.row_number().over(Window.partitionBy("party").orderBy(F.desc("weight"), "word"))
    return typical.withColumn("rank", rank).where(F.col("rank") <= k).select("party", "rank", "word", "own", "others", "weight")


def distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, the 20 terms most typical of its posts, compared with the other candidates' posts."""
    return typical_terms(terms.post_terms(spark, root).select("party", "word"))


def reaction_per_hour(obs: DataFrame, hours_before: int = 24) -> DataFrame:
    """Per metric and hour, the mean of its observations and of those in the hours before it.

    Observations are added up by hour first; the hours before are then a frame of a few rows.
    """
    hour = F.floor(F.unix_seconds("event_time") / HOUR_SECONDS)
    hours = obs.groupBy(F.col("name").alias("metric"), hour.alias("at")).agg(F.sum("value").alias("total"), F.count("*").alias("n_hour"))
    before = Window.partitionBy("metric").orderBy("at").rangeBetween(-hours_before, -1)
    n_before = F.coalesce(F.sum("n_hour").over(before), F.lit(0))
    return hours.select("metric", F.timestamp_seconds(F.col("at") * HOUR_SECONDS).alias("hour"),
                        (F.col("total") / F.col("n_hour")).alias("mean_hour"), "n_hour",
                        (F.sum("total").over(before) / F.sum("n_hour").over(before)).alias("mean_before"), n_before.alias("n_before"))


def hourly_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's sentiment against the 24 hours before it."""
    return reaction_per_hour(common.confident(spark, root))


def term_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate and term, the mean sentiment toward the candidate in posts that use the term, beside its overall mean."""
    metrics = read_table(spark, root, "candidates").select(F.col("label").alias("party"), F.explode("metric_keys").alias("metric")).distinct()
    labelled = common.labelled(spark, root).select("msg_id", "party")
    out = work_dir(spark, "term-sentiment")
    (join_large(common.confident(spark, root).select("msg_id", F.col("name").alias("metric"), "value"), labelled, "msg_id")
     .join(metrics, ["party", "metric"]).write.parquet(f"{out}/observations"))
    seen = spark.read.parquet(f"{out}/observations")
    # A message counts once per word, however often it uses it.
    words = terms.post_terms(spark, root).select("msg_id", "word").distinct()
    means = join_large(words, seen, "msg_id").groupBy("party", "word", "metric").agg(F.count("*").alias("posts"), F.avg("value").alias("mean_value"))
    # At most one row per candidate and metric.
    overall = seen.groupBy("party", "metric").agg(F.avg("value").alias("overall_mean"))
    return means.join(F.broadcast(overall), ["party", "metric"]).select("party", "word", "metric", "posts", "mean_value", "overall_mean")


def unscored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts without a usable model reply, with the number of calls and the last failure, to be asked again."""
    replies = read_table(spark, root, "model_replies").select("call_id", "msg_id", "requested_at", "reply")
    calls = judge_replies(spread(replies)).groupBy("msg_id").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("reason").isNull()).alias("usable"),
        F.max_by("reason", F.struct("requested_at", "call_id")).alias("last_reason"), F.max("requested_at").alias("last_requested"))
    posts = join_large(common.tracked(spark, root).select("msg_id", "post_id", "title", "msg_time"), calls, "msg_id", "left")
    return posts.where(F.coalesce("usable", F.lit(0)) == 0).select(
        "msg_id", "post_id", "title", "msg_time", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_reason", "last_requested")


def author_shift(obs: DataFrame, event: str) -> DataFrame:
    """Per metric, the mean value before and after an event, among returning authors and overall.

    ``obs`` holds ``author``, ``event_time``, ``name`` and ``value``. A returning author has
    observations of the metric in both periods, and weighs the same however many there are.
    Deleted accounts, all named 'None', are no returning author.
    """
    before = F.col("event_time") < F.lit(event).cast("timestamp")
    sums = [F.sum(F.when(side, F.col("value"))).alias(f"s_{name}") for name, side in (("before", before), ("after", ~before))]
    counts = [F.count_if(side).alias(f"n_{name}") for name, side in (("before", before), ("after", ~before))]
    people = obs.groupBy(F.col("name").alias("metric"), "author").agg(*sums, *counts)
    back = (F.col("author") != "None") & (F.col("n_before") > 0) & (F.col("n_after") > 0)
    own = lambda side: F.avg(F.when(back, F.col(f"s_{side}") / F.col(f"n_{side}"))).alias(f"own_{side}")
    everyone = lambda side: F.try_divide(F.sum(f"s_{side}"), F.sum(f"n_{side}")).alias(f"all_{side}")
    return people.groupBy("metric").agg(F.count_if(back).alias("authors"), own("before"), own("after"), everyone("before"), everyone("after"))


def returning_authors(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment before and after election night among authors seen in both periods, beside everyone's."""
    authors = common.posts(spark, root).select("msg_id", "author")
    return author_shift(join_large(common.confident(spark, root), authors, "msg_id"), ELECTION_NIGHT)


# --- the same results in SQL ------------------------------------------------------

DISTINCTIVE_TERMS_SQL = "WITH " + terms.TERMS_CTE + """,
own AS (SELECT party, word, count(*) AS own FROM all_terms GROUP BY party, word),
pairs AS (
  SELECT o.*, (SELECT count(*) FROM all_terms t WHERE t.word = o.word AND t.party <> o.party) AS others,
         (SELECT count(*) FROM all_terms t WHERE t.party = o.party) AS size,
         (SELECT count(*) FROM all_terms t WHERE t.party <> o.party) AS rest
  FROM own o
),
weighed AS (
  SELECT *, 2 * (own * ln(own / (size * (own + others) / (size + rest)))
                 + CASE WHEN others > 0 THEN others * ln(others / (rest * (own + others) / (size + rest))) ELSE 0 END) AS weight
  FROM pairs WHERE rest > 0 AND own / size > others / rest
)
SELECT party, CAST(row_number() OVER (PARTITION BY party ORDER BY round(weight, 9) DESC, word) AS INTEGER) AS rank, word, own, others, weight
FROM weighed QUALIFY rank <= 20
"""

HOURLY_REACTION_SQL = "WITH " + OBSERVATIONS_CTE + """,
hours AS (
  SELECT name AS metric, date_trunc('hour', event_time) AS hour, avg(value) AS mean_hour, count(*) AS n_hour
  FROM obs GROUP BY name, date_trunc('hour', event_time)
)
SELECT h.metric, h.hour, h.mean_hour, h.n_hour, avg(o.value) AS mean_before, count(o.value) AS n_before
FROM hours h LEFT JOIN obs o ON o.name = h.metric AND o.event_time >= h.hour - INTERVAL 24 HOUR AND o.event_time < h.hour
GROUP BY h.metric, h.hour, h.mean_hour, h.n_hour
"""

TERM_SENTIMENT_SQL = "WITH " + terms.TERMS_CTE + "," + OBSERVATIONS_CTE.removeprefix(VALID_POSTS_CTE + ",") + """,
keys AS (SELECT DISTINCT label AS party, unnest(metric_keys) AS metric FROM candidates),
seen AS (
  SELECT l.msg_id, l.party, o.name AS metric, o.value
  FROM labelled l JOIN obs o USING (msg_id) JOIN keys k ON k.party = l.party AND k.metric = o.name
)
SELECT s.party, w.word, s.metric, count(*) AS posts, avg(s.value) AS mean_value,
       (SELECT avg(x.value) FROM seen x WHERE x.party = s.party AND x.metric = s.metric) AS overall_mean
FROM seen s JOIN (SELECT DISTINCT msg_id, word FROM all_terms) w USING (msg_id)
GROUP BY s.party, w.word, s.metric
"""

UNSCORED_POSTS_SQL = "WITH " + VALID_POSTS_CTE + "," + REPLIES_CTE + """
SELECT t.msg_id, t.post_id, t.title, t.msg_time, count(r.call_id) AS attempts,
       arg_max(r.reason, (r.requested_at, r.call_id)) AS last_reason, max(r.requested_at) AS last_requested
FROM tracked t LEFT JOIN judged_replies r USING (msg_id)
WHERE t.msg_id NOT IN (SELECT msg_id FROM judged_replies WHERE reason IS NULL)
GROUP BY t.msg_id, t.post_id, t.title, t.msg_time
"""

RETURNING_AUTHORS_SQL = "WITH " + OBSERVATIONS_CTE + f""",
seen AS (
  SELECT o.name AS metric, p.author, o.value, o.event_time < TIMESTAMP '{ELECTION_NIGHT}' AS early
  FROM obs o JOIN posts p USING (msg_id)
),
people AS (
  SELECT metric, author, avg(value) FILTER (early) AS own_before, avg(value) FILTER (NOT early) AS own_after
  FROM seen WHERE author <> 'None' GROUP BY metric, author
  HAVING own_before IS NOT NULL AND own_after IS NOT NULL
)
SELECT s.metric, (SELECT count(*) FROM people p WHERE p.metric = s.metric) AS authors,
       (SELECT avg(own_before) FROM people p WHERE p.metric = s.metric) AS own_before,
       (SELECT avg(own_after) FROM people p WHERE p.metric = s.metric) AS own_after,
       avg(value) FILTER (early) AS all_before, avg(value) FILTER (NOT early) AS all_after
FROM seen s GROUP BY s.metric
"""
