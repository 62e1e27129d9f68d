"""Post jobs: ingest, quarantine, current versions, filters, text, publishing, archive.

Each public function takes ``(spark, root)``, where ``root`` is the folder of
landed tables, and returns a DataFrame. Jobs whose output is a stored table
write it under the session's shared folder and return what was written.

The ``*_SQL`` constants state the same results in plain SQL over the landed
tables (DuckDB dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import TEXT_LIMIT, full_text, post_text as text_expr
from ballotlens.functions.time import whole_milliseconds
from ballotlens.operators import filters, ingest
from ballotlens.plans import common
from ballotlens.schemas import POST_FIELDS, POSTS_COLUMNS
from ballotlens.session import publish, published, work_dir
from ballotlens.sources import points as P
from ballotlens.sources.messages import encode
from ballotlens.sources.tables import read_table


def write_posts(posts: DataFrame, path: str) -> None:
    """Store posts partitioned by the UTC date of their message time."""
    (posts.withColumn("date", F.to_date("msg_time")).hint("rebalance", "date")
     .write.mode("append").partitionBy("date").parquet(path))


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts table, one row per valid message; invalid ones are quarantined.

    Writes the posts (partitioned by date) and the quarantine, and returns the
    stored posts. Row counts of both outputs are observed while they are written
    and recorded next to them, at no extra pass over the data.
    """
    unique = ingest.unique_messages(
        common.messages(spark, root).select("msg_id", "payload", "msg_time", "landed_at"))
    out = work_dir(spark, "posts")
    posts_seen, quarantined = Observation("posts"), Observation("quarantine")
    write_posts(ingest.parse_posts(unique).observe(posts_seen, F.count(F.lit(1)).alias("rows")),
                f"{out}/posts")
    (ingest.quarantine_payloads(unique).observe(quarantined, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(f"{out}/quarantine"))
    spark.createDataFrame([("posts", posts_seen.get["rows"]), ("quarantine", quarantined.get["rows"])],
                          "output string, rows long").write.mode("overwrite").json(f"{out}/counts")
    return spark.read.parquet(f"{out}/posts").select(*POSTS_COLUMNS)


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages whose payload is not a valid post, with the reason."""
    unique = ingest.unique_messages(
        common.messages(spark, root).select("msg_id", "payload", "msg_time", "landed_at"))
    return ingest.quarantine_payloads(unique)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of landing and reason, the number of landed messages quarantined.

    Watches the source topic: a rise in cut-off or malformed payloads shows up
    here on the day it lands.
    """
    return (quarantine_bad_payloads(spark, root)
            .groupBy(F.to_date("landed_at").alias("day"), "reason")
            .agg(F.count("*").alias("messages")))


def upsert_latest_posts(spark: SparkSession, new_posts: DataFrame, versions_path: str,
                        latest_path: str, buckets: int = 64) -> None:
    """Merge posts (with ``landed_at``) into a post table keyed by ``post_id``.

    Two tables, both partitioned by ``bucket = pmod(hash(post_id), buckets)``:
    the versions table holds every message of a post once, and the latest
    table one row per post. A merge appends only messages not yet in the
    versions table, then recomputes the latest rows of the buckets it touched
    and replaces just those partitions. Replaying a batch appends nothing and
    rewrites the same rows, so the merge is idempotent.
    """
    bucket = F.pmod(F.hash("post_id"), F.lit(buckets))
    batch = new_posts.withColumn("bucket", bucket).dropDuplicates(["msg_id"])
    fresh = batch
    if P.exists(spark, versions_path):
        known = spark.read.parquet(versions_path).select("bucket", "msg_id")
        fresh = batch.join(known, ["bucket", "msg_id"], "left_anti")
    fresh.write.mode("append").partitionBy("bucket").parquet(versions_path)
    touched = batch.select("bucket").distinct()
    versions = spark.read.parquet(versions_path).join(touched, "bucket", "left_semi")
    latest = ingest.latest_versions(versions).withColumn("bucket", bucket)
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(latest_path))


LATEST_COLUMNS = ["post_id", "msg_id", "community", "title", "author", "score", "selftext",
                  "msg_time", "versions", "max_score"]


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """One current version per post, merged into a post table keyed by post id."""
    out = work_dir(spark, "latest-posts")
    upsert_latest_posts(spark, ingest.posts_with_landing(common.messages(spark, root)),
                        f"{out}/versions", f"{out}/latest")
    return spark.read.parquet(f"{out}/latest").select(*LATEST_COLUMNS)


def tracked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of subscribed communities (names compared without regard to case)."""
    return common.tracked(spark, root).select("msg_id", "post_id", "community", "title",
                                              "selftext", "msg_time")


def drop_excluded_community(spark: SparkSession, root: str) -> DataFrame:
    """Posts outside the excluded community (case-sensitive), null communities kept."""
    return filters.drop_community(common.posts(spark, root)).select(
        "msg_id", "post_id", "community", "msg_time")


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose title contains any keyword of the dormant pre-scoring filter."""
    return filters.keyword_filter(common.posts(spark, root)).select("msg_id", "post_id", "title")


def post_text(spark: SparkSession, root: str) -> DataFrame:
    """The text each model reads, its length and whether it was cut."""
    p = common.posts(spark, root)
    return p.select(
        "msg_id",
        text_expr(F.col("title"), F.col("selftext")).alias("text"),
        F.char_length(text_expr(F.col("title"), F.col("selftext"))).cast("int").alias("n_chars"),
        (F.char_length(full_text(F.col("title"), F.col("selftext"))) > TEXT_LIMIT).alias("cut"),
    )


def publish_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Posts as keyed JSON messages (key = community) with event time."""
    p = common.posts(spark, root)
    value = encode([F.col("title"), F.col("author"), F.col("url"), F.col("created_utc"),
                    F.col("score"), F.col("post_id").alias("id"),
                    F.col("community").alias("subreddit"), F.col("selftext")])
    return p.select("msg_id", F.col("community").alias("key"), value.alias("value"),
                    F.col("msg_time").alias("event_time"))


def raw_points(posts: DataFrame) -> DataFrame:
    """Posts as points of the raw archive: message time, eight fields, no tags."""
    rows = posts.select(F.col("msg_time"), "title", "author", "url", "created_utc", "score",
                        F.col("post_id").alias("id"), F.col("community").alias("subreddit"),
                        "selftext")
    return P.to_points(rows, message_time="msg_time").select("time", *POST_FIELDS, "date")


def archive_raw_points(spark: SparkSession, root: str) -> DataFrame:
    """Every post stored as a raw-archive point, appended by date."""
    path = f"{work_dir(spark, 'archive')}/{P.RAW_MEASUREMENT}"
    P.write_points(raw_points(common.posts(spark, root)), path)
    publish(spark, root, P.RAW_MEASUREMENT, path)
    return P.read_points(spark, path).select("time", *POST_FIELDS, "date")


def archived_messages(archive: DataFrame) -> DataFrame:
    """The keyed messages of archived posts, one per point, with the creation time as event time."""
    return archive.select(F.col("id").alias("post_id"), F.col("subreddit").alias("key"), encode(POST_FIELDS).alias("value"),
                          whole_milliseconds(F.col("created_utc")).alias("event_time"))


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all posts, then rebuild their topic from the archive alone."""
    archive_raw_points(spark, root)
    return archived_messages(P.read_points(spark, published(spark, root, P.RAW_MEASUREMENT)))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrive behind the one-minute allowed lateness."""
    return ingest.late_messages(ingest.posts_with_landing(common.messages(spark, root)))


# --- the same results in SQL ------------------------------------------------------

# Messages once each, and the posts among them that parse as valid.
VALID_POSTS_CTE = """
msgs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY landed_at) AS rn FROM post_messages)
  WHERE rn = 1
),
checked AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS j
  FROM msgs
),
judged AS (
  SELECT *,
    CASE
      WHEN j IS NULL THEN 'not_json'
      WHEN coalesce(json_type(j, '$.id') = 'VARCHAR' AND (j->>'$.id') <> '', false)
       AND coalesce(json_type(j, '$.subreddit') = 'VARCHAR' AND (j->>'$.subreddit') <> '', false)
       AND coalesce(json_type(j, '$.created_utc') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)
      THEN NULL
      ELSE 'missing_field'
    END AS reason
  FROM checked
),
posts AS (
  SELECT msg_id,
    j->>'$.id' AS post_id,
    j->>'$.subreddit' AS community,
    CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
    CASE WHEN json_type(j, '$.author') IS NULL OR json_type(j, '$.author') = 'NULL' THEN 'None'
         WHEN json_type(j, '$.author') = 'VARCHAR' THEN j->>'$.author'
         ELSE json_extract(j, '$.author')::VARCHAR END AS author,
    CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url,
    CAST(json_extract(j, '$.created_utc') AS DOUBLE) AS created_utc,
    CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.score' AS BIGINT) END AS score,
    CASE WHEN json_type(j, '$.selftext') = 'VARCHAR' THEN j->>'$.selftext' END AS selftext,
    msg_time, landed_at
  FROM judged WHERE reason IS NULL
),
tracked AS (
  SELECT * FROM posts
  WHERE lower(community) IN (SELECT lower(community) FROM communities WHERE subscribed)
)
"""

INGEST_POSTS_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id, post_id, community, title, author, url, created_utc, score, selftext, msg_time FROM posts
"""

QUARANTINE_BAD_PAYLOADS_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id, reason, payload, landed_at FROM judged WHERE reason IS NOT NULL
"""

LATEST_POSTS_SQL = "WITH " + VALID_POSTS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, msg_id DESC) AS rn,
         count(*) OVER (PARTITION BY post_id) AS versions,
         max(score) OVER (PARTITION BY post_id) AS max_score
  FROM posts
)
SELECT post_id, msg_id, community, title, author, score, selftext, msg_time, versions, max_score
FROM ranked WHERE rn = 1
"""

TRACKED_POSTS_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id, post_id, community, title, selftext, msg_time FROM tracked
"""

DROP_EXCLUDED_COMMUNITY_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id, post_id, community, msg_time FROM posts
WHERE community IS DISTINCT FROM 'AskAnything'
"""

KEYWORD_FILTER_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id, post_id, title FROM posts
WHERE title LIKE '%corvin%' OR title LIKE '%talbeck%' OR title LIKE '%campaign%'
   OR title LIKE '%debate%' OR title LIKE '%election%'
"""

POST_TEXT_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_id,
  substring(coalesce(title, '') || chr(10) || ' ' || coalesce(selftext, ''), 1, 512) AS text,
  CAST(length(substring(coalesce(title, '') || chr(10) || ' ' || coalesce(selftext, ''), 1, 512)) AS INTEGER) AS n_chars,
  length(coalesce(title, '') || chr(10) || ' ' || coalesce(selftext, '')) > 512 AS cut
FROM posts
"""

ARCHIVE_RAW_POINTS_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT msg_time AS time, title, author, url, created_utc, score, post_id AS id,
       community AS subreddit, selftext, CAST(timezone('UTC', msg_time) AS DATE) AS date
FROM posts
"""

LATE_MESSAGES_SQL = "WITH " + VALID_POSTS_CTE + """,
marked AS (
  SELECT msg_id, msg_time, landed_at,
    max(msg_time) OVER (ORDER BY landed_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 1 MINUTE AS mark
  FROM posts
)
SELECT msg_id, msg_time, landed_at,
       CAST((epoch_us(mark) - epoch_us(msg_time)) / 1000 AS BIGINT) AS behind
FROM marked WHERE msg_time < mark
"""

QUARANTINE_REPORT_SQL = "WITH " + VALID_POSTS_CTE + """
SELECT CAST(landed_at AS DATE) AS day, reason, count(*) AS messages
FROM judged WHERE reason IS NOT NULL GROUP BY CAST(landed_at AS DATE), reason
"""
