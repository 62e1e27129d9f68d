"""Declared schemas of the records that flow between jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a post as the forum source publishes it.
POST_FIELDS = ["title", "author", "url", "created_utc", "score", "id", "subreddit", "selftext"]

POST = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("selftext", T.StringType()),
])

# Typed posts table: one row per landed message.
POSTS_COLUMNS = ["msg_id", "post_id", "community", "title", "author", "url",
                 "created_utc", "score", "selftext", "msg_time"]

# Landed topic messages.
MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

SCORES = T.MapType(T.StringType(), T.DoubleType())

CLASSIFICATION = T.StructType([
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
])
