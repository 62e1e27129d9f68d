"""Round trips of the exchange formats and stored measurements."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.operators.reports import period_bounds
from ballotlens.plans import common, posts, sentiment, terms
from ballotlens.schemas import POST
from ballotlens.sources.messages import decode
from ballotlens.sources.points import read_points


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_post_messages_parse_back_to_posts(spark):
    root = _root()
    msgs = posts.publish_post_messages(spark, root)
    back = decode(msgs, POST).select(
        "msg_id", F.col("id").alias("post_id"), F.col("subreddit").alias("community"), "title", "author",
        "url", "created_utc", "score", "selftext")
    want = common.posts(spark, root).select("msg_id", "post_id", "community", "title", "author", "url",
                                            "created_utc", "score", "selftext")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = msgs.select(F.sort_array(F.json_object_keys("value")).alias("k")).distinct().collect()
    assert [list(r["k"]) for r in keys] == [sorted(POST.fieldNames())]


def test_term_messages_parse_back_to_counts(spark):
    root = _root()
    counts = terms.window_counts(terms.terms(spark, root))
    msgs = terms.term_messages(counts)
    key = T.StructType([T.StructField("word", T.StringType()), T.StructField("party", T.StringType())])
    value = T.StructType([T.StructField("timestamp", T.LongType()), T.StructField("count", T.LongType()),
                          T.StructField("tags", key)])
    back = msgs.select(F.from_json("key", key).alias("k"), F.from_json("value", value).alias("v"), "event_time") \
        .select(F.col("k.word").alias("word"), F.col("k.party").alias("party"), F.col("v.count").alias("count"),
                F.col("v.timestamp").alias("timestamp"), F.col("event_time").alias("window_start"))
    want = counts.select("word", "party", "count", "timestamp", "window_start")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_trend_read_back_from_the_store_equals_computed_trend(spark, tmp_path):
    root = _root()
    stored = sentiment.store_rolling_means(spark, root)
    path = str(tmp_path / "means")
    stored.write.partitionBy("date").parquet(path)
    period = timedelta(hours=24)
    got = read_points(spark, path, period_bounds(sentiment.AS_OF, period)).select("time", "metric", "average_1h").orderBy("time", "metric")
    want = sentiment.sentiment_trend_24h(spark, root)
    assert got.count() > 0
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
