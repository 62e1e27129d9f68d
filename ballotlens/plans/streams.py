"""Streaming jobs over a replay of the landed topic.

Each job lands the message table as a file stream in arrival order (one slice
per trigger), runs its Structured Streaming query until it has caught up, and
returns what the query's sink holds. Static inputs of stream-static joins
(latest label calls, usable sentiment calls) are written once before the
stream starts, so triggers do not recompute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators.classify import latest_label_call
from ballotlens.operators.replies import latest_call, parse_replies
from ballotlens.plans import common
from ballotlens.schemas import POSTS_COLUMNS
from ballotlens.session import work_dir
from ballotlens.sources.landing import Replay
from ballotlens.sources.tables import read_table, spread
from ballotlens.streaming import jobs

def landed(spark: SparkSession, root: str, path: str) -> Replay:
    """All slices of the message table, landed and ready to stream."""
    replay = Replay(common.messages(spark, root), path)
    replay.land()
    return replay


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _usable_calls(spark: SparkSession, root: str, path: str) -> DataFrame:
    replies = spread(read_table(spark, root, "model_replies").select("call_id", "msg_id", "requested_at", "reply"))
    return _store(latest_call(parse_replies(replies)), path)


def _label_calls(spark: SparkSession, root: str, path: str) -> DataFrame:
    return _store(latest_label_call(read_table(spark, root, "label_scores")), path)


def stream_ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ingest job run as a stream; returns the posts table it built."""
    w = work_dir(spark, "stream-ingest")
    jobs.ingest_stream(landed(spark, root, f"{w}/landing").stream(), f"{w}/out", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/out/posts").select(*POSTS_COLUMNS)


def stream_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """The word-count job run as a stream; final counts of each closed window."""
    w = work_dir(spark, "stream-terms")
    jobs.term_counts_stream(
        spark, landed(spark, root, f"{w}/landing").stream(), f"{w}/out", f"{w}/checkpoint",
        read_table(spark, root, "communities"), _label_calls(spark, root, f"{w}/label_calls"),
        read_table(spark, root, "pos_lexicon"), read_table(spark, root, "stop_words"))
    return spark.read.parquet(f"{w}/out/counts").select(
        "word", "party", "window_start", "window_end", "count", "timestamp")


def stream_rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The rolling-means job run as a stream; each closed window once."""
    w = work_dir(spark, "stream-means")
    jobs.rolling_means_stream(spark, landed(spark, root, f"{w}/landing").stream(), f"{w}/out", f"{w}/checkpoint",
                              read_table(spark, root, "communities"),
                              _usable_calls(spark, root, f"{w}/calls"))
    return spark.read.parquet(f"{w}/out").select("metric", "window_end", "average_1h", "n_obs", "timestamp")


def restart_rolling_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The rolling-means stream stopped after half the topic and restarted from its checkpoint."""
    w = work_dir(spark, "restart-means")
    communities = read_table(spark, root, "communities")
    calls = _usable_calls(spark, root, f"{w}/calls")
    replay = Replay(common.messages(spark, root), f"{w}/landing")
    replay.land(0, replay.slices // 2)
    jobs.rolling_means_stream(spark, replay.stream(), f"{w}/out", f"{w}/checkpoint", communities, calls)
    replay.land(replay.slices // 2)
    jobs.rolling_means_stream(spark, replay.stream(), f"{w}/out", f"{w}/checkpoint", communities, calls)
    return spark.read.parquet(f"{w}/out").select("metric", "window_end", "average_1h", "n_obs")


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """One stream of landed posts feeding scoring, classification and the raw archive."""
    w = work_dir(spark, "fan-out")
    jobs.fan_out(landed(spark, root, f"{w}/landing").stream(), f"{w}/out", f"{w}/checkpoint",
                 read_table(spark, root, "communities"), _usable_calls(spark, root, f"{w}/calls"),
                 _label_calls(spark, root, f"{w}/label_calls"))
    counts = [spark.read.parquet(f"{w}/out/{name}").agg(F.count("*").alias("rows"))
              .select(F.lit(sink).alias("sink"), "rows")
              for name, sink in (("scored", "score_posts"), ("classified", "classify_posts"),
                                 ("archive", "archive_raw_points"))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
