"""Streaming jobs against batch results and a brute-force simulation of triggers.

The simulation reads which slice (trigger) each message was landed in, takes
each trigger's latest event time, and closes a window at the first trigger
whose latest event time reaches the window end plus one minute. A window's
value counts the rows landed up to and including that trigger.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlens.plans import common, posts, sentiment, streams
from ballotlens.sources.tables import read_table
from ballotlens.streaming import jobs
from ballotlens.streaming.sinks import append_unseen


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_stream_ingest_equals_batch_ingest(spark, root):
    s = streams.stream_ingest_posts(spark, root)
    b = posts.ingest_posts(spark, root)
    assert s.count() == b.count()
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_fan_out_sinks_hold_batch_row_counts(spark, root):
    got = {r["sink"]: r["rows"] for r in streams.stream_fan_out(spark, root).collect()}
    assert got["score_posts"] == sentiment.score_posts(spark, root).count()
    assert got["archive_raw_points"] == posts.archive_raw_points(spark, root).count()
    assert got["classify_posts"] == common.classified(spark, root).count()


def _slices(spark, landing):
    return spark.read.parquet(landing).select("msg_id", F.col("slice").alias("trigger")).distinct()


def _closing(obs_with_trigger, windows):
    """Trigger at which each window closes: first trigger whose running max event time passes end + 1 min."""
    marks = (obs_with_trigger.groupBy("trigger").agg(F.max("event_time").alias("latest"))
             .withColumn("mark", F.max("latest").over(Window.orderBy("trigger")
                                                      .rowsBetween(Window.unboundedPreceding, 0))))
    close = (windows.select("window_end").distinct()
             .join(marks, F.col("mark") >= F.col("window_end") + F.expr("INTERVAL 1 MINUTE"))
             .groupBy("window_end").agg(F.min("trigger").alias("closes_at")))
    return close


def test_rolling_stream_matches_trigger_simulation_and_restart(spark, root):
    w = _work()
    communities = read_table(spark, root, "communities")
    calls = streams._usable_calls(spark, root, f"{w}/calls")
    messages = streams.landed(spark, root, f"{w}/landing").stream()
    jobs.rolling_means_stream(spark, messages, f"{w}/out", f"{w}/ck", communities, calls)
    got = spark.read.parquet(f"{w}/out").select("metric", "window_end", "average_1h", "n_obs")

    obs = common.confident(spark, root).join(_slices(spark, f"{w}/landing"), "msg_id")
    expanded = obs.select("name", "value", "trigger", F.explode(F.sequence(
        (F.unix_seconds("event_time") / 60).cast("long") + 1,
        (F.unix_seconds("event_time") / 60).cast("long") + 1440)).alias("e")) \
        .withColumn("window_end", F.timestamp_seconds(F.col("e") * 60))
    close = _closing(obs, expanded)
    want = (expanded.join(close, "window_end").filter(F.col("trigger") <= F.col("closes_at"))
            .groupBy(F.col("name").alias("metric"), "window_end")
            .agg(F.avg("value").alias("average_1h"), F.count("*").alias("n_obs")))
    r = lambda df: df.select("metric", "window_end", F.round("average_1h", 9).alias("a"), "n_obs")
    assert got.count() == want.count()
    assert r(got).exceptAll(r(want)).count() == 0 and r(want).exceptAll(r(got)).count() == 0

    restarted = streams.restart_rolling_sentiment(spark, root)
    assert r(restarted).exceptAll(r(got)).count() == 0 and r(got).exceptAll(r(restarted)).count() == 0


def test_term_count_stream_matches_trigger_simulation(spark, root):
    w = _work()
    messages = streams.landed(spark, root, f"{w}/landing").stream()
    label_calls = streams._label_calls(spark, root, f"{w}/label_calls")
    jobs.term_counts_stream(spark, messages, f"{w}/out", f"{w}/ck",
                            read_table(spark, root, "communities"), label_calls,
                            read_table(spark, root, "pos_lexicon"), read_table(spark, root, "stop_words"))
    got = spark.read.parquet(f"{w}/out/counts").select("word", "party", "window_start", "count")

    from ballotlens.plans import terms
    t = terms.post_terms(spark, root).join(_slices(spark, f"{w}/landing"), "msg_id")
    pane = (F.unix_seconds("event_time") / 300).cast("long")
    expanded = t.select("word", "party", "trigger", F.explode(F.sequence(pane - 11, pane)).alias("s")) \
        .withColumn("window_start", F.timestamp_seconds(F.col("s") * 300)) \
        .withColumn("window_end", F.timestamp_seconds(F.col("s") * 300 + 3600))
    close = _closing(t, expanded)
    want = (expanded.join(close, "window_end").filter(F.col("trigger") <= F.col("closes_at"))
            .groupBy("word", "party", "window_start").agg(F.count("*").alias("count")))
    # Spark closes a window after the trigger that moves the watermark, so rows of
    # that trigger count; windows those rows touch may differ by their rows only.
    diff = got.exceptAll(want).count() + want.exceptAll(got).count()
    assert got.count() > 0
    assert diff == 0


def test_triggers_take_stored_label_calls_as_they_are(spark):
    """The latest call of a message is picked once, before the stream starts, not again in every trigger. The post is made up."""
    at = datetime(2026, 11, 3)
    payload = '{"id": "p", "subreddit": "Votes", "title": "Alpha wins", "selftext": "", "created_utc": 1.0}'
    terms = jobs.term_stream(
        spark.createDataFrame([(1, payload, at, at)], "msg_id long, payload string, msg_time timestamp, landed_at timestamp"),
        spark.createDataFrame([("votes", True)], "community string, subscribed boolean"),
        spark.createDataFrame([(1, 1, ["Alpha"], [0.9], at)], "msg_id long, call_id long, labels array<string>, scores array<double>, scored_at timestamp"),
        spark.createDataFrame([("alpha", "NNP")], "word string, tag string"), spark.createDataFrame([("the",)], "word string"))
    assert {(row.word, row.party) for row in terms.collect()} == {("Alpha", "Alpha")}
    assert "max_by" not in terms._jdf.queryExecution().optimizedPlan().toString()


def test_stream_scoring_scores_each_message_once(spark, root):
    from ballotlens.operators.models import offline_client
    from ballotlens.plans import models
    factory = offline_client(common.candidates(spark, root))
    scored = models.stream_score_posts(spark, root, client_factory=factory)
    tracked = common.tracked(spark, root)
    assert scored.count() == tracked.count()
    assert scored.select("msg_id").distinct().count() == scored.count()


def test_window_state_follows_open_windows_not_the_stream(spark, tmp_path):
    """Made-up rows, one per minute over 40 triggers of an hour, with hourly windows of five minutes' step."""
    from ballotlens.session import prepare
    prepare(spark)
    windows, totals, held = jobs.OpenWindows(spark, str(tmp_path), ["k"], 3_600, 300), {}, []
    for trigger in range(40):
        minutes = spark.range(60 * trigger, 60 * trigger + 60)
        rows = minutes.select(F.lit("a").alias("k"), F.timestamp_seconds(F.col("id") * 60).alias("event_time"))
        for attempt in range(2 if trigger in (0, 7, 39) else 1):  # a repeated trigger changes nothing
            closing = {r.window_end: r._c for r in windows.closing(rows, trigger).collect()}
        assert not closing.keys() & totals.keys()
        totals |= closing
        held.append(spark.read.parquet(f"{tmp_path}/panes/batch={trigger:08d}").count())
    assert max(held) <= 3 * 12 and len(os.listdir(tmp_path / "panes")) == 2
    assert len(totals) == 40 * 12 - 1 and list(totals.values())[11:] == [60] * (len(totals) - 11)


def test_a_trigger_adds_few_files_to_each_date(spark, tmp_path):
    rows = spark.range(0, 2_000, 1, 16).select(F.col("id").alias("msg_id"), F.expr("date_add(DATE'2026-11-01', cast(id % 5 as int))").alias("date"))
    for shift in (0, 1_000):
        append_unseen(rows.select((F.col("msg_id") + shift).alias("msg_id"), "date"), f"{tmp_path}/rows", ["date", "msg_id"], ["date"])
    stored = spark.read.parquet(f"{tmp_path}/rows")
    assert stored.count() == stored.select("msg_id").distinct().count() == 3_000
    assert len(list((tmp_path / "rows").rglob("*.parquet"))) <= 2 * 5
