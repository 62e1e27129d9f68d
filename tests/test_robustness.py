"""Failures and odd values that must not spoil a whole job. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballotlens.functions.json import single_object
from ballotlens.functions.time import from_epoch_ns
from ballotlens.operators.models import call_model
from ballotlens.operators.reports import approx_top_terms
from ballotlens.operators.terms import with_tags
from ballotlens.operators.windows import sliding_mean
from ballotlens.session import prepare
from ballotlens.streaming.jobs import _run


def test_one_failed_call_leaves_the_other_replies(spark):
    def factory():
        def client(prompts):
            if "p7" in prompts:
                raise RuntimeError("refused")
            return ["ok"] * len(prompts)
        return client

    prompts = spark.range(50).select(F.col("id").alias("msg_id"), F.concat(F.lit("p"), "id").alias("prompt"))
    failed = call_model(prompts, factory).filter("reply is null").collect()
    assert [r.msg_id for r in failed] == [7]


@pytest.mark.parametrize("text, ok", [
    ('{"a":1}', True), ('\n\t {"a":1} \n', True), ('{"a":1}] trailing', False), ('[{"a":1}] or {x}', False),
    ('{"a":1}} or {x}', False), ('{"a":1},{"b":2}', False), ('{"a":1} x', False), ("[1]", False), ("", False), (None, False),
    ('{"a":1}, "b": {"c":2}', False),
])
def test_exactly_one_object(spark, text, ok):
    prepare(spark)
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(single_object(F.col("t"))).first()[0] is ok


def test_a_huge_value_does_not_stop_or_outlive_its_windows(spark):
    start = dt.datetime(2026, 9, 1)
    rows = [("m", start, 1e30), ("m", start + dt.timedelta(days=2), 0.25), ("m", start + dt.timedelta(days=2, hours=3), 0.75)]
    means = sliding_mean(spark.createDataFrame(rows, "k string, t timestamp, v double"), ["k"], "t", "v").collect()
    late = {r.mean for r in means if r.window_end > start + dt.timedelta(days=2)}
    assert late == {0.25, 0.5, 0.75}
    assert {r.mean for r in means if r.window_end <= start + dt.timedelta(days=1)} == {1e30}
    assert len(means) == 1440 + 1440 + 180


def test_milliseconds_convert_exactly(spark):
    base = 1_790_000_000_000
    df = spark.range(1000).select(F.col("id"), F.unix_micros(from_epoch_ns((F.col("id") + base) * 1_000_000)).alias("us"))
    assert df.filter(F.col("us") != (F.col("id") + base) * 1000).count() == 0


def test_a_large_lexicon_needs_no_aggregation(spark):
    lexicon = spark.range(60_000).select(F.concat(F.lit("w"), "id").alias("word"), F.lit("NN").alias("tag"))
    posts = spark.createDataFrame([(1, "w59999 unknown")], "msg_id long, text string")
    tagged = with_tags(posts, lexicon)
    assert tagged.first().tags == ["NN", None]
    assert "Aggregate" not in tagged._jdf.queryExecution().toString()


def test_top_terms_hold_their_error_with_more_words_than_they_track(spark):
    rare = spark.range(60_000).select(F.lit("A").alias("party"), F.concat(F.lit("r"), "id").alias("word"))
    often = spark.range(30).select(F.lit("A").alias("party"), F.concat(F.lit("top"), "id").alias("word"),
                                   F.explode(F.sequence(F.lit(1), (F.col("id") + 1) * 100))).drop("col")
    terms = rare.unionByName(often)
    n, exact = terms.count(), {f"top{i}": (i + 1) * 100 for i in range(30)}
    found = approx_top_terms(terms).collect()
    assert len(found) == 20
    assert all(abs(r.estimate - exact.get(r.word, 1)) <= 0.001 * n for r in found)
    assert {w for w, c in exact.items() if c > exact["top10"] + 0.002 * n} <= {r.word for r in found}


def test_one_failing_sink_lets_the_others_finish(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "in"))
    done = []

    def sink(name):
        def each(batch, batch_id):
            if name == "bad":
                raise RuntimeError("full disk")
            done.append((name, batch.count()))
        return each

    queries = [spark.readStream.schema("id long").parquet(str(tmp_path / "in")).writeStream.foreachBatch(sink(n))
               .option("checkpointLocation", str(tmp_path / n)).trigger(availableNow=True).start() for n in ("bad", "b", "c")]
    with pytest.raises(Exception, match="full disk"):
        _run(*queries)
    assert sorted(done) == [("b", 10), ("c", 10)]
