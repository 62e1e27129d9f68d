"""Property test: block-based sliding means equal a brute-force expansion.

Inputs are random events made up by Hypothesis.
"""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ballotlens.operators.windows import sliding_count, sliding_mean

events = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4 * 3600),
                            st.sampled_from([-1.0, -0.5, 0.0, 0.25, 1.0])), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=events, step=st.sampled_from([60, 300]), n=st.sampled_from([2, 12, 90]))
def test_sliding_mean_equals_brute_force(spark, rows, step, n):
    size = step * n
    df = spark.createDataFrame(rows, "k string, s long, v double").withColumn("t", F.timestamp_seconds("s"))
    got = sliding_mean(df, ["k"], "t", "v", size_s=size, step_s=step)
    pane = F.floor(F.col("s") / step).cast("long")
    brute = (df.select("k", "v", F.explode(F.sequence(pane + 1, pane + n)).alias("e"))
             .groupBy("k", "e").agg(F.avg("v").alias("mean"), F.count("*").alias("n_obs")))
    a = got.select("k", (F.unix_seconds("window_end") / step).cast("long").alias("e"),
                   F.round("mean", 9).alias("m"), "n_obs")
    b = brute.select("k", "e", F.round("mean", 9).alias("m"), "n_obs")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = sliding_count(df, ["k"], "t", size_s=size, step_s=step).agg(F.sum("count")).first()[0]
    assert counts == n * len(rows)
