"""Model seams and learned or approximate jobs, checked by laws and brute force.

Titles and replies here are invented for the test.
"""

from __future__ import annotations

import os
import re
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlens.functions.text import post_text
from ballotlens.operators import reports
from ballotlens.operators.classify import alias_scores
from ballotlens.operators.learn import fit, held_out, predict
from ballotlens.operators.models import call_model, offline_client, prompt
from ballotlens.operators.replies import parse_replies
from ballotlens.plans import common, labels, models, terms


@pytest.fixture(scope="module")
def medium_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


CANDS = [("Alpha", ["Alpha", "Ann Alpha"], ["Alpha", "Alpha_winning"]),
         ("Beta", ["Beta"], ["Beta", "Beta_winning"])]


def test_prompt_contains_title_labels_keys_and_confidence(spark):
    df = spark.createDataFrame([("Alpha wins {big}",), (None,)], "title string")
    out = [r[0] for r in df.select(prompt(F.col("title"), CANDS)).collect()]
    for p, title in zip(out, ["Alpha wins {big}", ""]):
        assert title in p and "confidence" in p
        for label, _, keys in CANDS:
            assert label in p and all(k in p for k in keys)


def test_hosted_model_path_round_trips_through_reply_parsing(spark):
    posts = spark.createDataFrame([(1, "Ann Alpha wins the poll"), (2, "weather today")],
                                  "msg_id long, title string")
    prompts = posts.select("msg_id", prompt(F.col("title"), CANDS).alias("prompt"))
    replies = call_model(prompts, offline_client(CANDS), concurrency=2)
    calls = replies.select(F.col("msg_id").alias("call_id"), "msg_id",
                           F.current_timestamp().alias("requested_at"), "reply")
    got = {r["msg_id"]: r["scores"] for r in parse_replies(calls).collect()}
    assert got[1]["confidence"] == 0.9 and got[1]["Alpha_winning"] > 0 and got[1]["Beta"] == 0.0
    assert got[2]["confidence"] == 0.3


def test_failing_client_gives_quarantinable_replies(spark):
    def factory():
        def client(prompts):
            raise RuntimeError("service unavailable")
        return client
    prompts = spark.createDataFrame([(1, "p")], "msg_id long, prompt string")
    assert call_model(prompts, factory).first()["reply"] is None


def _brute_alias(text, cands):
    hits = {}
    for label, aliases, _ in cands:
        alt = "|".join(re.escape(a) for a in sorted(aliases, key=lambda a: (-len(a), a)))
        hits[label] = len(re.findall(r"(?<![^\W_])(?:" + alt + r")(?![^\W_])", text))
    total = sum(hits.values())
    if not total:
        return [], []
    ranked = sorted(hits, key=lambda l: (-hits[l] / total, l))
    return ranked, [hits[l] / total for l in ranked]


def test_alias_scores_match_python(spark):
    texts = ["Ann Alpha and Alpha meet Beta", "AlphaBeta", "Alpha, Alpha2 and _Beta", "nothing", "Beta Beta Alpha"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [(r[0]["labels"], r[0]["scores"]) for r in
           df.select(alias_scores(F.col("text"), [(c[0], c[1]) for c in CANDS])).collect()]
    for t, (labels_, scores) in zip(texts, got):
        want = _brute_alias(t, CANDS)
        assert list(labels_) == want[0], t
        assert [round(s, 12) for s in scores] == [round(s, 12) for s in want[1]], t


def test_classifier_beats_the_bar_on_held_out_posts(spark, medium_root):
    cands = [(c[0], c[1]) for c in common.candidates(spark, medium_root)]
    texts = common.tracked(spark, medium_root).withColumn(
        "text", post_text(F.col("title"), F.col("selftext"))).select("msg_id", "post_id", "text")
    agreed = labels._consensus(spark, medium_root).filter("party is not null").select(
        "post_id", F.col("party").alias("truth"))
    ex = texts.join(agreed, "post_id")
    train = ex.filter(~held_out(F.col("post_id"))).withColumnRenamed("truth", "party")
    test = ex.filter(held_out(F.col("post_id")))
    majority = train.groupBy("party").count().orderBy(F.desc("count"), "party").first()["party"]
    pred = predict(fit(train, cands), test, cands)
    acc = pred.agg(F.avg(F.when(F.col("party") == F.col("truth"), 1.0).otherwise(0.0))).first()[0]
    base = test.agg(F.avg(F.when(F.col("truth") == majority, 1.0).otherwise(0.0))).first()[0]
    assert acc >= 0.75 and acc >= base + 0.15
    out = labels.train_party_classifier(spark, medium_root)
    assert out.count() == common.tracked(spark, medium_root).count()
    assert out.filter(~F.col("party").isin("Corvin", "Talbeck", "N/A")).count() == 0
    assert out.filter((F.col("p_party") < 0) | (F.col("p_party") > 1)).count() == 0


def test_approx_top_terms_within_error_bounds(spark, medium_root):
    t = terms.terms(spark, medium_root)
    exact = t.groupBy("party", "word").agg(F.count("*").alias("exact"))
    n = t.groupBy("party").agg(F.count("*").alias("N"))
    approx = reports.approx_top_terms(t)
    j = approx.join(exact, ["party", "word"]).join(n, "party")
    assert j.count() == approx.count()
    assert j.filter(F.abs(F.col("estimate") - F.col("exact")) > 0.001 * F.col("N")).count() == 0
    c20 = (exact.withColumn("r", F.row_number().over(Window.partitionBy("party").orderBy(F.desc("exact"), "word")))
           .filter("r = 20").select("party", F.col("exact").alias("c20")))
    must = exact.join(c20, "party").join(n, "party").filter(F.col("exact") > F.col("c20") + 0.002 * F.col("N"))
    assert must.join(approx, ["party", "word"], "left_anti").count() == 0
    ranks = approx.groupBy("party").agg(F.max("rank").alias("m"), F.count("*").alias("c"))
    assert ranks.filter("m != c or m > 20").count() == 0


def test_zero_shot_party_follows_its_scores(spark, medium_root):
    out = models.zero_shot_party(spark, medium_root)
    from ballotlens.functions.labels import select_label
    assert out.filter(select_label(F.col("labels"), F.col("scores")) != F.col("party")).count() == 0
    assert out.count() == common.classified(spark, medium_root).count() + \
        common.tracked(spark, medium_root).join(common.classified(spark, medium_root).select("msg_id"),
                                                "msg_id", "left_anti").filter(
            F.col("community").isNull() | (F.col("community") != "AskAnything")).count()


def test_entity_runs_of_given_tags(spark):
    from ballotlens.operators.tagger import tag_and_chunk
    words, tags = ["Polls", "show", "Ann", "Alpha", "leading", "Oldtown"], ["NNS", "VBP", "NNP", "NNP", "VBG", "NNP"]
    posts = spark.createDataFrame([(1, words, tags), (2, [], [])], "msg_id long, tokens array<string>, given array<string>")
    rows = tag_and_chunk(posts, F.col("given")).orderBy("position").collect()
    assert [(r["word"], r["tag"]) for r in rows] == list(zip(words, tags))
    assert [r["entity"] for r in rows] == [None, None, "Ann Alpha", "Ann Alpha", None, "Oldtown"] and rows[3]["entity_start"] == 2


def test_stream_asks_the_model_once_per_post(spark, tmp_path):
    """The client notes every prompt in a file of its own."""
    root, notes = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    answer = offline_client(common.candidates(spark, root))

    def factory():
        inner = answer()

        def client(prompts):
            for p in prompts:
                with open(os.path.join(notes, uuid.uuid4().hex), "w") as f:
                    f.write(p)
            return inner(prompts)
        return client

    scored = models.stream_score_posts(spark, root, factory)
    posts = common.tracked(spark, root).select("msg_id").distinct().count()
    assert len(os.listdir(notes)) == posts
    assert scored.select("msg_id").distinct().count() == scored.count() == posts
