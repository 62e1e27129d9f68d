"""Topics: words that occur together end up in one topic, and every post gets one."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ballotlens.operators import topic_model
from ballotlens.plans import topics


def test_words_used_together_form_a_topic(spark):
    """Made-up posts, each about one of three subjects; every word but the name is in about one post of seven."""
    subjects = [["tax", "budget", "deficit", "income", "bank", "loan", "debt", "price"],
                ["school", "teacher", "pupil", "exam", "lesson", "class", "book", "grade"],
                ["storm", "flood", "river", "dam", "rescue", "rain", "wind", "boat"]]
    draw = random.Random(3)
    rows = [(k, "Corvin", [*draw.choices(subjects[k % 3], k=4), "corvin"]) for k in range(600)]
    posts = spark.createDataFrame([*rows, (600, "Corvin", ["unheard"])], "msg_id long, party string, words array<string>")
    model = topics.fit_topics(posts, k=3)
    assert sorted(sorted(row.words) for row in topics.topic_words(model, 8).collect()) == sorted(map(sorted, subjects))
    found = topics.main_topics(model, posts).groupBy(F.col("msg_id") % 3, "topic").count().collect()
    assert len(found) == 3 and {row["count"] for row in found} == {200}


def test_topics_of_the_small_tables(spark, small):
    found = topics.discover_topics(spark, small).collect()
    for party in {row.party for row in found}:
        assert abs(sum(row.share for row in found if row.party == party) - 1) < 1e-9
    assert found and all(len(row.words) == topics.TOP_WORDS for row in found)


def test_too_few_posts_have_no_topics(spark):
    assert topics.fit_topics(spark.createDataFrame([(1, "Corvin", ["tax"])], "msg_id long, party string, words array<string>")) is None


def test_random_starts_share_each_pass_over_the_posts(spark):
    """Made-up posts; a step of every start on its own would take at least 40 jobs a start."""
    draw = random.Random(5)
    rows = [(k, "Corvin", draw.sample("abcdefghijkl", 2)) for k in range(200)]
    posts = spark.createDataFrame(rows, "msg_id long, party string, words array<string>")
    spark.sparkContext.setJobGroup("topics", "topics")
    try:
        assert topics.fit_topics(posts, k=2) is not None
        assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("topics")) < 40 * topics.STARTS
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_blocks_of_posts_get_the_weights_of_single_posts():
    draw = np.random.default_rng(1)
    likely = topic_model._likely(draw.gamma(1, 10, (3, 20)))
    prior = np.full(3, 0.1)
    posts = [draw.choice(20, n, replace=False) for n in (1, 7, 0, 3, 20, 2)]
    offsets = np.append(0, np.cumsum([len(post) for post in posts]))
    seen = []
    for rows, words in topic_model._blocks(offsets, np.concatenate(posts), np.arange(len(posts)), 20):
        for row, found in zip(rows, topic_model.topic_weights(likely, prior, words).T):
            weights, moved = np.ones(3), 1.0
            while moved > topic_model.TOLERANCE:
                share, before = np.exp(topic_model.digamma(weights)), weights
                words_of_post = likely[:, posts[row]].astype(float)
                weights = prior + share * (words_of_post / (share @ words_of_post)).sum(axis=1)
                moved = np.abs(weights - before).mean()
            assert np.allclose(found, weights, atol=0.02) and np.isclose(found.sum(), 0.3 + len(posts[row]), atol=1e-3)
            seen.append(row)
    assert sorted(seen) == [0, 1, 3, 4, 5]
