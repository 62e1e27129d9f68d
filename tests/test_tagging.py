"""The trained tagger: accuracy, context, odd sentences and agreement with the lexicon."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ballotlens.operators.tagger import Tagger, count_tags
from ballotlens.plans import common, tagging, terms
from ballotlens.session import published
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tagger_reaches_its_grade_on_held_out_sentences(spark, sf):
    root = os.path.join(data_dir(), sf)
    sentences = spark.read.parquet(f"{root}/tagged_sentences.parquet")
    tagged = tagging.train_pos_tagger(spark, root)
    words = sentences.select("sentence_id", F.posexplode("tokens").alias("position", "word")).where("word is not null")
    assert tagged.select(words.columns).exceptAll(words).count() == 0 and tagged.count() == words.count()
    learned = {r[0] for r in sentences.where("sentence_id % 5 != 0").select(F.explode("tags")).distinct().collect()}
    assert {r.tag for r in tagged.select("tag").distinct().collect()} <= learned - {None}
    # Graded here from the tables alone, then compared with the accuracy that was kept.
    truth = {}
    for row in sentences.where("sentence_id % 5 = 0").collect():
        if row.tags is not None and row.tokens is not None and len(row.tags) == len(row.tokens):
            truth |= {(row.sentence_id, k): tag for k, tag in enumerate(row.tags) if tag is not None and row.tokens[k] is not None}
    found = [r.tag == truth[r.sentence_id, r.position] for r in tagged.collect() if (r.sentence_id, r.position) in truth]
    share = sum(found) / len(found)
    assert share >= 0.94
    kept = json.loads(spark.read.text(published(spark, root, "pos-tagger-accuracy")).first()[0])
    assert kept == {"accuracy": pytest.approx(share), "n_tokens": len(found)}


def test_a_word_is_tagged_by_its_place(spark):
    """Made-up sentences in which 'poll' is a noun after 'the' and a verb after 'they'."""
    rows = [(["the", "poll", "ends"], ["DT", "NN", "VBZ"]), (["they", "poll", "voters"], ["PRP", "VB", "NNS"])] * 20
    rows += [(None, None), ([], []), (["x"], None), (["x", "y"], ["NN"]), ([None, "the"], ["NN", None])]
    tagger = Tagger(count_tags(spark.createDataFrame(rows, "tokens array<string>, tags array<string>")))
    assert tagger.tag([["They", "poll"], [], ["THE", "POLL"], ["the", "vote", "bends"]]) == [
        ["PRP", "VB"], [], ["DT", "NN"], ["DT", "NN", "VBZ"]]
    posts = spark.createDataFrame([([None, "the", "poll"],), (None,), ([],)], "tokens array<string>")
    assert [r[0] for r in posts.select(tagger.column(F.col("tokens"))).collect()] == [[None, "DT", "NN"], [], []]


def test_tagger_and_lexicon_agree_on_most_tokens(spark, small):
    found = tagging.tagger_agreement(spark, small).collect()
    known = terms.tag_tokens(spark, small).where("tag is not null").groupBy("tag").count()
    assert {r.tag: r.tokens for r in found} == {r["tag"]: r["count"] for r in known.collect()}
    assert all(0 <= r.agreed <= r.tokens and r.share == r.agreed / r.tokens for r in found)
    assert 2 * sum(r.agreed for r in found) >= sum(r.tokens for r in found)
    tokens = tagging.tag_tokens_with_tagger(spark, small)
    assert tokens.count() == terms.tag_tokens(spark, small).count() and tokens.where("tag is null").count() == 0
    assert tokens.where("(tag = 'NNP') != (entity is not null)").count() == 0
    assert common.labelled(spark, small).count() >= tokens.select("msg_id").distinct().count()
