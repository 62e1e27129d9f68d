"""Joins of tables that grow with the landed topic shuffle both sides; neither is collected and broadcast."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from ballotlens.plans import labels, measurements, models, reactions, removal, sentiment, terms

JOBS = [
    terms.approx_top_terms,
    terms.classify_posts,
    sentiment.confident_observations,
    terms.content_terms,
    terms.entity_terms,
    terms.post_terms,
    reactions.returning_authors,
    sentiment.rolling_sentiment,
    sentiment.score_posts,
    sentiment.store_rolling_means,
    reactions.term_sentiment,
    models.train_sentiment_model,
    terms.tag_tokens,
    sentiment.daily_sentiment_by_label,
    sentiment.backfill_rolling_sentiment,
    reactions.hourly_reaction,
    reactions.distinctive_terms,
    measurements.refresh_dashboard,
    sentiment.line_protocol_rolling_means,
    removal.remove_author,
    sentiment.rolling_sentiment_by_community,
    measurements.update_rolling_means,
    labels.train_party_classifier,
    terms.labelled_posts,
    terms.encode_term_messages,
    terms.term_counts,
    terms.store_term_counts,
    terms.line_protocol_term_counts,
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder of small tables; posts, replies and labels are made up for the test."""
    folder = tmp_path_factory.mktemp("landed")
    tables = {name: [] for name in ("post_messages", "model_replies", "label_scores", "party_annotations")}
    for i in range(24):
        at, post, side = datetime(2026, 11, 2, 12) + timedelta(hours=3 * i), f"p{i}" + "x" * (i % 2), ("Alpha", "Beta")[i // 2 % 2]
        payload = {"id": post, "subreddit": "Votes", "title": f"{side} wins the debate", "selftext": "", "url": "", "score": 1,
                   "author": "roundup_bot" if i % 5 == 0 else f"author{i % 3}", "created_utc": at.timestamp()}
        tables["post_messages"].append((i, json.dumps(payload), at, at))
        tables["model_replies"].append((i, i, post, "m", at, json.dumps({"Alpha": i / 24, "Beta": -i / 24, "confidence": 0.9})))
        tables["label_scores"].append((i, i, post, [side], [0.9], at))
        tables["party_annotations"].append((i, post, "ann", side, at))
    schemas = {"post_messages": "msg_id long, payload string, msg_time timestamp, landed_at timestamp",
               "model_replies": "call_id long, msg_id long, post_id string, model string, requested_at timestamp, reply string",
               "label_scores": "call_id long, msg_id long, post_id string, labels array<string>, scores array<double>, scored_at timestamp",
               "party_annotations": "annotation_id long, post_id string, annotator string, party string, annotated_at timestamp",
               "communities": "community string, subscribed boolean",
               "candidates": "label string, aliases array<string>, metric_keys array<string>",
               "stop_words": "word string", "pos_lexicon": "word string, tag string"}
    tables |= {"communities": [("votes", True)], "candidates": [("Alpha", ["Alpha"], ["Alpha"]), ("Beta", ["Beta"], ["Beta"])],
               "stop_words": [("the",)], "pos_lexicon": [("alpha", "NNP"), ("beta", "NNP"), ("wins", "VBZ"), ("debate", "NN")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_growing_tables_are_not_broadcast(spark, landed, monkeypatch, job):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    result = job(spark, landed)
    text = "\n".join([*plans, result._jdf.queryExecution().executedPlan().toString()])
    assert re.search(r"SortMergeJoin \[(msg|post)_id", text)
    assert not re.search(r"BroadcastHashJoin \[(msg|post)_id", text)
