"""Sentiment learned from titles: accuracy on held-out posts, equal titles, null titles, unseen metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotlens.operators.title_scores import fit_scores, score_titles
from ballotlens.plans import common, models
from ballotlens.session import published


def test_learned_scores_beat_the_mean_on_held_out_posts(spark, medium):
    scores = models.train_sentiment_model(spark, medium)
    report = {row.metric: row for row in spark.read.json(published(spark, medium, f"{models.TITLE_MODEL}-error")).collect()}
    # Metrics that rate a candidate; chances of winning depend little on the title.
    for metric in ("Corvin", "Talbeck"):
        assert report[metric].n > 100 and report[metric].error <= 0.9 * report[metric].error_of_mean
    tracked = common.tracked(spark, medium).select("msg_id", F.coalesce("title", F.lit("")).alias("title"))
    assert scores.count() == tracked.count() * len(report)
    assert scores.where("score is null or abs(score) > 1").count() == 0
    assert scores.join(tracked, "msg_id").groupBy("metric", "title").agg(F.count_distinct("score").alias("n")).where("n > 1").count() == 0


def test_useless_words_get_no_weight_and_unseen_metrics_no_rows(spark):
    """Made-up titles: only the candidate's name moves the score."""
    words = ["tax", "vote", "town", "rain", "poll"]
    rows = [(f"{'Ada ' if k % 2 else ''}{words[k % 5]} {words[k % 3]}", "mood", 0.6 if k % 2 else -0.2) for k in range(3000)]
    known = [("Ada", ["Ada"]), ("Bo", ["Bo"])]
    model = fit_scores(spark.createDataFrame(rows, "title string, metric string, value double"), ["mood", "unseen"], known)
    titles = spark.createDataFrame([(1, "Ada tax vote"), (2, "rain rain"), (3, None), (4, "words never seen")], "msg_id long, title string")
    found = {row.msg_id: (row.metric, row.score) for row in score_titles(model, titles, known).collect()}
    assert {metric for metric, _ in found.values()} == {"mood"} and len(found) == 4
    assert found[1][1] > 0.5 and all(found[k][1] < -0.1 for k in (2, 3, 4))
    none = fit_scores(spark.createDataFrame([], "title string, metric string, value double"), ["mood"], known)
    assert score_titles(none, titles, known).count() == 0
