"""Model jobs: prompts, sentiment scoring (hosted or offline) and zero-shot labels.

The hosted sentiment model and the zero-shot label model are injected; the
registered jobs run deterministic offline stand-ins so they work without a
network. Replies of the hosted path are stored before anything reads them, so a
retried task never has to call the model again for aggregation.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.labels import select_label
from ballotlens.functions.text import post_text
from ballotlens.operators import filters
from ballotlens.operators.classify import default_zero_shot_model, zero_shot_scores
from ballotlens.operators.learn import held_out
from ballotlens.operators.models import call_model, offline_client, offline_scores, prompt
from ballotlens.operators.replies import parse_replies, quarantine_replies
from ballotlens.operators.title_scores import fit_scores, score_titles
from ballotlens.plans import common
from ballotlens.session import publish, work_dir
from ballotlens.streaming.jobs import score_stream
from ballotlens.sources.landing import Replay
from ballotlens.sources.tables import join_large, read_table


def sentiment_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The prompt sent to the sentiment model for each tracked post's title."""
    cands = common.candidates(spark, root)
    return common.tracked(spark, root).select("msg_id", prompt(F.col("title"), cands).alias("prompt"))


def offline_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in scores with the hosted model's keys, computed from titles in column expressions."""
    cands = common.candidates(spark, root)
    return common.tracked(spark, root).select(
        "msg_id", "post_id", "msg_time", offline_scores(F.col("title"), cands).alias("model_result"))


def score_with_model(spark: SparkSession, posts: DataFrame, candidates, client_factory, out: str,
                     concurrency: int | None = None) -> DataFrame:
    """Ask the model about each post, store the replies, then parse them.

    One call is made per message, so the message id identifies the call.
    Returns ``msg_id, model_result`` for usable replies; unusable ones are
    written to ``out/quarantine``.
    """
    prompts = posts.select("msg_id", prompt(F.col("title"), candidates).alias("prompt"))
    replies = call_model(prompts, client_factory, concurrency)
    replies.write.mode("overwrite").parquet(f"{out}/replies")
    stored = posts.sparkSession.read.parquet(f"{out}/replies").select(
        F.col("msg_id").alias("call_id"), "msg_id", F.current_timestamp().alias("requested_at"), "reply")
    quarantine_replies(stored).write.mode("overwrite").parquet(f"{out}/quarantine")
    return parse_replies(stored).select("msg_id", F.col("scores").alias("model_result"))


def llm_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Candidate sentiment, winning chance and confidence per tracked post title from the model."""
    cands = common.candidates(spark, root)
    posts = common.tracked(spark, root)
    scored = score_with_model(spark, posts, cands, offline_client(cands), work_dir(spark, "llm-scores"))
    return join_large(posts.select("msg_id", "post_id", "title"), scored, "msg_id")


def zero_shot_party(spark: SparkSession, root: str) -> DataFrame:
    """Zero-shot label scores of each classified post's text, and the party they give."""
    cands = common.candidates(spark, root)
    labels = [c[0] for c in cands]
    model = zero_shot_scores(default_zero_shot_model([(c[0], c[1]) for c in cands]), labels)
    posts = filters.drop_community(common.tracked(spark, root)) \
        .withColumn("text", post_text(F.col("title"), F.col("selftext")))
    return (posts.select("msg_id", "post_id", "text", model(F.col("text")).alias("_c"))
            .select("msg_id", "post_id", F.col("_c.labels").alias("labels"), F.col("_c.scores").alias("scores"))
            .withColumn("party", select_label(F.col("labels"), F.col("scores"))))


TITLE_MODEL = "title-sentiment-model"


def held_out_error(scores: DataFrame, observed: DataFrame) -> DataFrame:
    """Per metric, the squared error of scores on held-out posts, beside that of always answering the training mean."""
    means = observed.where(~held_out(F.col("post_id"))).groupBy("metric").agg(F.avg("value").alias("mean"))
    # One row per metric.
    graded = join_large(observed.where(held_out(F.col("post_id"))), scores, ["msg_id", "metric"]).join(F.broadcast(means), "metric")
    squared = lambda guess: F.avg((F.col(guess) - F.col("value")) ** 2)
    return graded.groupBy("metric").agg(F.count("*").alias("n"), squared("score").alias("error"), squared("mean").alias("error_of_mean"))


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn the hosted model's scores from its past replies and score every tracked post from its title.

    Posts whose id ends in a digit are held out. The model is kept for other jobs, with its
    error on those posts.
    """
    known = common.candidates(spark, root)
    aliases = [(label, names) for label, names, _ in known]
    metrics = sorted({key for _, _, keys in known for key in keys})
    out = work_dir(spark, TITLE_MODEL)
    common.confident(spark, root, keep=["post_id", "title"]).select("msg_id", "post_id", "title", F.col("name").alias("metric"), "value") \
        .write.parquet(f"{out}/observed")
    observed = spark.read.parquet(f"{out}/observed")
    fit_scores(observed.where(~held_out(F.col("post_id"))), metrics, aliases).write().save(f"{out}/model")
    # The stored model carries no training summary, so it can be sent to executors.
    model = PipelineModel.load(f"{out}/model")
    score_titles(model, common.tracked(spark, root).select("msg_id", "title"), aliases).select("msg_id", "metric", "score").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    held_out_error(scores, observed).write.json(f"{out}/error")
    publish(spark, root, TITLE_MODEL, f"{out}/model")
    publish(spark, root, f"{TITLE_MODEL}-error", f"{out}/error")
    return scores


def stream_score_posts(spark: SparkSession, root: str, client_factory=None) -> DataFrame:
    """Score each arriving tracked post with the sentiment model and publish scored posts.

    Each trigger asks the model only about messages it has not answered yet, stores
    the replies, and appends the scored posts; a replayed trigger calls nothing
    twice and appends nothing twice.
    """
    w = work_dir(spark, "stream-score")
    cands = common.candidates(spark, root)
    replay = Replay(common.messages(spark, root), f"{w}/landing")
    replay.land()
    score_stream(spark, replay.stream(), read_table(spark, root, "communities"),
                 cands, client_factory or offline_client(cands), f"{w}/out", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/out/scored")
