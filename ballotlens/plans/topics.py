"""Topics of labelled posts: groups of words that occur together, and how much each candidate's posts are about them."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators import terms as T
from ballotlens.operators.topic_model import TopicModel, known_words, learn_topics, with_main_topic
from ballotlens.plans import common
from ballotlens.session import publish, work_dir
from ballotlens.sources.tables import read_table, spread

TOPICS = 10
TOP_WORDS = 10
# A word tells topics apart if several posts use it, but not every fifth one, as they do a candidate's name.
MIN_POSTS = 3
MAX_SHARE = 0.2
# The commonest words that fit this rule are learned; this bounds the size of the model.
VOCABULARY = 1 << 16
# Some random starts end with two subjects in one topic, so the best of several is kept.
STARTS = 3
MODEL = "post-topics"


def fit_topics(posts: DataFrame, k: int = TOPICS, seed: int = 7) -> TopicModel | None:
    """Learn ``k`` topics from posts with an array of ``words``; None if no word is fit to tell them apart.

    A post that uses a word several times counts once for it.
    """
    most = max(float(MIN_POSTS), MAX_SHARE * posts.count())
    usable = posts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(F.col("count").between(MIN_POSTS, most))
    if usable.isEmpty():
        return None
    vocabulary = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=MIN_POSTS, maxDF=most, binary=True).fit(posts).vocabulary
    places = known_words(spread(posts), vocabulary).persist()
    try:
        # A post has few words and is about one thing. Early steps are large, so that topics leave their random start.
        return learn_topics(places, vocabulary, k, STARTS, steps=40, rate=0.5, offset=10.0, prior=0.1, seed=seed)
    finally:
        places.unpersist()


def topic_words(model: TopicModel, n: int = TOP_WORDS) -> DataFrame:
    """Per topic, its ``n`` heaviest words, heaviest first."""
    heaviest = np.argsort(-model.weights, axis=1, kind="stable")[:, :n].tolist()
    rows = [(topic, [model.vocabulary[place] for place in places]) for topic, places in enumerate(heaviest)]
    return SparkSession.active().createDataFrame(rows, "topic int, words array<string>")


def main_topics(model: TopicModel, posts: DataFrame) -> DataFrame:
    """Adds each post's main ``topic`` and the ``weight`` it has there; posts without a known word are left out."""
    return with_main_topic(model, posts)


def discover_topics(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate and topic, the posts mainly about it, their share of the candidate's posts, and the topic's words.

    The model and the topic of every post are kept for other jobs.
    """
    out = work_dir(spark, MODEL)
    words = T.content_terms(common.tagged(spark, root), read_table(spark, root, "stop_words"))
    (words.groupBy("msg_id", "party").agg(F.sort_array(F.collect_list(F.lower("word"))).alias("words"))
     .write.parquet(f"{out}/words"))
    posts = spark.read.schema("msg_id long, party string, words array<string>").parquet(f"{out}/words")
    model = fit_topics(posts)
    if model is None:
        return spark.createDataFrame([], "party string, topic int, posts long, share double, words array<string>")
    model.save(spark, f"{out}/model")
    main_topics(model, posts).select("msg_id", "party", "topic", "weight").write.parquet(f"{out}/posts")
    publish(spark, root, MODEL, f"{out}/posts")
    counts = spark.read.parquet(f"{out}/posts").groupBy("party", "topic").agg(F.count("*").alias("posts"))
    sizes = counts.groupBy("party").agg(F.sum("posts").alias("all_posts"))
    return (counts.join(sizes, "party").join(topic_words(model), "topic")
            .select("party", "topic", "posts", (F.col("posts") / F.col("all_posts")).alias("share"), "words"))
