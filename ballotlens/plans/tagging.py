"""Jobs around the trained part-of-speech tagger: training, tagging posts, and judging it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import tokens
from ballotlens.operators.tagger import COUNTS, Tagger, count_tags, tag_and_chunk
from ballotlens.plans import common
from ballotlens.session import publish, published, work_dir
from ballotlens.sources.tables import read_table

TAGGER = "pos-tagger"


def held_out(sentence_id: F.Column) -> F.Column:
    """Sentences kept out of training, to grade the tagger."""
    return sentence_id % 5 == 0


def _train(spark: SparkSession, root: str) -> str:
    path = f"{work_dir(spark, TAGGER)}/counts"
    count_tags(read_table(spark, root, "tagged_sentences").where(~held_out(F.col("sentence_id")))).write.parquet(path)
    publish(spark, root, TAGGER, path)
    return path


def stored_tagger(spark: SparkSession, root: str) -> Tagger:
    """The tagger last trained on the sentences of a folder; it is trained first if there is none."""
    path = published(spark, root, TAGGER) or _train(spark, root)
    return Tagger(spark.read.schema(COUNTS).parquet(path))


def accuracy(tagged: DataFrame, sentences: DataFrame) -> DataFrame:
    """Share of held-out hand tags that the tagger gives too, and their number."""
    graded = sentences.where(held_out(F.col("sentence_id")) & (F.size("tokens") == F.size("tags")))
    truth = graded.select("sentence_id", F.posexplode("tags").alias("position", "truth")).where("truth is not null")
    return tagged.join(truth, ["sentence_id", "position"]).agg(
        F.avg((F.col("tag") == F.col("truth")).cast("int")).alias("accuracy"), F.count("*").alias("n_tokens"))


def train_pos_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Train the tagger, keep it for other jobs with its held-out accuracy, and tag every sentence."""
    path = _train(spark, root)
    sentences = read_table(spark, root, "tagged_sentences")
    tags = Tagger(spark.read.schema(COUNTS).parquet(path)).column(F.col("tokens"))
    out = work_dir(spark, "tagged-sentences")
    (sentences.select("sentence_id", "tokens", tags.alias("tags"))
     .select("sentence_id", F.posexplode(F.arrays_zip("tokens", "tags")).alias("position", "_z")).where("_z.tokens is not null")
     .select("sentence_id", "position", F.col("_z.tokens").alias("word"), F.col("_z.tags").alias("tag")).write.parquet(f"{out}/tokens"))
    tagged = spark.read.parquet(f"{out}/tokens")
    accuracy(tagged, sentences).write.json(f"{out}/accuracy")
    publish(spark, root, f"{TAGGER}-accuracy", f"{out}/accuracy")
    return tagged


def tag_tokens_with_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of labelled posts with the trained tagger's tags and the entity run each belongs to."""
    posts = common.labelled(spark, root).select("msg_id", tokens(F.col("text")).alias("tokens"))
    return tag_and_chunk(posts, stored_tagger(spark, root).column(F.col("tokens")))


def tagger_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per lexicon tag, the tokens of labelled posts that have it and the share the tagger tags alike."""
    posts = common.tagged(spark, root).select("tokens", F.col("tags").alias("known"))
    found = posts.select("tokens", "known", stored_tagger(spark, root).column(F.col("tokens")).alias("found"))
    pairs = found.select(F.explode(F.arrays_zip("known", "found")).alias("_z")).where("_z.known is not null")
    return (pairs.groupBy(F.col("_z.known").alias("tag"))
            .agg(F.count("*").alias("tokens"), F.count_if(F.col("_z.known") == F.col("_z.found")).alias("agreed"))
            .withColumn("share", F.col("agreed") / F.col("tokens")))
