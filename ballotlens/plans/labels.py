"""Human-label jobs: consensus labels and the label model's agreement with them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import post_text
from ballotlens.operators.annotations import agreement, consensus
from ballotlens.operators.learn import fit, held_out, predict
from ballotlens.plans import common
from ballotlens.plans.terms import TERMS_CTE
from ballotlens.session import work_dir
from ballotlens.sources.tables import join_large, read_table


def _consensus(spark: SparkSession, root: str) -> DataFrame:
    ann = read_table(spark, root, "party_annotations").select(
        "annotation_id", "post_id", "annotator", "party", "annotated_at")
    return consensus(ann, common.labels(spark, root))


def annotation_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Agreed human party label per annotated post, by majority of annotators."""
    return _consensus(spark, root)


def label_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often the label model's party matches the human consensus, per party."""
    return agreement(common.classified(spark, root), _consensus(spark, root)).select(
        "party", "posts", "matched", "accuracy")


# --- the same results in SQL ------------------------------------------------------

CONSENSUS_CTE = """
latest_annotations AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, annotator
                                 ORDER BY annotated_at DESC, annotation_id DESC) AS rn
    FROM party_annotations)
  WHERE rn = 1
),
normalised AS (
  SELECT post_id,
    CASE lower(regexp_replace(party, '^\\s+|\\s+$', '', 'g'))
      WHEN 'corvin' THEN 'Corvin' WHEN 'talbeck' THEN 'Talbeck' WHEN 'n/a' THEN 'N/A' END AS party
  FROM latest_annotations
),
label_votes AS (
  SELECT post_id, party, count(*) AS n FROM normalised WHERE party IS NOT NULL GROUP BY post_id, party
),
post_votes AS (
  SELECT post_id, sum(n) AS votes, max(n) AS top FROM label_votes GROUP BY post_id
),
agreed AS (
  SELECT p.post_id,
    CASE WHEN count(*) = 1 THEN any_value(v.party) END AS party,
    CAST(p.votes AS BIGINT) AS votes,
    CAST(CASE WHEN count(*) = 1 THEN p.top ELSE 0 END AS BIGINT) AS agree
  FROM post_votes p JOIN label_votes v ON v.post_id = p.post_id AND v.n = p.top
  GROUP BY p.post_id, p.votes, p.top
)
"""

ANNOTATION_CONSENSUS_SQL = "WITH " + CONSENSUS_CTE + "SELECT post_id, party, votes, agree FROM agreed"

LABEL_MODEL_AGREEMENT_SQL = "WITH " + TERMS_CTE + "," + CONSENSUS_CTE + """,
model_latest AS (
  SELECT post_id, party AS model_party FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY msg_time DESC, msg_id DESC) AS rn
    FROM classified)
  WHERE rn = 1
)
SELECT a.party, count(*) AS posts,
       CAST(sum(CASE WHEN m.model_party = a.party THEN 1 ELSE 0 END) AS BIGINT) AS matched,
       sum(CASE WHEN m.model_party = a.party THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM model_latest m JOIN agreed a USING (post_id)
WHERE a.party IS NOT NULL
GROUP BY a.party
"""


def train_party_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn a party classifier from human consensus labels and label every tracked post.

    Posts whose id ends in a digit are held out of training. The model and its
    held-out accuracy (with the accuracy of always answering the most common
    training party, for comparison) are written next to each other.
    """
    cands = [(c[0], c[1]) for c in common.candidates(spark, root)]
    texts = common.tracked(spark, root).withColumn("text", post_text(F.col("title"), F.col("selftext"))) \
        .select("msg_id", "post_id", "text")
    agreed = _consensus(spark, root).filter(F.col("party").isNotNull()).select(
        "post_id", F.col("party").alias("truth"))
    examples = join_large(texts, agreed, "post_id")
    train = examples.filter(~held_out(F.col("post_id"))).withColumnRenamed("truth", "party")
    out = work_dir(spark, "party-classifier")
    fit(train, cands).write().overwrite().save(f"{out}/model")
    # Predict with the stored model: it carries no training summary, so its
    # prediction functions ship to executors without the training session.
    model = PipelineModel.load(f"{out}/model")
    test = predict(model, examples.filter(held_out(F.col("post_id"))), cands)
    majority = train.groupBy("party").count().orderBy(F.desc("count"), "party").first()["party"]
    report = test.agg(
        F.avg(F.when(F.col("party") == F.col("truth"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col("truth") == F.lit(majority), 1.0).otherwise(0.0)).alias("majority_accuracy"),
        F.count("*").alias("held_out"))
    report.write.mode("overwrite").parquet(f"{out}/held_out_accuracy")
    return predict(model, texts, cands).select("msg_id", "party", "p_party")
