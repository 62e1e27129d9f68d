"""Human party labels: consensus per post and agreement with the label model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.labels import NO_LABEL
from ballotlens.functions.text import trim_space
from ballotlens.sources.tables import join_large


def normalise_label(party, labels: list[str]):
    """The canonical label matching ``party`` after trimming, ignoring case; else null."""
    key = F.lower(trim_space(party))
    expr = None
    for lab in labels:
        cond = key == F.lit(lab.lower())
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def consensus(annotations: DataFrame, labels: list[str]) -> DataFrame:
    """Agreed label per post by majority of each annotator's latest label.

    ``labels`` are the canonical labels (the candidates plus 'N/A'). Unmatched or
    null labels are ignored. A shared top count gives a null party. Groups are
    bounded by the number of annotators and labels per post.
    """
    canon = labels if NO_LABEL in labels else labels + [NO_LABEL]
    latest = (annotations
              .groupBy("post_id", "annotator")
              .agg(F.max_by("party", F.struct("annotated_at", "annotation_id")).alias("party"))
              .withColumn("party", normalise_label(F.col("party"), canon))
              .filter(F.col("party").isNotNull()))
    per_label = latest.groupBy("post_id", "party").agg(F.count("*").alias("n"))
    ranked = (per_label.groupBy("post_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "party")), asc=False).alias("_r"),
                   F.sum("n").alias("votes")))
    top = F.col("_r")[0]
    tie = (F.size("_r") > 1) & (F.col("_r")[1]["n"] == top["n"])
    return ranked.select(
        "post_id",
        F.when(tie, F.lit(None).cast("string")).otherwise(top["party"]).alias("party"),
        F.col("votes").cast("long").alias("votes"),
        F.when(tie, F.lit(0)).otherwise(top["n"]).cast("long").alias("agree"),
    )


def latest_per_post(classified: DataFrame) -> DataFrame:
    """Per post, the classified message with the latest msg_time (ties: larger msg_id)."""
    pick = F.max_by(F.struct("msg_id", "party"), F.struct("msg_time", "msg_id"))
    return (classified.groupBy("post_id").agg(pick.alias("_m"))
            .select("post_id", F.col("_m.party").alias("model_party")))


def agreement(classified: DataFrame, agreed: DataFrame) -> DataFrame:
    """Per consensus party: posts, matched and accuracy of the label model."""
    joined = join_large(latest_per_post(classified),
                        agreed.filter(F.col("party").isNotNull()).select("post_id", "party"), "post_id")
    return (joined.groupBy("party")
            .agg(F.count("*").alias("posts"),
                 F.sum(F.when(F.col("model_party") == F.col("party"), 1).otherwise(0))
                 .cast("long").alias("matched"))
            .withColumn("accuracy", F.col("matched") / F.col("posts")))
