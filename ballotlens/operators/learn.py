"""A party classifier learned from human labels over post text, with Spark ML.

Features are each candidate's count and share of alias mentions in the text and
a flag for text naming no candidate; TF-IDF of the lower-cased word tokens can be
added (``words=True``), which pays off only with many labelled posts. The model
is a regularised multinomial logistic regression. Both the feature pipeline and
the training are distributed Spark ML stages.

Posts whose id ends in a digit are held out: they never reach training and
give the held-out accuracy reported with the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.classify import alias_hits

FEATURES = 1 << 10


def held_out(post_id) -> F.Column:
    """True for posts kept out of training: the id ends in a digit."""
    return F.coalesce(post_id.rlike(r"[0-9]$"), F.lit(False))


def with_alias_features(texts: DataFrame, candidates: list[tuple[str, list[str]]]):
    """Adds per-candidate mention counts and shares and a no-mention flag."""
    hits = []
    for i, (_, aliases) in enumerate(sorted(candidates)):
        texts = texts.withColumn(f"_hits{i}", alias_hits(F.col("text"), aliases).cast("double"))
        hits.append(f"_hits{i}")
    total = sum((F.col(h) for h in hits[1:]), F.col(hits[0])) if hits else F.lit(0.0)
    cols = list(hits)
    for h in hits:
        texts = texts.withColumn(f"{h}_share", F.when(total > 0, F.col(h) / total).otherwise(F.lit(0.0)))
        cols.append(f"{h}_share")
    texts = texts.withColumn("_none", F.when(total == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return texts, cols + ["_none"]


def fit(train: DataFrame, candidates: list[tuple[str, list[str]]], words: bool = False,
        reg: float = 0.01) -> PipelineModel:
    """Train on rows with ``text`` and ``party``; ``words`` adds the TF-IDF features."""
    train, hit_cols = with_alias_features(train, candidates)
    stages = [StringIndexer(inputCol="party", outputCol="label", stringOrderType="alphabetAsc")]
    inputs = list(hit_cols)
    if words:
        stages += [
            RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"[^\p{L}\p{M}\p{Nd}]+",
                           toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=FEATURES),
            IDF(inputCol="_tf", outputCol="_tfidf"),
        ]
        inputs = ["_tfidf", *hit_cols]
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=200, regParam=reg, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train)


def predict(model: PipelineModel, texts: DataFrame, candidates: list[tuple[str, list[str]]]) -> DataFrame:
    """Adds ``party`` and ``p_party`` (the model's probability of that party)."""
    texts, _ = with_alias_features(texts, candidates)
    labels = model.stages[0].labels
    out = model.transform(texts)
    probs = vector_to_array("probability")
    return (out.withColumn("party", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                 F.col("prediction").cast("int") + 1))
            .withColumn("p_party", F.element_at(probs, F.col("prediction").cast("int") + 1)))
