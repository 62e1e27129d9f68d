"""Sentiment scores learned from titles: a stand-in for the hosted model that costs nothing to ask.

Each metric gets a linear model over the candidates and words that a title names. Most words
say nothing about sentiment, so the fit drives their weights to zero. The penalty that does so
follows from the number of training rows: it is the size of the largest weight that chance alone
would give to one of that many useless words.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.text import tokens
from ballotlens.operators.learn import with_alias_features

# Words share this many weights; a fit is one pass over the rows that adds up their products.
WORD_WEIGHTS = 1 << 10
# Share of the chance level that is taken as penalty; a full one shrinks the weights that matter.
PENALTY = 0.5


SCORE = "score of "


def _featured(rows: DataFrame, candidates: list[tuple[str, list[str]]]) -> tuple[DataFrame, list[str]]:
    """Adds mentions of candidates and the lower-cased words of ``title``; null counts as empty."""
    text = F.coalesce("title", F.lit(""))
    return with_alias_features(rows.withColumn("text", text).withColumn("_words", tokens(F.lower(text))), candidates)


def fit_scores(observed: DataFrame, metrics: list[str], candidates: list[tuple[str, list[str]]]) -> PipelineModel:
    """Learn every metric that has rows in ``observed``, which holds ``title``, ``metric`` and ``value``."""
    rows, mentions = _featured(observed, candidates)
    shared = PipelineModel([HashingTF(inputCol="_words", outputCol="_tf", numFeatures=WORD_WEIGHTS, binary=True),
                            VectorAssembler(inputCols=["_tf", *mentions], outputCol="features")])
    rows = shared.transform(rows)
    found = {row["metric"]: row["n"] for row in rows.where(F.col("metric").isin(metrics)).groupBy("metric").agg(F.count("*").alias("n")).collect()}
    level = math.sqrt(2 * math.log(WORD_WEIGHTS + len(mentions)))
    return PipelineModel(shared.stages + [
        LinearRegression(labelCol="value", predictionCol=SCORE + metric, regParam=PENALTY * level / math.sqrt(n), elasticNetParam=1.0, solver="normal")
        .fit(rows.where(F.col("metric") == metric)) for metric, n in sorted(found.items())])


def score_titles(model: PipelineModel, rows: DataFrame, candidates: list[tuple[str, list[str]]]) -> DataFrame:
    """One row per row and learned metric, with ``metric`` and ``score`` from -1 to 1; equal titles get equal scores."""
    columns = [stage.getPredictionCol() for stage in model.stages if stage.hasParam("predictionCol")]
    scored = model.transform(_featured(rows, candidates)[0])
    scores = [F.struct(F.lit(name.removeprefix(SCORE)).alias("metric"),
                       F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"`{name}`"))).alias("score")) for name in columns]
    each = F.explode(F.array(*scores) if scores else F.array().cast("array<struct<metric:string,score:double>>"))
    return scored.select(*rows.columns, each.alias("_s")).select(*rows.columns, "_s.metric", "_s.score")
