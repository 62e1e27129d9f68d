"""Party labels for posts.

The label model scores a post's text against the candidate labels; the party is
the first label, in the model's order, with a score strictly above 0.7, else
'N/A'. Stored label-model output is joined on ``msg_id``; a message scored more
than once uses its latest call.

Two stand-ins run where no model output is stored:

* :func:`alias_scores` counts whole-word, case-sensitive mentions of each
  candidate's aliases, longest alias first, and turns the counts into shares.
* :func:`zero_shot_scores` runs any injected zero-shot classifier over the text
  in an iterator Pandas UDF, loading it once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.functions.labels import NO_LABEL, select_label
from ballotlens.functions.text import post_text
from ballotlens.sources.tables import join_large

CLASSIFICATION = "struct<labels:array<string>,scores:array<double>>"


def latest_label_call(label_scores: DataFrame) -> DataFrame:
    """Per message, the label call with the latest ``scored_at`` (ties: larger call_id)."""
    pick = F.max_by(F.struct("call_id", "labels", "scores"), F.struct("scored_at", "call_id"))
    return (label_scores.groupBy("msg_id").agg(pick.alias("_c"))
            .select("msg_id", "_c.call_id", "_c.labels", "_c.scores"))


def classify(posts: DataFrame, label_scores: DataFrame) -> DataFrame:
    """Posts with text, labels, scores and party; posts with no call are left out."""
    return with_labels(posts, latest_label_call(label_scores))


def with_labels(posts: DataFrame, latest: DataFrame) -> DataFrame:
    """Posts classified as by :func:`classify`, given the :func:`latest_label_call` of each message."""
    return (join_large(posts, latest, "msg_id")
            .withColumn("text", post_text(F.col("title"), F.col("selftext")))
            .withColumn("party", select_label(F.col("labels"), F.col("scores"))))


_EDGE_BEFORE = r"(?<![\p{L}\p{Nd}])"
_EDGE_AFTER = r"(?![\p{L}\p{Nd}])"


def alias_hits(text: Column, aliases: list[str]) -> Column:
    """Non-overlapping, case-sensitive occurrences of any alias, longer aliases first.

    An occurrence must not touch a letter or digit on either side. One
    alternation ordered by length is scanned left to right, so at each position
    the longest alias wins and a match consumes its characters.
    """
    ordered = sorted(set(aliases), key=lambda a: (-len(a), a))
    if not ordered:
        return F.lit(0)
    pattern = _EDGE_BEFORE + "(?:" + "|".join(re.escape(a) for a in ordered) + ")" + _EDGE_AFTER
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))


def alias_scores(text: Column, candidates: list[tuple[str, list[str]]]) -> Column:
    """Classification struct from alias mentions.

    ``scores`` are each candidate's share of all hits, ``labels`` ordered by score
    descending, ties by label. A text with no hit gets empty arrays.
    """
    empty = F.struct(F.array().cast("array<string>").alias("labels"),
                     F.array().cast("array<double>").alias("scores"))
    if not candidates:
        return empty
    counts = [(label, alias_hits(text, aliases)) for label, aliases in sorted(candidates)]
    total = None
    for _, c in counts:
        total = c if total is None else total + c
    pairs = F.array(*[F.struct((c / total).alias("score"), F.lit(label).alias("label"))
                      for label, c in counts])
    ranked = F.array_sort(pairs, lambda a, b: F.when(a["score"] > b["score"], -1)
                          .when(a["score"] < b["score"], 1)
                          .when(a["label"] < b["label"], -1)
                          .when(a["label"] > b["label"], 1).otherwise(0))
    return F.when(total == 0, empty).otherwise(
        F.struct(F.transform(ranked, lambda x: x["label"]).alias("labels"),
                 F.transform(ranked, lambda x: x["score"]).alias("scores")))


def label_posts_offline(posts: DataFrame, candidates: list[tuple[str, list[str]]]) -> DataFrame:
    """Posts labelled by the alias-mention stand-in: msg_id, labels, scores, party."""
    c = alias_scores(F.col("text"), candidates)
    return (posts.withColumn("_c", c)
            .select("msg_id", F.col("_c.labels").alias("labels"), F.col("_c.scores").alias("scores"))
            .withColumn("party", select_label(F.col("labels"), F.col("scores"))))


def zero_shot_scores(model_factory: Callable[[], Callable[[list[str], list[str]], list[dict]]],
                     labels: list[str]):
    """Iterator Pandas UDF applying a zero-shot classifier to a text column.

    ``model_factory()`` is called once per task; the model takes a list of texts
    and the candidate labels and returns, per text, ``{"labels": [...], "scores": [...]}``
    ordered best first.
    """
    out_type = T.StructType([T.StructField("labels", T.ArrayType(T.StringType())),
                             T.StructField("scores", T.ArrayType(T.DoubleType()))])

    @F.pandas_udf(out_type)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for texts in batches:
            results = model(texts.fillna("").tolist(), labels)
            yield pd.DataFrame({"labels": [list(r["labels"]) for r in results],
                                "scores": [[float(s) for s in r["scores"]] for r in results]})

    return _score.asNondeterministic()


def default_zero_shot_model(candidates: list[tuple[str, list[str]]]):
    """Factory for an offline zero-shot stand-in: alias mentions turned into softmax-like shares.

    Used when no trained model is installed. It returns every candidate label,
    best first, with scores that sum to 1; a text naming no candidate gets even
    scores, so it never clears the 0.7 bar.
    """
    patterns = {label: re.compile("|".join(
        r"(?<![^\W_])" + re.escape(a) + r"(?![^\W_])" for a in sorted(aliases, key=len, reverse=True)))
        for label, aliases in candidates}

    def factory():
        def model(texts, labels):
            out = []
            for t in texts:
                hits = {lab: len(patterns[lab].findall(t)) if lab in patterns else 0 for lab in labels}
                weights = {lab: 1.0 + 4.0 * h for lab, h in hits.items()}
                total = sum(weights.values())
                ranked = sorted(labels, key=lambda lab: (-weights[lab], lab))
                out.append({"labels": ranked, "scores": [weights[lab] / total for lab in ranked]})
            return out
        return model

    return factory


__all__ = ["classify", "with_labels", "latest_label_call", "label_posts_offline", "alias_scores", "alias_hits",
           "zero_shot_scores", "default_zero_shot_model", "NO_LABEL"]
