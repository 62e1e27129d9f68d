"""Row filters on posts: tracked communities, an excluded community, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.text import contains_any
from ballotlens.sources.tables import join_small

# Community whose posts the label model never sees.
EXCLUDED_COMMUNITY = "AskAnything"

# Dormant title filter in front of the sentiment model.
KEYWORDS = ["corvin", "talbeck", "campaign", "debate", "election"]


def tracked(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts of subscribed communities, matching names without regard to case.

    The whole name is compared, with no trimming. A semi join keeps each post at
    most once even when two subscribed names differ only in case.
    """
    keys = (communities.filter(F.col("subscribed"))
            .select(F.lower("community").alias("_ckey")).distinct())
    return (join_small(posts.withColumn("_ckey", F.lower("community")), keys, "_ckey", "left_semi",
                       bound=communities)
            .drop("_ckey"))


def drop_community(posts: DataFrame, excluded: str = EXCLUDED_COMMUNITY) -> DataFrame:
    """Posts whose community is not exactly ``excluded``; null communities stay."""
    return posts.filter(~F.col("community").eqNullSafe(F.lit(excluded)))


def keyword_filter(posts: DataFrame, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Posts whose title, as written, contains any lower-cased keyword."""
    return posts.filter(F.col("title").isNotNull() & contains_any(F.col("title"), keywords))
