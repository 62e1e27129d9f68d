"""Term extraction: tokens, part-of-speech tags, entity mentions, content words.

Every step works on one post's arrays (tokens, tags), so term extraction is a
narrow transformation: nothing shuffles until the window counts.

Tags come from a lexicon keyed by the token's lower-case form. The lexicon is
reference data: when its size is within :data:`LITERAL_ROWS` it is compiled into
hashed literal sets, one per tag, so each lookup is a hash probe inside
generated code. A larger lexicon is joined instead (broadcast when within the
broadcast bound) on the exploded tokens, and the tags are folded back into
per-post arrays, a group bounded by the post's token count.

* An entity is a maximal run of consecutive tokens tagged ``NNP``; its term is
  the tokens joined by single spaces, with no stop-word check.
* A content word is a token whose tag starts with ``NN`` or ``VB`` and whose
  lower-case form is not a stop word; it keeps its case.
* All terms of a post are both kinds together, duplicates kept: a one-word
  entity that is also a noun counts twice.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.functions.text import tokens as token_array
from ballotlens.sources.tables import LITERAL_ROWS, bounded_rows, join_large, join_small

ENTITY_TAG = "NNP"
CONTENT_PREFIXES = ("NN", "VB")


def _lookup_from_sets(lower: Column, by_tag: dict[str, list[str]]) -> Column:
    expr = None
    for tag in sorted(by_tag):
        cond = lower.isin(by_tag[tag])
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return F.lit(None).cast("string") if expr is None else expr


def with_tags(posts: DataFrame, lexicon: DataFrame, text_col: str = "text", key: str = "msg_id",
              literal_rows: int = LITERAL_ROWS) -> DataFrame:
    """Adds ``tokens`` and ``tags`` arrays (same length, tag null when unknown).

    ``key`` identifies a post; the join path folds tags back onto it.
    """
    posts = posts.withColumn("tokens", token_array(F.col(text_col)))
    rows = bounded_rows(lexicon.select("word", "tag"), literal_rows)
    if rows is not None:
        by_tag: dict[str, list[str]] = defaultdict(list)
        for r in rows:
            by_tag[r["tag"]].append(r["word"])
        return posts.withColumn(
            "tags", F.transform("tokens", lambda t: _lookup_from_sets(F.lower(t), by_tag)))
    exploded = posts.select(key, F.posexplode("tokens").alias("_pos", "_tok"))
    tagged = join_small(exploded.withColumn("word", F.lower("_tok")),
                        lexicon.select("word", "tag"), "word", "left")
    folded = (tagged.groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("_pos", "tag"))).alias("_t"))
              .select(key, F.transform("_t", lambda x: x["tag"]).alias("tags")))
    return (join_large(posts, folded, key, "left")
            .withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))))


def tagged_tokens(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence: ``position`` (from 0), ``word``, ``tag``."""
    return tagged.select(*keep, F.posexplode(F.arrays_zip("tokens", "tags")).alias("position", "_z")) \
        .select(*keep, "position", F.col("_z.tokens").alias("word"), F.col("_z.tags").alias("tag"))


def entity_array(tokens: Column, tags: Column) -> Column:
    """Array of struct(start, word) for each maximal run of ``NNP`` tokens."""
    n = F.size(tokens)
    idx = F.sequence(F.lit(0), n - 1)
    is_e = lambda i: F.coalesce(F.try_element_at(tags, i + 1) == F.lit(ENTITY_TAG), F.lit(False))
    starts = F.filter(idx, lambda i: is_e(i) & ((i == 0) | ~is_e(i - 1)))
    ends = F.filter(idx, lambda i: is_e(i) & ((i == n - 1) | ~is_e(i + 1)))
    runs = F.arrays_zip(starts.alias("s"), ends.alias("e"))
    return F.when(n > 0, F.transform(runs, lambda r: F.struct(
        r["s"].alias("start"),
        F.array_join(F.slice(tokens, r["s"] + 1, r["e"] - r["s"] + 1), " ").alias("word"),
    ))).otherwise(F.array().cast("array<struct<start:int,word:string>>"))


def _stop_set(stop_words: DataFrame) -> list[str] | None:
    rows = bounded_rows(stop_words.select("word"), LITERAL_ROWS)
    return None if rows is None else sorted({r["word"].lower() for r in rows if r["word"] is not None})


def content_array(tokens: Column, tags: Column, stops: list[str]) -> Column:
    """Array of struct(position, word) for noun and verb tokens that are not stop words."""
    n = F.size(tokens)
    idx = F.sequence(F.lit(0), n - 1)

    def keep(i):
        tag = F.try_element_at(tags, i + 1)
        is_cw = tag.startswith(CONTENT_PREFIXES[0])
        for p in CONTENT_PREFIXES[1:]:
            is_cw = is_cw | tag.startswith(p)
        word = F.lower(F.try_element_at(tokens, i + 1))
        return F.coalesce(is_cw, F.lit(False)) & ~word.isin(stops)

    hits = F.filter(idx, keep)
    return F.when(n > 0, F.transform(hits, lambda i: F.struct(
        i.alias("position"), F.try_element_at(tokens, i + 1).alias("word"),
    ))).otherwise(F.array().cast("array<struct<position:int,word:string>>"))


def entity_terms(tagged: DataFrame) -> DataFrame:
    """One row per entity mention: msg_id, start, word, party, event_time."""
    return (tagged.select("msg_id", "party", F.col("msg_time").alias("event_time"),
                          F.explode(entity_array(F.col("tokens"), F.col("tags"))).alias("_e"))
            .select("msg_id", F.col("_e.start").alias("start"), F.col("_e.word").alias("word"),
                    "party", "event_time"))


def content_terms(tagged: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per content word: msg_id, position, word, party, event_time."""
    stops = _stop_set(stop_words)
    if stops is None:
        return _content_terms_joined(tagged, stop_words)
    return (tagged.select("msg_id", "party", F.col("msg_time").alias("event_time"),
                          F.explode(content_array(F.col("tokens"), F.col("tags"), stops)).alias("_c"))
            .select("msg_id", F.col("_c.position").alias("position"), F.col("_c.word").alias("word"),
                    "party", "event_time"))


def _content_terms_joined(tagged: DataFrame, stop_words: DataFrame) -> DataFrame:
    toks = tagged_tokens(tagged.withColumn("event_time", F.col("msg_time")),
                         ["msg_id", "party", "event_time"])
    cw = toks.filter(F.col("tag").startswith("NN") | F.col("tag").startswith("VB"))
    stops = stop_words.select(F.lower("word").alias("_lw")).distinct()
    kept = join_small(cw.withColumn("_lw", F.lower("word")), stops, "_lw", "left_anti")
    return kept.select("msg_id", "position", "word", "party", "event_time")


def post_terms(tagged: DataFrame, stop_words: DataFrame) -> DataFrame:
    """All terms of each post, entity mentions and content words, duplicates kept.

    With a literal stop-word set both kinds come from one pass over the post's
    arrays and a single explode.
    """
    stops = _stop_set(stop_words)
    if stops is None:
        ent = entity_terms(tagged).select("msg_id", "word", "party", "event_time")
        con = content_terms(tagged, stop_words).select("msg_id", "word", "party", "event_time")
        return ent.unionByName(con)
    words = F.concat(
        F.transform(entity_array(F.col("tokens"), F.col("tags")), lambda e: e["word"]),
        F.transform(content_array(F.col("tokens"), F.col("tags"), stops), lambda c: c["word"]),
    )
    return tagged.select("msg_id", F.explode(words).alias("word"), "party",
                         F.col("msg_time").alias("event_time"))
