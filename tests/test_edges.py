"""Hand-computed boundary cases for the column expressions and operators.

Every input here is made up for the test: invented posts, replies and terms.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from ballotlens.functions.labels import select_label
from ballotlens.functions.text import author_name, post_text
from ballotlens.operators import filters
from ballotlens.operators.replies import observations, parse_replies, quarantine_replies
from ballotlens.operators.reports import lookback, top_terms
from ballotlens.operators.terms import entity_terms, post_terms, content_terms, with_tags
from ballotlens.operators.windows import sliding_count, sliding_mean
from ballotlens.sources import points as P


def minute_of(col):
    return (F.unix_seconds(col) / 60).cast("int")


def test_select_label_threshold_and_order(spark):
    df = spark.createDataFrame(
        [(["Alpha", "Beta"], [0.71, 0.29]), (["Alpha", "Beta"], [0.7, 0.3]),
         (["Alpha", "Beta"], [0.2, 0.8]), (["Alpha", "Beta"], [0.8, 0.9]), ([], []), (None, None)],
        "labels array<string>, scores array<double>")
    got = [r[0] for r in df.select(select_label(F.col("labels"), F.col("scores"))).collect()]
    assert got == ["Alpha", "N/A", "Beta", "Alpha", "N/A", "N/A"]


def test_post_text_and_author(spark):
    df = spark.createDataFrame([("a", ""), ("a", None), ("x" * 511, "xyz"), (None, None)],
                               "title string, selftext string")
    texts = [r[0] for r in df.select(post_text(F.col("title"), F.col("selftext"))).collect()]
    assert texts[0] == "a\n " and texts[1] == "a\n "
    assert texts[2] == "x" * 511 + "\n" and len(texts[2]) == 512
    assert texts[3] == "\n "
    emoji = spark.createDataFrame([("\U0001F600" * 600, "")], "title string, selftext string")
    assert emoji.select(F.char_length(post_text(F.col("title"), F.col("selftext")))).first()[0] == 512
    names = spark.createDataFrame([(None,), ("bob",)], "a string").select(author_name(F.col("a")))
    assert [r[0] for r in names.collect()] == ["None", "bob"]


def test_drop_community_is_case_sensitive_and_keeps_null(spark):
    df = spark.createDataFrame([("Misc",), ("misc",), (None,)], "community string")
    kept = [r[0] for r in filters.drop_community(df, "Misc").collect()]
    assert sorted(kept, key=str) == sorted(["misc", None], key=str)


def test_keyword_filter_folds_keywords_not_titles(spark):
    df = spark.createDataFrame([("Corvin wins",), ("the corvin file",), (None,), ("DEBATE night",)],
                               "title string")
    kept = [r[0] for r in filters.keyword_filter(df, ["Corvin", "debate"]).collect()]
    assert kept == ["the corvin file"]


def _replies(spark, texts):
    rows = [(i, i, f"2026-11-01 00:00:0{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "call_id long, msg_id long, requested_at string, reply string") \
        .withColumn("requested_at", F.col("requested_at").cast("timestamp"))


def test_reply_parsing_and_quarantine(spark):
    texts = [
        'Sure: {"Alpha": 1, "confidence": 0.9} Done.',
        'no braces here',
        '{"Alpha": 1} and {"confidence": 1}',
        "{'Alpha': 1, 'confidence': 0.9}",
        '{"Alpha": +0.5, "confidence": 0.9}',
        '{"Alpha": 1}',
        '{"Alpha": 1, "Alpha": 0, "confidence": 1}',
        None,
        '```json\n{"Alpha": "0.5", "Gamma": -1, "confidence": 0.5}\n```',
        '} backwards {',
    ]
    df = _replies(spark, texts)
    parsed = {r["call_id"]: r["scores"] for r in parse_replies(df).collect()}
    reasons = {r["call_id"]: r["reason"] for r in quarantine_replies(df).collect()}
    assert parsed[0] == {"Alpha": 1.0, "confidence": 0.9}
    assert parsed[6] == {"Alpha": 0.0, "confidence": 1.0}
    assert parsed[8] == {"Gamma": -1.0, "confidence": 0.5}
    assert reasons == {1: "no_object", 2: "bad_json", 3: "bad_json", 4: "bad_json",
                       5: "no_confidence", 7: "no_reply", 9: "no_object"}
    assert set(parsed) | set(reasons) == set(range(len(texts)))


def test_observations_gate_on_confidence(spark):
    df = spark.createDataFrame(
        [(1, "2026-11-01 00:00:00", {"Alpha": 0.5, "Gamma": -1.0, "confidence": 0.9}),
         (2, "2026-11-01 00:00:00", {"Alpha": 0.5, "confidence": 0.49}),
         (3, "2026-11-01 00:00:00", {"Alpha": 0.25, "confidence": 0.5}),
         (4, "2026-11-01 00:00:00", {"Alpha": 0.25})],
        "msg_id long, msg_time string, model_result map<string,double>") \
        .withColumn("msg_time", F.col("msg_time").cast("timestamp"))
    got = sorted((r["msg_id"], r["name"]) for r in observations(df).collect())
    assert got == [(1, "Alpha"), (1, "Gamma"), (3, "Alpha")]


def _obs(spark, rows):
    return spark.createDataFrame(rows, "k string, t string, v double") \
        .withColumn("t", F.col("t").cast("timestamp"))


def test_sliding_mean_one_day_by_minute(spark):
    df = _obs(spark, [("m", "1970-01-01 00:00:30", 1.0), ("m", "1970-01-01 00:00:45", 0.5),
                      ("m", "1970-01-01 00:01:00", -0.75)])
    out = {r["e"]: (r["mean"], r["n_obs"]) for r in
           sliding_mean(df, ["k"], "t", "v").select(minute_of(F.col("window_end")).alias("e"),
                                                     "mean", "n_obs").collect()}
    assert out[1] == (0.75, 2)
    assert all(out[e] == (0.25, 3) for e in range(2, 1441))
    assert out[1441] == (-0.75, 1)
    assert set(out) == set(range(1, 1442))


def test_sliding_mean_gap_leaves_no_windows(spark):
    df = _obs(spark, [("m", "2024-01-01 10:00:00", 1.0), ("m", "2024-01-04 10:00:00", 2.0)])
    assert sliding_mean(df, ["k"], "t", "v").count() == 2880


def test_sliding_mean_block_path_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), f"2024-01-0{rnd.randint(1, 3)} {rnd.randint(0, 23):02d}:"
             f"{rnd.randint(0, 59):02d}:{rnd.randint(0, 59):02d}", rnd.choice([0.25, -0.5, 1.0]))
            for _ in range(400)]
    df = _obs(spark, rows)
    got = sliding_mean(df, ["k"], "t", "v", size_s=7_200, step_s=60)
    brute = (df.withColumn("_m", (F.unix_seconds("t") / 60).cast("long"))
             .select("k", "v", F.explode(F.sequence(F.col("_m") + 1, F.col("_m") + 120)).alias("e"))
             .groupBy("k", "e").agg(F.avg("v").alias("mean"), F.count("*").alias("n_obs")))
    mine = got.select("k", minute_of(F.col("window_end")).cast("long").alias("e"),
                      F.round("mean", 12).alias("mean"), "n_obs")
    theirs = brute.select("k", "e", F.round("mean", 12).alias("mean"), "n_obs")
    assert mine.exceptAll(theirs).count() == 0 and theirs.exceptAll(mine).count() == 0


def test_sliding_count_hour_by_five_minutes(spark):
    df = _obs(spark, [("w", "1970-01-01 00:02:00", 1.0), ("w", "1970-01-01 00:02:00", 1.0),
                      ("w", "1970-01-01 00:05:00", 1.0)])
    out = {r["e"]: r["count"] for r in
           sliding_count(df, ["k"], "t").select(minute_of(F.col("window_end")).alias("e"),
                                                 "count").collect()}
    assert out == {5: 2, **{m: 3 for m in range(10, 61, 5)}, 65: 1}
    total = sliding_count(df, ["k"], "t").agg(F.sum("count")).first()[0]
    assert total == 12 * 3


def _tagged(spark, words_tags, party="Alpha"):
    text = " ".join(w for w, _ in words_tags)
    lex = spark.createDataFrame(list({(w.lower(), t) for w, t in words_tags if t}), "word string, tag string")
    posts = spark.createDataFrame([(1, "2026-11-01 00:00:00", text, party)],
                                  "msg_id long, msg_time string, text string, party string") \
        .withColumn("msg_time", F.col("msg_time").cast("timestamp"))
    return with_tags(posts, lex)


def test_terms_one_word_entity_counts_twice(spark):
    tagged = _tagged(spark, [("Alpha", "NNP"), ("wins", "VBZ"), ("the", "DT"), ("debate", "NN")])
    stops = spark.createDataFrame([("the",), ("said",)], "word string")
    words = sorted(r["word"] for r in post_terms(tagged, stops).collect())
    assert words == ["Alpha", "Alpha", "debate", "wins"]


def test_terms_multi_word_entity_and_stop_words(spark):
    tagged = _tagged(spark, [("Alpha", "NNP"), ("Stone", "NNP"), ("said", "VBD")])
    stops = spark.createDataFrame([("said",)], "word string")
    ents = [(r["start"], r["word"]) for r in entity_terms(tagged).collect()]
    assert ents == [(0, "Alpha Stone")]
    words = sorted(r["word"] for r in content_terms(tagged, stops).collect())
    assert words == ["Alpha", "Stone"]


def test_lookback_excludes_the_lower_bound(spark):
    df = spark.createDataFrame([("2026-11-03 00:00:00",), ("2026-11-03 00:00:01",), ("2026-11-04 00:00:00",),
                                ("2026-11-04 00:00:01",)], "t string").withColumn("t", F.col("t").cast("timestamp"))
    kept = lookback(df, "t", "2026-11-04 00:00:00", timedelta(hours=24)).count()
    assert kept == 2


def test_top_terms_break_ties_by_word(spark):
    rows = [(f"w{i:02d}", "Alpha", 5) for i in range(21)]
    peaks = spark.createDataFrame(rows, "word string, party string, max long")
    top = top_terms(peaks).orderBy("rank").collect()
    assert [r["word"] for r in top] == [f"w{i:02d}" for i in range(20)]
    assert [r["rank"] for r in top] == list(range(1, 21))


def test_line_protocol_escapes_tag_values(spark):
    pts = spark.createDataFrame([("1970-01-01 00:01:00", "Alpha Stone", "Alpha", 3)],
                                "time string, word string, party string, count long") \
        .withColumn("time", F.col("time").cast("timestamp"))
    line = pts.select(P.line_protocol(pts, "terms", ["word", "party"], ["count"])).first()[0]
    assert line == "terms,party=Alpha,word=Alpha\\ Stone count=3i 60000000000"


def test_points_time_from_column_or_message(spark):
    rows = spark.createDataFrame([(3, 3_900_000_000_000, ("Mara Corvin", "Corvin"), "1970-01-01 00:05:00")],
                                 "count long, timestamp long, tags struct<word:string,party:string>, mt string") \
        .withColumn("mt", F.col("mt").cast("timestamp"))
    by_message = P.to_points(rows, message_time="mt").first()
    assert by_message["time"].isoformat().startswith("1970-01-01T00:05:00")
    assert by_message["timestamp"] == 3_900_000_000_000
    by_column = P.to_points(rows, message_time="mt", time_column="timestamp").first()
    assert by_column["time"].isoformat().startswith("1970-01-01T01:05:00")
    assert "timestamp" not in P.to_points(rows, message_time="mt", time_column="timestamp").columns


def test_lexicon_join_path_equals_literal_path(spark):
    lex = spark.createDataFrame([("alpha", "NNP"), ("wins", "VBZ"), ("the", "DT"), ("debate", "NN")],
                                "word string, tag string")
    posts = spark.createDataFrame([(1, "Alpha wins the debate"), (2, "the the Alpha"), (3, "")],
                                  "msg_id long, text string").repartition(3)
    literal = {r["msg_id"]: list(r["tags"]) for r in with_tags(posts, lex).collect()}
    joined = {r["msg_id"]: list(r["tags"]) for r in with_tags(posts, lex, literal_rows=1).collect()}
    assert literal == joined
    assert literal[1] == ["NNP", "VBZ", "DT", "NN"] and literal[3] == []
