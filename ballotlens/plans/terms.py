"""Label and term jobs: classified posts, tokens, terms, window counts, top terms.

The word-count job is one pass over the labelled posts: term extraction is
narrow (per-post arrays), and the only shuffles are the pane and window
aggregations of the counts. Report jobs push their time range down to the scan
of the landed messages, so a 24-hour report reads only the messages that can
reach a window starting in those 24 hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.text import post_text
from ballotlens.functions.time import epoch_ns
from ballotlens.operators import filters
from ballotlens.operators import reports
from ballotlens.operators import terms as T
from ballotlens.operators.classify import label_posts_offline
from ballotlens.operators.windows import sliding_count
from ballotlens.plans import common
from ballotlens.plans.posts import VALID_POSTS_CTE
from ballotlens.session import work_dir
from ballotlens.sources import points as P
from ballotlens.sources.messages import encode
from ballotlens.sources.tables import join_large, read_table

HOUR = 3_600
FIVE_MINUTES = 300
AS_OF = "2026-11-04 00:00:00"


def classify_posts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts outside the excluded community with their party, published.

    Writes the classified posts with text, labels, scores and party, and
    returns the stored rows.
    """
    out = work_dir(spark, "classified")
    (common.classified(spark, root)
     .select("msg_id", "post_id", "msg_time", "text", "labels", "scores", "party")
     .write.mode("append").parquet(f"{out}/classified_posts"))
    return spark.read.parquet(f"{out}/classified_posts").select(
        "msg_id", "post_id", "msg_time", "text", "party")


def labelled_posts(spark: SparkSession, root: str) -> DataFrame:
    """Classified posts that carry a candidate label."""
    return common.labelled(spark, root).select("msg_id", "msg_time", "text", "party")


def offline_party_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in label model: candidate shares of alias mentions in the post text."""
    posts = filters.drop_community(common.tracked(spark, root)) \
        .withColumn("text", post_text(F.col("title"), F.col("selftext")))
    cands = [(label, aliases) for label, aliases, _ in common.candidates(spark, root)]
    return label_posts_offline(posts, cands).select("msg_id", "labels", "scores", "party")


def tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each token of each labelled post with its lexicon tag."""
    return T.tagged_tokens(common.tagged(spark, root), ["msg_id"]).select(
        "msg_id", F.col("position").cast("int").alias("position"), "word", "tag")


def entity_terms(spark: SparkSession, root: str) -> DataFrame:
    """One term per named-entity mention (runs of NNP tokens)."""
    return T.entity_terms(common.tagged(spark, root)).select(
        "msg_id", F.col("start").cast("int").alias("start"), "word", "party", "event_time")


def content_terms(spark: SparkSession, root: str) -> DataFrame:
    """One term per noun or verb token that is not a stop word."""
    return T.content_terms(common.tagged(spark, root), read_table(spark, root, "stop_words")).select(
        "msg_id", F.col("position").cast("int").alias("position"), "word", "party", "event_time")


def terms(spark: SparkSession, root: str, span=None, among: DataFrame | None = None) -> DataFrame:
    return T.post_terms(common.tagged(spark, root, span, among), read_table(spark, root, "stop_words"))


def post_terms(spark: SparkSession, root: str) -> DataFrame:
    """All terms of labelled posts, entity mentions and content words, duplicates kept."""
    return terms(spark, root).select("msg_id", "word", "party", "event_time")


def window_counts(term_rows: DataFrame, ends=None) -> DataFrame:
    """One-hour counts advancing every five minutes per word and party."""
    c = sliding_count(term_rows, ["word", "party"], "event_time", size_s=HOUR, step_s=FIVE_MINUTES,
                      ends=ends)
    return c.select("word", "party", "window_start", "window_end", "count",
                    epoch_ns(F.col("window_end")).alias("timestamp"))


COUNT_COLUMNS = ["word", "party", "window_start", "window_end", "count", "timestamp"]


def counts_points(counts: DataFrame) -> DataFrame:
    """Term counts as points at message time (the window start); window end stays a field."""
    shaped = counts.select("timestamp", "count", F.struct("word", "party").alias("tags"),
                           F.col("window_start").alias("_message_time"))
    return P.to_points(shaped, message_time="_message_time").select(
        "time", "word", "party", "count", "timestamp", "date")


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    """The word-count job end to end, stored as the word-count measurement."""
    out = work_dir(spark, "term-counts")
    window_counts(terms(spark, root)).write.mode("append").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    P.write_points(counts_points(stored), f"{out}/{P.COUNTS_MEASUREMENT}")
    return stored.select(*COUNT_COLUMNS)


def _start_bounded_counts(spark: SparkSession, root: str, period: timedelta, as_of: str) -> DataFrame:
    """Counts of windows starting in ``(as_of - period, as_of]``.

    A window starting at ``s`` ends at ``s + 1h``, so this asks for window ends in
    ``(as_of - period + 1h, as_of + 1h]`` and only messages that can reach them
    are read.
    """
    lo, hi = reports.period_bounds(as_of, period)
    shift = timedelta(hours=1)
    ends = ((datetime.fromisoformat(lo) + shift).isoformat(sep=" "),
            (datetime.fromisoformat(hi) + shift).isoformat(sep=" "))
    span = ((datetime.fromisoformat(ends[0]) - shift).isoformat(sep=" "), ends[1])
    return window_counts(terms(spark, root, span), ends=ends)


def peak_terms(spark: SparkSession, root: str, period: timedelta = timedelta(hours=24),
               as_of: str = AS_OF) -> DataFrame:
    """Highest one-hour count per word and party among windows starting in the period."""
    return reports.peak_terms(_start_bounded_counts(spark, root, period, as_of), as_of, period)


def rising_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, the 20 terms whose count in the last hour rose most over the hour before."""
    ends = reports.period_bounds(AS_OF, timedelta(hours=1, minutes=5))
    span = (reports.period_bounds(AS_OF, timedelta(hours=3))[0], AS_OF)
    return reports.rising_terms(window_counts(terms(spark, root, span), ends=ends), AS_OF)


def posts_behind_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """For each top term of the last 24 hours, the posts that used it in its busiest hour."""
    day, hour = timedelta(hours=24), F.expr("INTERVAL 1 HOUR")
    out = work_dir(spark, "top-term-posts")
    _start_bounded_counts(spark, root, day, AS_OF).write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    top = reports.busiest_hours(counts, reports.top_terms(reports.peak_terms(counts, AS_OF, day)), AS_OF, day)
    # Windows start in the day before the report and last an hour.
    span = (reports.period_bounds(AS_OF, day)[0], (datetime.fromisoformat(AS_OF) + timedelta(hours=2)).isoformat(sep=" "))
    used = terms(spark, root, span).select("msg_id", "word", "party", "event_time")
    # 20 terms per candidate.
    uses = (used.join(F.broadcast(top), ["party", "word"])
            .filter((F.col("event_time") >= F.col("window_start")) & (F.col("event_time") < F.col("window_start") + hour))
            .groupBy("party", "rank", "word", "window_start", "msg_id").agg(F.count("*").alias("uses")))
    posts = common.posts(spark, root, span).select("msg_id", "title", "url")
    return join_large(uses, posts, "msg_id").select("party", "rank", "word", "window_start", "msg_id", "title", "url", "uses")


def top_terms_24h(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, the 20 terms with the highest one-hour peak in the last 24 hours."""
    return reports.top_terms(peak_terms(spark, root, timedelta(hours=24)))


def top_terms_7d(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, the 20 terms with the highest one-hour peak in the last seven days."""
    return reports.top_terms(peak_terms(spark, root, timedelta(days=7)))


def term_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each top term's share of its candidate's top-20 total (the pie chart)."""
    return reports.term_shares(top_terms_24h(spark, root))


def active_labels(spark: SparkSession, root: str) -> DataFrame:
    """Candidate labels with any term count in the last 24 hours."""
    return reports.active_labels(peak_terms(spark, root, timedelta(hours=24)))


def store_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term counts persisted as the word-count measurement, partitioned by date."""
    out = work_dir(spark, "store-counts")
    P.write_points(counts_points(window_counts(terms(spark, root))), f"{out}/{P.COUNTS_MEASUREMENT}")
    return spark.read.parquet(f"{out}/{P.COUNTS_MEASUREMENT}").select(
        "time", "word", "party", "count", "timestamp", "date")


def counts_lines(points: DataFrame) -> DataFrame:
    return points.select(P.line_protocol(points, P.COUNTS_MEASUREMENT, ["word", "party"],
                                         ["count", "timestamp"]).alias("line"))


def line_protocol_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored word-count measurement exported as line-protocol text files."""
    out = work_dir(spark, "lines-counts")
    P.write_points(counts_points(window_counts(terms(spark, root))), f"{out}/{P.COUNTS_MEASUREMENT}")
    lines = counts_lines(spark.read.parquet(f"{out}/{P.COUNTS_MEASUREMENT}"))
    P.write_lines(lines, f"{out}/lines")
    return lines


def term_messages(counts: DataFrame) -> DataFrame:
    """Term counts as messages keyed by a JSON object of word and party."""
    return counts.select(
        encode([F.col("word"), F.col("party")]).alias("key"),
        encode([F.col("timestamp"), F.col("count"),
                F.struct("word", "party").alias("tags")]).alias("value"),
        F.col("window_start").alias("event_time"))


def encode_term_messages(spark: SparkSession, root: str) -> DataFrame:
    """Term counts published as keyed JSON messages at the window start."""
    return term_messages(window_counts(terms(spark, root)))


# --- the same results in SQL ------------------------------------------------------

TERMS_CTE = VALID_POSTS_CTE + """,
label_calls AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY scored_at DESC, call_id DESC) AS rn
    FROM label_scores)
  WHERE rn = 1
),
classified AS (
  SELECT t.msg_id, t.post_id, t.msg_time,
    substring(coalesce(t.title, '') || chr(10) || ' ' || coalesce(t.selftext, ''), 1, 512) AS text,
    coalesce(list_filter(c.labels, lambda l, i: c.scores[i] > 0.7)[1], 'N/A') AS party
  FROM tracked t JOIN label_calls c USING (msg_id)
  WHERE t.community IS DISTINCT FROM 'AskAnything'
),
labelled AS (SELECT * FROM classified WHERE party <> 'N/A'),
token_lists AS (
  SELECT msg_id, msg_time, party, regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+') AS toks FROM labelled
),
tokens AS (
  SELECT msg_id, msg_time, party, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS position
  FROM token_lists
),
tagged AS (
  SELECT t.*, x.tag FROM tokens t LEFT JOIN pos_lexicon x ON x.word = lower(t.word)
),
nnp AS (
  SELECT *, position - row_number() OVER (PARTITION BY msg_id ORDER BY position) AS grp
  FROM tagged WHERE tag = 'NNP'
),
entities AS (
  SELECT msg_id, CAST(min(position) AS INTEGER) AS start, string_agg(word, ' ' ORDER BY position) AS word,
         any_value(party) AS party, any_value(msg_time) AS event_time
  FROM nnp GROUP BY msg_id, grp
),
contents AS (
  SELECT msg_id, CAST(position AS INTEGER) AS position, word, party, msg_time AS event_time
  FROM tagged
  WHERE (tag LIKE 'NN%' OR tag LIKE 'VB%')
    AND lower(word) NOT IN (SELECT lower(word) FROM stop_words)
),
all_terms AS (
  SELECT msg_id, word, party, event_time FROM entities
  UNION ALL
  SELECT msg_id, word, party, event_time FROM contents
),
counted AS (
  SELECT word, party, floor(epoch_us(event_time) / 300000000) - r.k AS start_pane, count(*) AS count
  FROM all_terms, range(0, 12) r(k)
  GROUP BY word, party, start_pane
),
counts AS (
  SELECT word, party,
         make_timestamp(CAST(start_pane * 300000000 AS BIGINT)) AS window_start,
         make_timestamp(CAST((start_pane + 12) * 300000000 AS BIGINT)) AS window_end,
         count, CAST((start_pane + 12) * 300000000000 AS BIGINT) AS timestamp
  FROM counted
)
"""

CLASSIFY_POSTS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, post_id, msg_time, text, party FROM classified"
LABELLED_POSTS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, msg_time, text, party FROM labelled"
TAG_TOKENS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, CAST(position AS INTEGER) AS position, word, tag FROM tagged"
ENTITY_TERMS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, start, word, party, event_time FROM entities"
CONTENT_TERMS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, position, word, party, event_time FROM contents"
POST_TERMS_SQL = "WITH " + TERMS_CTE + "SELECT msg_id, word, party, event_time FROM all_terms"
TERM_COUNTS_SQL = "WITH " + TERMS_CTE + \
    "SELECT word, party, window_start, window_end, count, timestamp FROM counts"


def _peaks_sql(period: str) -> str:
    return "WITH " + TERMS_CTE + f""",
peaks AS (
  SELECT word, party, max(count) AS max FROM counts
  WHERE window_start > TIMESTAMP '2026-11-04 00:00:00' - INTERVAL {period}
    AND window_start <= TIMESTAMP '2026-11-04 00:00:00' AND party <> 'N/A'
  GROUP BY word, party
),
top AS (
  SELECT party, CAST(row_number() OVER (PARTITION BY party ORDER BY max DESC, word) AS INTEGER) AS rank,
         word, max FROM peaks
  QUALIFY rank <= 20
)
"""


PEAK_TERMS_SQL = _peaks_sql("24 HOUR") + "SELECT word, party, max FROM peaks"
TOP_TERMS_24H_SQL = _peaks_sql("24 HOUR") + "SELECT party, rank, word, max FROM top"
TOP_TERMS_7D_SQL = _peaks_sql("7 DAY") + "SELECT party, rank, word, max FROM top"
TERM_SHARES_SQL = _peaks_sql("24 HOUR") + \
    "SELECT party, word, max, max / sum(max) OVER (PARTITION BY party) AS share FROM top"
ACTIVE_LABELS_SQL = _peaks_sql("24 HOUR") + "SELECT DISTINCT party FROM peaks"
RISING_TERMS_SQL = "WITH " + TERMS_CTE + """,
hours AS (
  SELECT party, word, coalesce(sum(count) FILTER (window_end = TIMESTAMP '2026-11-04 00:00:00'), 0) AS latest,
         coalesce(sum(count) FILTER (window_end = TIMESTAMP '2026-11-03 23:00:00'), 0) AS previous
  FROM counts GROUP BY party, word
)
SELECT party, CAST(row_number() OVER (PARTITION BY party ORDER BY latest - previous DESC, word) AS INTEGER) AS rank,
       word, CAST(latest AS BIGINT) AS latest, CAST(previous AS BIGINT) AS previous, CAST(latest - previous AS BIGINT) AS rise
FROM hours WHERE latest > previous QUALIFY rank <= 20
"""
POSTS_BEHIND_TOP_TERMS_SQL = _peaks_sql("24 HOUR") + """,
busiest AS (
  SELECT t.party, t.rank, t.word, c.window_start FROM top t JOIN counts c USING (party, word)
  WHERE c.window_start > TIMESTAMP '2026-11-03 00:00:00' AND c.window_start <= TIMESTAMP '2026-11-04 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY t.party, t.word ORDER BY c.count DESC, c.window_start) = 1
)
SELECT b.party, b.rank, b.word, b.window_start, p.msg_id, p.title, p.url, count(*) AS uses
FROM busiest b JOIN all_terms a ON a.party = b.party AND a.word = b.word
  AND a.event_time >= b.window_start AND a.event_time < b.window_start + INTERVAL 1 HOUR
JOIN posts p ON p.msg_id = a.msg_id
GROUP BY ALL
"""
STORE_TERM_COUNTS_SQL = "WITH " + TERMS_CTE + """
SELECT window_start AS time, word, party, count, timestamp, CAST(window_start AS DATE) AS date FROM counts
"""


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per candidate, the 20 most mentioned terms over the whole period, from bounded summaries."""
    return reports.approx_top_terms(terms(spark, root))
