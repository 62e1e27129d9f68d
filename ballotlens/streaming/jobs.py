"""The jobs as Structured Streaming queries over a stream of landed messages.

Every query keeps its progress in its own checkpoint folder and can be stopped
and restarted from it. Repeated deliveries are removed with keyed state (the
message id), so a delivery that repeats in a later trigger counts once.

* Ingest appends new posts and quarantined messages per trigger; a replayed
  trigger finds its rows already stored and appends nothing.
* Rolling means and term counts close each window exactly when a row with an
  event time at least one minute past its end has been processed. Each trigger
  stores the pane totals of open windows and the latest event time, and emits the
  windows that it closed from them with the batch sliding-window plan. Lateness is
  judged per window: a late row still counts in windows that close later, and never
  in a window already emitted. Replaying a trigger rewrites the same folders. (Spark's built-in
  streaming window would hold 1,440 state rows per observation for the one-day
  mean, and since Spark 3.4 it admits rows of the trigger after the closing one
  into a closed window.)
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions.time import epoch_ns
from ballotlens.operators import filters, ingest
from ballotlens.operators.classify import with_labels
from ballotlens.operators.replies import observations, score_posts, with_scores
from ballotlens.operators.terms import post_terms, with_tags
from ballotlens.operators.windows import means_of, pane_index, panes, windows_from_panes
from ballotlens.sources.messages import encode
from ballotlens.sources.tables import join_large
from ballotlens.streaming.sinks import TriggerTable, append_unseen, read_if_exists, write_trigger

GRACE_S = 60


def _run(*queries) -> None:
    """Wait for all queries to end, then report the first failure."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            failures.append(failure)
    if failures:
        raise failures[0]


def unique_posts(stream: DataFrame) -> DataFrame:
    """Typed posts from a message stream, each message id once across triggers."""
    unique = stream.select("msg_id", "payload", "msg_time", "landed_at").dropDuplicates(["msg_id"])
    return ingest.parse_posts(unique)


# --- ingest --------------------------------------------------------------------------


def ingest_stream(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Landed messages to the posts table (by date) and the quarantine, until caught up."""
    def each(batch: DataFrame, batch_id: int) -> None:
        unique = batch.dropDuplicates(["msg_id"]).persist()
        posts = ingest.parse_posts(unique).withColumn("date", F.to_date("msg_time"))
        append_unseen(posts, f"{out}/posts", ["date", "msg_id"], ["date"])
        append_unseen(ingest.quarantine_payloads(unique), f"{out}/quarantine", ["msg_id"])
        unique.unpersist()

    q = (messages.writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


# --- term counts -----------------------------------------------------------------------


def term_stream(stream: DataFrame, communities: DataFrame, label_calls: DataFrame,
                lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Terms of labelled posts from a message stream (stream-static joins only).

    ``label_calls`` holds the label model's latest call per message.
    """
    posts = filters.drop_community(filters.tracked(unique_posts(stream), communities))
    labelled = (with_labels(posts, label_calls).filter(F.col("party") != "N/A")
                .select("msg_id", "msg_time", "text", "party"))
    return post_terms(with_tags(labelled, lexicon), stop_words)


def term_counts_stream(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                       communities: DataFrame, label_calls: DataFrame, lexicon: DataFrame,
                       stop_words: DataFrame) -> None:
    """Run the word-count stream until caught up.

    Each trigger writes the one-hour, five-minute counts that closed in it, and
    publishes them as messages keyed by word and party.
    """
    terms = term_stream(messages, communities, label_calls, lexicon, stop_words)
    windows = OpenWindows(spark, f"{checkpoint}/windows", ["word", "party"], 3_600, 300)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        closing = windows.closing(batch, batch_id)
        if closing is not None:
            counts = closing.select("word", "party", "window_start", "window_end",
                                    F.col("_c").cast("long").alias("count"),
                                    epoch_ns(F.col("window_end")).alias("timestamp")).persist()
            write_trigger(counts, f"{out}/counts", batch_id)
            messages = counts.select(
                encode([F.col("word"), F.col("party")]).alias("key"),
                encode([F.col("timestamp"), F.col("count"),
                        F.struct("word", "party").alias("tags")]).alias("value"),
                F.col("window_start").alias("event_time"))
            write_trigger(messages, f"{out}/messages", batch_id)
            counts.unpersist()
        batch.unpersist()

    q = (terms.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/query")
         .trigger(availableNow=True).start())
    _run(q)


# --- rolling means -----------------------------------------------------------------------


def observation_stream(stream: DataFrame, communities: DataFrame, calls: DataFrame) -> DataFrame:
    """Confident observations of tracked, scored posts from a message stream.

    ``calls`` holds the latest usable sentiment-model call of each message.
    """
    tracked = filters.tracked(unique_posts(stream), communities)
    return observations(with_scores(tracked, calls))


class OpenWindows:
    """The state of a sliding window over a stream: what windows that are still open hold so far.

    Each trigger adds its rows to the pane totals that the trigger before left, and drops panes
    that only closed windows cover. So the state follows the windows that are open, not the
    length of the stream. Repeating a trigger starts from the same version and ends in the same.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], size_s: int, step_s: int,
                 value_col: str | None = None, grace_s: int = GRACE_S) -> None:
        self.keys, self.size_s, self.step_s, self.value_col, self.grace_s = keys, size_s, step_s, value_col, grace_s
        self.panes, self.marks = TriggerTable(spark, f"{path}/panes"), TriggerTable(spark, f"{path}/marks")

    def _closed(self, latest: datetime | None) -> Column | None:
        """Windows that end by this time are closed once a row of the time ``latest`` was seen."""
        return None if latest is None else F.lit(latest) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(self.grace_s))

    def closing(self, rows: DataFrame, batch_id: int, time_col: str = "event_time") -> DataFrame | None:
        """Add the rows of one trigger and return the totals of the windows that it closes.

        A window closes when a row at least the grace period past its end was seen, and is
        returned once; None if no window closes. A late row still counts in windows that close
        later. Totals are ``_c`` (rows) and, with a value column, ``_s`` (their sum).
        """
        mark = rows.agg(F.max(time_col).alias("latest"))
        earlier = self.marks.before(batch_id)
        last = None if earlier is None else earlier.first()["latest"]
        mark = mark if earlier is None else mark.unionByName(earlier).agg(F.max("latest").alias("latest"))
        latest = self.marks.replace(mark, batch_id).first()["latest"]
        since, until = self._closed(last), self._closed(latest)

        totals, held = panes(rows, self.keys, time_col, self.step_s, self.value_col), self.panes.before(batch_id)
        if held is not None:
            totals = totals.unionByName(held).groupBy(*self.keys, "_p").agg(
                *[F.sum(c).alias(c) for c in totals.columns if c not in (*self.keys, "_p")])
        if since is not None:
            totals = totals.filter(F.col("_p") > pane_index(since, self.step_s) - self.size_s // self.step_s)
        totals = self.panes.replace(totals, batch_id)
        if latest is None or latest == last:
            return None
        reached = totals.filter(F.col("_p") <= pane_index(until, self.step_s))
        windows = windows_from_panes(reached, self.keys, self.size_s, self.step_s).filter(F.col("window_end") <= until)
        return windows if since is None else windows.filter(F.col("window_end") > since)


def rolling_means_stream(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                         communities: DataFrame, calls: DataFrame) -> None:
    """Run the rolling-means stream until caught up; closed windows go to ``out``."""
    obs = observation_stream(messages, communities, calls).withColumnRenamed("name", "metric")
    windows = OpenWindows(spark, f"{checkpoint}/windows", ["metric"], 86_400, 60, "value")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        closing = windows.closing(batch, batch_id)
        if closing is not None:
            write_trigger(means_of(closing, ["metric"]).select(
                "metric", "window_start", "window_end", F.col("mean").alias("average_1h"), "n_obs",
                epoch_ns(F.col("window_end")).alias("timestamp")), out, batch_id)
        batch.unpersist()

    q = (obs.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/query")
         .trigger(availableNow=True).start())
    _run(q)


# --- scoring ---------------------------------------------------------------------------


def score_stream(spark: SparkSession, stream: DataFrame, communities: DataFrame, candidates,
                 client_factory, out: str, checkpoint: str) -> None:
    """Call the sentiment model for each new tracked post and append scored posts.

    Each trigger first stores all answers, failed calls included, in a folder named
    by its id, and everything after reads that folder. So no post is asked twice
    in a trigger, and a replayed trigger asks only about posts it has no answer
    for. Posts whose call failed wait in a table of their own and are asked again
    with the next trigger.
    """
    from ballotlens.operators.models import call_model, prompt
    from ballotlens.operators.replies import parse_replies, quarantine_replies

    def each(batch: DataFrame, batch_id: int) -> None:
        posts = filters.tracked(ingest.parse_posts(batch.dropDuplicates(["msg_id"])), communities).persist()
        waiting, answered = read_if_exists(spark, f"{out}/waiting"), read_if_exists(spark, f"{out}/replies")
        if waiting is not None:
            for done, key in (("scored", "msg_id"), ("quarantine", "call_id")):
                settled = read_if_exists(spark, f"{out}/{done}")
                if settled is not None:
                    waiting = join_large(waiting, settled.select(F.col(key).alias("msg_id")), "msg_id", "left_anti")
            posts = posts.unionByName(waiting.select(*posts.columns)).dropDuplicates(["msg_id"]).persist()
        todo = posts if answered is None else join_large(posts, answered.select("msg_id"), "msg_id", "left_anti")
        folder = f"{out}/answers/batch={batch_id:08d}"
        earlier = read_if_exists(spark, folder)
        if earlier is not None:
            todo = todo.join(earlier.select("msg_id"), "msg_id", "left_anti")
        prompts = todo.select("msg_id", prompt(F.col("title"), candidates).alias("prompt"))
        call_model(prompts, client_factory).withColumn("requested_at", F.current_timestamp()).write.mode("append").parquet(folder)
        answers = spark.read.parquet(folder)
        append_unseen(posts.join(answers.filter("reply is null").select("msg_id"), "msg_id", "left_semi"),
                      f"{out}/waiting", ["msg_id"])
        append_unseen(answers.filter("reply is not null"), f"{out}/replies", ["msg_id"])
        replies = join_large(spark.read.parquet(f"{out}/replies"), posts.select("msg_id"), "msg_id", "left_semi") \
            .select(F.col("msg_id").alias("call_id"), "msg_id", "requested_at", "reply")
        append_unseen(quarantine_replies(replies), f"{out}/quarantine", ["call_id"])
        scored = score_posts(posts, parse_replies(replies))
        append_unseen(scored, f"{out}/scored", ["msg_id"])
        posts.unpersist()

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)


# --- fan-out ---------------------------------------------------------------------------


def fan_out(messages: DataFrame, out: str, checkpoint: str, communities: DataFrame,
            calls: DataFrame, label_calls: DataFrame) -> None:
    """One message stream to three independent sinks, each with its own checkpoint.

    Scored posts, classified posts and raw-archive points are separate queries:
    a failing sink stops only its own query and neither repeats nor loses rows
    in the others.
    """
    def scored_sink(batch: DataFrame, batch_id: int) -> None:
        posts = filters.tracked(ingest.parse_posts(batch.dropDuplicates(["msg_id"])), communities)
        append_unseen(with_scores(posts, calls), f"{out}/scored", ["msg_id"])

    def classified_sink(batch: DataFrame, batch_id: int) -> None:
        posts = filters.drop_community(
            filters.tracked(ingest.parse_posts(batch.dropDuplicates(["msg_id"])), communities))
        rows = with_labels(posts, label_calls).select("msg_id", "post_id", "msg_time", "text", "labels",
                                                      "scores", "party")
        append_unseen(rows, f"{out}/classified", ["msg_id"])

    def archive_sink(batch: DataFrame, batch_id: int) -> None:
        posts = ingest.parse_posts(batch.dropDuplicates(["msg_id"]))
        pts = posts.select("msg_id", F.col("msg_time").alias("time"), "title", "author", "url",
                           "created_utc", "score", F.col("post_id").alias("id"),
                           F.col("community").alias("subreddit"), "selftext",
                           F.to_date("msg_time").alias("date"))
        append_unseen(pts, f"{out}/archive", ["date", "msg_id"], ["date"])

    queries = []
    for name, fn in (("scored", scored_sink), ("classified", classified_sink), ("archive", archive_sink)):
        queries.append(messages.writeStream.foreachBatch(fn)
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .trigger(availableNow=True).start())
    _run(*queries)


__all__ = ["ingest_stream", "term_counts_stream", "rolling_means_stream", "fan_out",
           "OpenWindows", "score_stream", "term_stream", "observation_stream",
           "read_if_exists"]
