"""Dashboard questions over stored rolling means and term counts.

Every report takes an explicit ``as_of`` instead of the wall clock and keeps
points with ``as_of - period < time <= as_of``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions.labels import NO_LABEL

TOP_K = 20


def period_bounds(as_of: str | datetime, period: timedelta) -> tuple[str, str]:
    """``(as_of - period, as_of)`` as timestamp strings."""
    end = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    start = end - period
    return start.isoformat(sep=" "), end.isoformat(sep=" ")


def lookback(df: DataFrame, time_col: str, as_of, period: timedelta) -> DataFrame:
    lo, hi = period_bounds(as_of, period)
    return df.filter((F.col(time_col) > F.lit(lo).cast("timestamp"))
                     & (F.col(time_col) <= F.lit(hi).cast("timestamp")))


def trend(means: DataFrame, as_of, period: timedelta) -> DataFrame:
    """Rolling means whose window ended in the period, ordered by time then metric."""
    return (lookback(means, "window_end", as_of, period)
            .select(F.col("window_end").alias("time"), "metric", "average_1h")
            .orderBy("time", "metric"))


def peak_terms(counts: DataFrame, as_of, period: timedelta) -> DataFrame:
    """Highest window count per word and party, windows starting in the period."""
    return (lookback(counts, "window_start", as_of, period)
            .filter(F.col("party") != F.lit(NO_LABEL))
            .groupBy("word", "party").agg(F.max("count").alias("max")))


def top_terms(peaks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per party, the ``k`` words with the highest peak, ties by word.

    The rank filter plans as a window group limit, so each task keeps only its
    local top ``k`` per party before the shuffle: a party with millions of words
    sends ``k`` rows per task, not its whole vocabulary.
    """
    w = Window.partitionBy("party").orderBy(F.col("max").desc(), F.col("word").asc())
    return (peaks.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("party", F.col("rank").cast("int").alias("rank"), "word", "max"))


def rising_terms(counts: DataFrame, as_of, k: int = TOP_K) -> DataFrame:
    """Per party, the ``k`` words whose count in the hour to ``as_of`` rose most over the hour before."""
    at = lambda hours: F.col("window_end") == F.lit(period_bounds(as_of, timedelta(hours=hours))[0]).cast("timestamp")
    total = lambda hours: F.coalesce(F.sum(F.when(at(hours), F.col("count"))), F.lit(0))
    found = (counts.filter(at(0) | at(1)).groupBy("party", "word").agg(total(0).alias("latest"), total(1).alias("previous"))
             .withColumn("rise", F.col("latest") - F.col("previous")).filter(F.col("rise") > 0))
    rank = F.row_number().over(Window.partitionBy("party").orderBy(F.desc("rise"), "word"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("party", "rank", "word", "latest", "previous", "rise")


def busiest_hours(counts: DataFrame, top: DataFrame, as_of, period: timedelta) -> DataFrame:
    """The top terms with the start of the window in which each was counted most, the earliest of equals."""
    busiest = F.max_by("window_start", F.struct("count", -F.unix_micros("window_start")))
    hours = (lookback(counts, "window_start", as_of, period).join(top.select("party", "word"), ["party", "word"], "left_semi")
             .groupBy("party", "word").agg(busiest.alias("window_start")))
    return top.select("party", "rank", "word").join(hours, ["party", "word"])


def term_shares(top: DataFrame) -> DataFrame:
    """Each top term's share of its party's top-k total."""
    w = Window.partitionBy("party")
    return top.select("party", "word", "max",
                      (F.col("max") / F.sum("max").over(w)).alias("share"))


def active_labels(peaks: DataFrame) -> DataFrame:
    """Parties with any term count in the period."""
    return peaks.select("party").filter(F.col("party") != F.lit(NO_LABEL)).distinct()


def dashboard(means: DataFrame, counts: DataFrame, as_of, periods: dict[str, timedelta], k: int = TOP_K) -> DataFrame:
    """All charts from points of the two measurements: the trends and the top terms of every period."""
    trends, tops = [], []
    for name, period in periods.items():
        trends.append(lookback(means, "time", as_of, period).select(F.lit(name).alias("period"), "metric", "time", "average_1h"))
        peaks = peak_terms(counts.withColumnRenamed("time", "window_start"), as_of, period)
        tops.append(top_terms(peaks, k).withColumn("period", F.lit(name)))
    in_time = Window.partitionBy("period", "metric").orderBy("time")
    trend_rows = reduce(DataFrame.unionByName, trends).select(
        "period", F.lit("trend").alias("chart"), F.col("metric").alias("series"), F.row_number().over(in_time).alias("position"),
        "time", F.lit(None).cast("string").alias("word"), F.col("average_1h").alias("value"))
    term_rows = reduce(DataFrame.unionByName, tops).select(
        "period", F.lit("terms").alias("chart"), F.col("party").alias("series"), F.col("rank").alias("position"),
        F.lit(None).cast("timestamp").alias("time"), "word", F.col("max").cast("double").alias("value"))
    return trend_rows.unionByName(term_rows)


def approx_top_terms(terms: DataFrame, top: int = 20, tracked: int = 16_384) -> DataFrame:
    """Per party, up to ``top`` words ranked by estimated count (ties by word), in bounded memory.

    With ``tracked`` words held per party, an estimate is off by less than 0.001 of the party's terms.
    """
    found = terms.groupBy("party").agg(F.expr(f"approx_top_k(word, {5 * top}, {tracked})").alias("words"))
    w = Window.partitionBy("party").orderBy(F.desc("estimate"), "word")
    return (found.select("party", F.explode("words").alias("w"))
            .select("party", F.col("w.item").alias("word"), F.col("w.count").cast("long").alias("estimate"))
            .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("party", "rank", "word", "estimate"))
