"""Event-time sliding windows in batch.

Windows are half-open ``[start, end)``, aligned to the Unix epoch in UTC, and a
window with no rows produces no output. ``size`` must be a multiple of ``step``;
with ``n = size / step`` every row lies in ``n`` windows.

Both operators first aggregate raw rows into panes of one ``step``
(map-side partial aggregation, so the raw rows are read once and never
multiplied). What happens next depends on ``n``:

* Small ``n`` (the one-hour, five-minute count has 12): each pane is exploded into
  the ``n`` windows that contain it and summed again.
* Large ``n`` (the one-day, one-minute mean has 1,440): exploding would multiply
  the panes 1,440 times. Instead panes are grouped in blocks of ``n`` panes.
  A window ending at pane index ``e = n*b + r`` (``0 <= r < n``) covers the panes
  of block ``b-1`` at offsets ``>= r`` and the panes of block ``b`` at offsets
  ``< r``: a running sum from the front of block ``b`` plus one from the back of
  block ``b-1``. Both are running sums over the same partitions, one in rising and
  one in falling order of the offset, so their cost is linear. A block holds at
  most ``3n`` rows whatever the data volume, so no task sees more than a few
  thousand rows per key and block.

Nothing is ever subtracted from a sum, so doubles serve for values of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
# Above this many windows per row, sliding sums use running sums over blocks.
EXPLODE_LIMIT = 64


def _check(size_s: int, step_s: int) -> int:
    if step_s <= 0 or size_s <= 0 or size_s % step_s:
        raise ValueError("window size must be a positive multiple of the step")
    return size_s // step_s


def pane_index(ts: Column, step_s: int) -> Column:
    """floor(epoch / step) in exact long arithmetic."""
    us = F.unix_micros(ts)
    d = F.lit(step_s * MICROS)
    return ((us - F.pmod(us, d)) / d).cast("long")


def _index_time(idx: Column, step_s: int) -> Column:
    return F.timestamp_micros(idx * F.lit(step_s * MICROS))


def _prefilter(df: DataFrame, time_col: str, size_s: int, ends) -> DataFrame:
    """Keep only rows that can reach a window ending in ``(lo, hi]``."""
    if ends is None:
        return df
    lo, hi = ends
    lo_t = F.lit(lo).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(size_s))
    return df.filter((F.col(time_col) >= lo_t) & (F.col(time_col) < F.lit(hi).cast("timestamp")))


def _postfilter(df: DataFrame, ends) -> DataFrame:
    if ends is None:
        return df
    lo, hi = ends
    return df.filter((F.col("window_end") > F.lit(lo).cast("timestamp"))
                     & (F.col("window_end") <= F.lit(hi).cast("timestamp")))


def panes(df: DataFrame, keys: list[str], time_col: str, step_s: int,
          value_col: str | None = None) -> DataFrame:
    """Per key and pane: ``_s`` (sum of value) and ``_c`` (row count)."""
    aggs = [F.count(F.col(value_col) if value_col else F.lit(1)).alias("_c")]
    if value_col:
        aggs.append(F.sum(F.col(value_col).cast("double")).alias("_s"))
    return (df.withColumn("_p", pane_index(F.col(time_col), step_s))
            .groupBy(*keys, "_p").agg(*aggs))


def _block_running(p: DataFrame, keys: list[str], n: int, with_sum: bool) -> DataFrame:
    """Windows from pane totals by running sums within blocks of ``n`` panes.

    Returns keys, ``_e`` (window end as a pane index), ``_c`` and, with sums, ``_s``.
    """
    blk = F.floor(F.col("_p") / F.lit(n)).cast("long")
    off = (F.col("_p") - blk * F.lit(n)).cast("int")

    totals = ["_c", "_s"] if with_sum else ["_c"]
    here = [F.col(c).alias(f"{c}_in") for c in totals]
    gone = [F.col(c).alias(f"{c}_out") for c in totals]
    none = [F.lit(0).cast("long" if c == "_c" else "double") for c in totals]
    changes = F.array(
        # The pane enters the windows of its own block ...
        F.struct(blk.alias("blk"), (off + 1).alias("pos"), *here, *[z.alias(f"{c}_out") for z, c in zip(none, totals)]),
        # ... and leaves those of the next block, which begin with all of this one.
        F.struct((blk + 1).alias("blk"), (off + 1).alias("pos"), *[z.alias(f"{c}_in") for z, c in zip(none, totals)], *gone),
        F.struct((blk + 1).alias("blk"), F.lit(0).alias("pos"), *[z.alias(f"{c}_in") for z, c in zip(none, totals)],
                 *[z.alias(f"{c}_out") for z, c in zip(none, totals)]),
    )
    exploded = p.select(*keys, F.explode(changes).alias("_x")).select(*keys, "_x.*")
    w = Window.partitionBy(*keys, "blk").orderBy("pos")
    so_far = w.rangeBetween(Window.unboundedPreceding, 0)
    # Positions ahead, as those already passed on the way back: such a frame only grows, and none is summed anew.
    ahead = Window.partitionBy(*keys, "blk").orderBy(F.desc("pos")).rangeBetween(Window.unboundedPreceding, -1)
    running = exploded.select(
        *keys, "blk", "pos",
        *[(F.coalesce(F.sum(f"{c}_in").over(so_far), z) + F.coalesce(F.sum(f"{c}_out").over(ahead), z)).alias(c)
          for z, c in zip(none, totals)],
        F.lead("pos", 1, n).over(w).alias("_next"),
    ).filter(F.col("pos") < n)
    live = running.filter((F.col("_c") > 0) & (F.col("_next") > F.col("pos")))
    spread = live.select(
        *keys, "blk", "_c", *(["_s"] if with_sum else []),
        F.explode(F.sequence(F.col("pos"), F.col("_next") - 1)).alias("_r"),
    )
    return spread.select(
        *keys, "_c", *(["_s"] if with_sum else []),
        (F.col("blk") * F.lit(n) + F.col("_r").cast("long")).alias("_e"),
    )


def windows_from_panes(p: DataFrame, keys: list[str], size_s: int, step_s: int, ends=None) -> DataFrame:
    """Sliding-window totals from pane totals (``_p``, ``_c`` and optionally ``_s``).

    Output: keys, ``window_start``, ``window_end``, ``_c`` and, with sums, ``_s``.
    The pane table may hold several rows per key and pane (for example one per
    micro-batch); they simply add up.
    """
    n = _check(size_s, step_s)
    with_sum = "_s" in p.columns
    sums = ["_s"] if with_sum else []
    if n <= EXPLODE_LIMIT:
        w = (p.select(*keys, *sums, "_c",
                      F.explode(F.sequence(F.col("_p") + 1, F.col("_p") + n)).alias("_e"))
             .groupBy(*keys, "_e").agg(*[F.sum(c).alias(c) for c in sums + ["_c"]]))
    else:
        w = _block_running(p, keys, n, with_sum=with_sum)
    out = w.select(
        *keys,
        (_index_time(F.col("_e"), step_s)
         - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(size_s))).alias("window_start"),
        _index_time(F.col("_e"), step_s).alias("window_end"),
        *sums, "_c",
    )
    return _postfilter(out, ends)


def sliding_mean(df: DataFrame, keys: list[str], time_col: str, value_col: str,
                 size_s: int = 86_400, step_s: int = 60, ends=None) -> DataFrame:
    """Unweighted mean and count of ``value_col`` per key and sliding window.

    Output: keys, ``window_start``, ``window_end``, ``mean``, ``n_obs``.
    ``ends=(lo, hi)`` restricts the output to windows with ``lo < end <= hi`` and
    prunes input rows that cannot reach them before any aggregation.
    """
    _check(size_s, step_s)
    src = _prefilter(df, time_col, size_s, ends)
    p = panes(src, keys, time_col, step_s, value_col)
    return means_of(windows_from_panes(p, keys, size_s, step_s, ends), keys)


def means_of(w: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and count columns from window totals."""
    return w.select(*keys, "window_start", "window_end",
                    (F.col("_s").cast("double") / F.col("_c")).alias("mean"),
                    F.col("_c").cast("long").alias("n_obs"))


def sliding_count(df: DataFrame, keys: list[str], time_col: str,
                  size_s: int = 3_600, step_s: int = 300, ends=None) -> DataFrame:
    """Row count per key and sliding window.

    Output: keys, ``window_start``, ``window_end``, ``count``.
    """
    _check(size_s, step_s)
    src = _prefilter(df, time_col, size_s, ends)
    p = panes(src, keys, time_col, step_s)
    w = windows_from_panes(p, keys, size_s, step_s, ends)
    return w.select(*keys, "window_start", "window_end", F.col("_c").cast("long").alias("count"))
