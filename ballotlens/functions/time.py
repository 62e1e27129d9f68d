"""Epoch conversions between nanoseconds and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ns(ts: Column) -> Column:
    """Timestamp to epoch nanoseconds, in long arithmetic."""
    return F.unix_micros(ts) * F.lit(1000)


def from_epoch_ns(ns: Column) -> Column:
    """Epoch nanoseconds to a timestamp (sub-microsecond digits dropped)."""
    return F.timestamp_micros(F.call_function("div", ns - F.pmod(ns, F.lit(1000)), F.lit(1000)))


def whole_milliseconds(seconds: Column) -> Column:
    """Epoch seconds with a fraction as a timestamp, cut to whole milliseconds towards zero."""
    return F.timestamp_millis((seconds * 1000).cast("long"))
