"""Keyed JSON messages, the exchange format between jobs.

A message is ``(key, value, event_time)``: a string key, a JSON object as the
value and the event time of the record. Written as a table, the same shape is
what a Kafka sink expects (``key``, ``value``, ``timestamp``) where one is
installed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_NULLS = {"ignoreNullFields": "false"}


def encode(columns: list[str | Column]) -> Column:
    """JSON object of the given columns; nulls are written as null, not left out."""
    return F.to_json(F.struct(*columns), _KEEP_NULLS)


def decode(messages: DataFrame, schema: T.StructType, value_col: str = "value") -> DataFrame:
    """Parse the value of each message against a declared schema."""
    return messages.withColumn("_r", F.from_json(F.col(value_col), schema)).select("*", "_r.*").drop("_r")
