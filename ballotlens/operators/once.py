"""Evaluating costly expressions once per row.

Catalyst pushes a filter below the projection that computes its condition and
substitutes the expression, so a parse that feeds both a validity test and the
output columns would run twice per row. Passing the row through a one-element
``inline`` makes the computed columns outputs of a generator, which a filter
cannot be pushed below, so the parse runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, **computed) -> DataFrame:
    """``df`` with the named columns added, each evaluated once per row."""
    fields = [F.col(c) for c in df.columns] + [expr.alias(name) for name, expr in computed.items()]
    return df.select(F.inline(F.array(F.struct(*fields))))
