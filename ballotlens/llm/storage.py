"""Intermediate tables and per-partition sums shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: a later stage, or a task repeated after a lost executor, reads
    the files instead of computing the rows again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Large intermediate tables of one operator, removed once its result is written."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, []

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = work_dir(self.spark, name)
        self.paths.append(path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the folders that this object wrote."""
        for path in self.paths:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = []


def summed(df: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum over all rows of a vector of ``size`` numbers.

    ``add`` adds one batch to the vector of its partition. Spark adds up the vectors by
    index, so the driver receives at most ``size`` numbers, however many rows there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            add(batch, total)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    rows = df.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = rows.toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


def annotated(docs: DataFrame, text: str, keep: list[str], fields: str,
              describe: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Columns ``keep`` of every row, in a struct ``row``, with ``fields`` made from its text.

    ``describe`` gets the texts of a batch and returns one array per field. No row is
    shuffled. The struct keeps columns of the input apart from fields of the same name.
    A text that is kept travels once.
    """
    kept_text = keep.index(text) if text in keep and docs.schema[text].dataType.typeName() == "string" else None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = describe(batch.column(1) if kept_text is None else batch.column(0).field(kept_text))
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["row", *names])

    narrow = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"),
                         *([docs[text].cast("string").alias("text")] if kept_text is None else []))
    row_type = narrow.schema["row"].dataType.simpleString()
    names = [f.split()[0] for f in fields.split(", ")]
    return narrow.mapInArrow(add, f"row {row_type}, {fields}")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
