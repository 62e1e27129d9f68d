"""Replaying a landed table as a file stream, in arrival order.

A landed topic table can be re-read as a stream: its rows are cut into slices
of similar size by arrival time and each slice is written as its own folder of
files, one after another, so a file-stream source that takes one slice per trigger
sees the messages in arrival order. Rows with equal arrival times always share
a slice. This is how a job is backfilled or rerun through its streaming code
path, and how the streaming jobs are exercised without a broker.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.operators.ingest import arrival_blocks

# Rows of one slice, which one trigger handles, and of one of its files, which one task writes.
SLICE_ROWS = 20_000_000
FILE_ROWS = 500_000


class Replay:
    """A table to be landed under ``path`` slice by slice, and the stream that reads it.

    There are at least ``least`` slices, and more for a large table. The bounds of the slices
    are fixed here, so landing can be split over several calls (for example to stop and
    restart a stream in between) without losing or repeating a row, even if the table grows.
    """

    def __init__(self, rows: DataFrame, path: str, order_col: str = "landed_at", least: int = 8) -> None:
        n = rows.count()
        self.rows, self.path = rows, path
        self.slices = max(least, ceil(n / SLICE_ROWS))
        self.files = max(1, ceil(n / self.slices / FILE_ROWS))
        self.sliced = arrival_blocks(rows, order_col, self.slices)

    def land(self, first: int = 0, last: int | None = None) -> None:
        """Write the slices ``first .. last-1``, each to its own numbered folder, in order."""
        last = self.slices if last is None else last
        wanted = self.sliced.filter((F.col("_blk") >= first) & (F.col("_blk") < last)).persist()
        try:
            for k in range(first, last):
                rows = wanted.filter(F.col("_blk") == k).drop("_blk")
                # Not coalesced: one task would then read and slice the whole table.
                rows.repartition(self.files).write.mode("overwrite").parquet(f"{self.path}/slice={k:05d}")
        finally:
            wanted.unpersist()

    def stream(self) -> DataFrame:
        """The landed rows as a stream, one slice per trigger."""
        return file_stream(self.rows.sparkSession, self.path, self.rows.schema, self.files)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first, a few files per trigger."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))
