"""Idempotent micro-batch sinks.

A micro-batch can be replayed after a failure. These sinks make replays
harmless: rows whose key is already stored are not written again, and
per-trigger outputs are written to folders named by the trigger id and
overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ballotlens.sources.tables import join_large

# Above this many partition values in one trigger, the stored side is not pre-pruned.
MAX_PARTITIONS = 10_000


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_unseen(batch: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``batch`` whose key is not stored yet.

    For a partitioned table the stored side is first restricted to the
    partition values present in the batch (a bounded list: one trigger spans
    few dates), so the anti join reads only the partitions the batch touches.
    """
    unique = batch.dropDuplicates(keys).persist()
    fresh = unique
    stored = read_if_exists(batch.sparkSession, path)
    if stored is not None:
        if partition_by:
            touched = [r[0] for r in unique.select(partition_by[0]).distinct().limit(MAX_PARTITIONS + 1).collect()]
            if len(touched) <= MAX_PARTITIONS:
                stored = stored.filter(F.col(partition_by[0]).isin(touched))
        fresh = join_large(fresh, stored.select(*keys), keys, "left_anti")
    # Else every task would add a file to each partition that it has a row of.
    writer = fresh.hint("rebalance", *(partition_by or [])).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    unique.unpersist()


def write_trigger(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one trigger's rows to ``path/batch=<id>``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:08d}")


class TriggerTable:
    """A table of which each trigger writes its own version and reads that of the trigger before.

    Versions that no repeated trigger can need any more are removed, if this run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.written = spark, path, set()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:08d}"

    def before(self, batch_id: int) -> DataFrame | None:
        """What the trigger before left, or None for the first trigger."""
        return self.spark.read.parquet(self._folder(batch_id - 1)) if batch_id else None

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the version of a trigger and read it back."""
        write_trigger(rows, self.path, batch_id)
        self.written.add(batch_id)
        for old in [b for b in self.written if b < batch_id - 1]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(old))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.discard(old)
        return self.spark.read.schema(rows.schema).parquet(self._folder(batch_id))
