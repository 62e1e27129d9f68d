"""Loading the landed tables and the small reference tables.

The large inputs (``post_messages``, ``model_replies``, ``label_scores``,
``party_annotations``) are read lazily so that Catalyst can prune columns and
push filters into the Parquet scan. Reference tables (``communities``,
``candidates``, ``stop_words``, ``pos_lexicon``) are small by nature; where a job
turns one into a literal or a broadcast, it first checks the row count against
an explicit bound and takes a shuffle-based path beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.session import prepare

# Upper bound on rows of a reference table turned into a literal set or map.
LITERAL_ROWS = 1_000_000
# Upper bound on rows of a table broadcast to every task.
BROADCAST_ROWS = 2_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before heavy per-row work.

    A large table already scans as many splits and is returned unchanged. A
    file stored as a few large row groups scans as a few tasks; those rows are
    redistributed round-robin so that parsing runs on every core. The split
    count comes from planning the scan, so no job runs here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` when it has at most ``max_rows`` rows, else return None.

    Reads at most ``max_rows + 1`` rows, so an unexpectedly large table costs a
    bounded amount of driver memory before the caller switches strategy.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the landed topic, shuffling both.

    The planner guesses the size of parsed rows from compressed files and column types, and
    takes posts of several hundred megabytes for a few. Left to itself it would then collect
    one side whole and broadcast it.
    """
    return left.join(right.hint("merge"), on=on, how=how)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Join with a broadcast of ``small`` when its row count is within bound.

    ``bound`` may name the table ``small`` is derived from by filters and
    projections; counting its rows is a plain scan and bounds ``small`` too.
    Beyond the bound the join is left to the planner (sort-merge or shuffled
    hash join), so a reference table that grows does not overflow executors.
    """
    n = (small if bound is None else bound).limit(max_rows + 1).count()
    if n <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
