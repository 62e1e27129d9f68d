"""Session settings and shared storage locations.

Every job calls :func:`prepare` before building its plan. It pins the session
time zone to UTC (all event times in this domain are UTC) and lets the variant
JSON parser accept repeated keys, keeping the last value as Python's ``json``
module does.

Jobs that persist intermediate tables or streaming state write under the folder
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting (tests, a laptop) gets a fresh temporary folder instead.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_PUBLISHED = "source string, name string, path string, at long"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package relies on."""
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir``. Only a local-mode session may fall back to a
    private temporary folder, which is then recorded as its checkpoint folder.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="ballotlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path


def publish(spark: SparkSession, source: str, name: str, path: str) -> None:
    """Record that ``path`` now holds the table ``name`` made from the tables under ``source``.

    The record is appended to a small table of the shared folder, so readers of an earlier
    path are not disturbed.
    """
    row = [(source.rstrip("/"), name, path, time.time_ns())]
    spark.createDataFrame(row, _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{shared_root(spark)}/published")


def published(spark: SparkSession, source: str, name: str) -> str | None:
    """The latest path published for a table, or None."""
    try:
        records = spark.read.schema(_PUBLISHED).parquet(f"{shared_root(spark)}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.filter((F.col("source") == source.rstrip("/")) & (F.col("name") == name)).agg(F.max_by("path", "at")).first()[0]
