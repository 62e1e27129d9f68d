"""Time-series points: shaping, storage and line-protocol export.

A point has a measurement, a time, tags and fields. Results are shaped with their
tag values nested under a ``tags`` struct (as they travel on a topic); turning
them into points flattens ``tags`` into columns and keeps every other column
except the time column as a field. The time is either a named column of epoch
nanoseconds or, when none is configured, the message time of the result.

A measurement is stored as one Parquet table partitioned by the UTC date of the
point time, so time-bounded reads prune whole dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlens.functions.time import epoch_ns, from_epoch_ns

MEANS_MEASUREMENT = "metrics-1day-rolling-average"
COUNTS_MEASUREMENT = "party-words-count"
RAW_MEASUREMENT = "raw-posts"


def to_points(rows: DataFrame, message_time: str, time_column: str | None = None) -> DataFrame:
    """Flatten ``tags`` and pick the point time.

    ``time_column`` names a field of epoch nanoseconds to use as the time; it is
    then not a field itself. Without it the time is ``message_time``. Points
    with neither tags nor fields are dropped.
    """
    tag_names = []
    if "tags" in rows.columns:
        tag_names = [f.name for f in rows.schema["tags"].dataType.fields]
    fields = [c for c in rows.columns if c not in ("tags", message_time, time_column)]
    time = from_epoch_ns(F.col(time_column)) if time_column else F.col(message_time)
    pts = rows.select(time.alias("time"),
                      *[F.col(f"tags.{t}").alias(t) for t in tag_names],
                      *fields)
    present = tag_names + fields
    if present:
        pts = pts.dropna(how="all", subset=present)
    return pts.withColumn("date", F.to_date("time"))


def write_points(points: DataFrame, path: str, mode: str = "append") -> None:
    """Store points partitioned by date.

    With ``mode="overwrite"`` only the date partitions present in ``points`` are
    replaced (dynamic partition overwrite); other dates are untouched. The
    rebalance hint lets adaptive execution gather each date into few files and
    split a date that holds a burst of points across several tasks.
    """
    (points.hint("rebalance", "date").write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def replace_dates(points: DataFrame, path: str, dates: list[date]) -> None:
    """Make stored ``points`` all that the table at ``path`` holds for some dates.

    A date that has no points any more keeps an empty folder. ``points`` must be read from
    elsewhere, so that a repeated task never reads what it replaces.
    """
    write_points(points, path, mode="overwrite")
    filled = {row["date"] for row in points.select("date").distinct().collect()}
    for day in sorted(set(dates) - filled):
        points.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={day}")


def read_points(spark: SparkSession, path: str, span: tuple[str, str] | None = None) -> DataFrame:
    """Stored points; ``span=(lo, hi)`` keeps ``lo < time <= hi`` and reads only the dates between."""
    points = spark.read.parquet(path)
    if span is None:
        return points
    lo, hi = (F.lit(bound).cast("timestamp") for bound in span)
    return points.filter((F.col("date") >= F.to_date(lo)) & (F.col("date") <= F.to_date(hi))
                         & (F.col("time") > lo) & (F.col("time") <= hi))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any rows have been stored at ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def escape_key(c: Column) -> Column:
    """Escape commas, spaces and equals signs in a tag key or value."""
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def _escape_measurement(name: str) -> str:
    return name.replace(",", "\\,").replace(" ", "\\ ")


def _field_value(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.concat(c.cast("string"), F.lit("i"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.cast("double").cast("string")
    escaped = F.regexp_replace(F.regexp_replace(c.cast("string"), r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def line_protocol(points: DataFrame, measurement: str, tags: list[str], fields: list[str]) -> Column:
    """One line-protocol record per point.

    ``measurement,tag=v,... field=v,... time_ns`` with tags and fields sorted by
    key; null tags and fields are omitted. Integers carry an ``i`` suffix and
    strings are quoted. Callers drop points with no field.
    """
    schema = {f.name: f.dataType for f in points.schema.fields}
    tag_parts = [F.when(F.col(t).isNotNull() & (F.col(t) != ""),
                        F.concat(F.lit("," + t + "="), escape_key(F.col(t))))
                 for t in sorted(tags)]
    field_parts = [F.when(F.col(f).isNotNull(),
                          F.concat(F.lit(f + "="), _field_value(f, schema[f])))
                   for f in sorted(fields)]
    head = F.concat(F.lit(_escape_measurement(measurement)),
                    *[F.coalesce(p, F.lit("")) for p in tag_parts]) if tag_parts \
        else F.lit(_escape_measurement(measurement))
    return F.concat_ws(" ", head, F.concat_ws(",", *field_parts),
                       epoch_ns(F.col("time")).cast("string"))


def write_lines(lines: DataFrame, path: str) -> None:
    lines.select("line").write.mode("overwrite").text(path)
