"""Run one job over a folder of tables and write its result.

    python -m ballotlens JOB FOLDER OUTPUT [--format parquet|csv|json]

Uses the active Spark configuration (``spark-submit`` or ``SPARK_*`` settings);
set ``spark.checkpoint.dir`` to shared storage for jobs that keep state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ballotlens.jobs import catalogue


def main(argv: list[str] | None = None) -> None:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="ballotlens", description="Run one opinion-tracking job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the landed Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ballotlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
