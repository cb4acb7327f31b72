"""Run one named query over a folder of stored tables and write its result as Parquet.

Usage: ``python -m feeledger QUERY DATA_DIR OUT_DIR``. The session takes its
settings (master, ``spark.checkpoint.dir``, ...) from ``spark-submit`` or the
environment; the output folder must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feeledger.plans import queries


def main() -> None:
    parser = argparse.ArgumentParser(prog="feeledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, e.g. load_releases or scd2_backfill_any_version")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out_dir", help="new folder for the result")
    args = parser.parse_args()
    run = getattr(queries, args.query, None)
    if run is None or args.query.startswith("_") or not callable(run):
        parser.error(f"unknown query {args.query!r}")
    spark = (
        SparkSession.builder.appName(f"feeledger-{args.query}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
