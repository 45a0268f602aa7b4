"""Run one job from the command line.

    spark-submit --py-files catalogue_spark.zip catalogue_spark/__main__.py plans.crawl.collect_links /data/tables \
        --out /data/results/collect_links

or ``python -m catalogue_spark plans.reports.top_universities /data/tables --show 10``.

The job is named by its module path under ``catalogue_spark``; it is called with the session
and the table folder, and its DataFrame is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="catalogue_spark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.crawl.collect_links")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"catalogue_spark.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"catalogue_spark:{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
