"""Run one job from the command line or through spark-submit.

    spark-submit --py-files tierline.zip tierline/__main__.py plans.orders:late_line_report /data/extracts \
        --out s3a://lake/reports/late_lines --run-time "2024-07-03 12:00:00"

or, on one machine, ``python -m tierline plans.orders:late_line_report /data/extracts``.

The job is named as ``<module under tierline>:<function>``; it receives the
session and the source folder, and its result is written as Parquet to
``--out`` (or shown when no output is given).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tierline.functions.audit import RUN_TIME_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierline", description="Run one tierline job.")
    parser.add_argument("job", help="module:function under tierline, e.g. plans.orders:late_line_report")
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--out", help="write the result here as Parquet (replacing what is there)")
    parser.add_argument("--run-time", help="run time stamped on loaded rows, 'yyyy-MM-dd HH:mm:ss'")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"tierline.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tierline {args.job}").getOrCreate()
    if args.run_time:
        spark.conf.set(RUN_TIME_CONF, args.run_time)
    result = job(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
