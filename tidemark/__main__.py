"""Run one job from the command line.

    python -m tidemark JOB DATA_DIR [--out PATH] [--show N]

JOB is a function of ``tidemark.plans.jobs`` (for example
``refresh_telemetry_tables`` or ``aggregate_metrics``). The result is written
as Parquet to PATH when given, otherwise its first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one telemetry job.")
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument("data_dir", help="folder holding feed_lines.parquet, event_store.parquet, metric_store.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (replacing what is there)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = catalogue[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
