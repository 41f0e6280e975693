"""Run one job by name and store its result as Parquet.

    python -m barwise JOB DATA_DIR OUT_DIR [--conf key=value ...]

JOB is the name of a job function in ``barwise.plans`` (for example
``labels_first_touch``); DATA_DIR holds the input tables as
``{name}.parquet``. The Spark session comes from the environment
(``spark-submit`` or a local default).
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import barwise.plans


def find_job(name: str):
    """The job function called ``name`` in the ``barwise.plans`` modules."""
    for info in pkgutil.iter_modules(barwise.plans.__path__):
        module = importlib.import_module(f"barwise.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m barwise", description="Run one barwise job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--conf", action="append", default=[], help="Spark conf as key=value")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"barwise-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job = find_job(args.job)
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
