"""Run one job from the command line.

    python -m bazaar list
    python -m bazaar run JOB TABLES_DIR [--out PATH] [--show N]

A job reads the raw tables of TABLES_DIR; --out writes its result as Parquet,
--show prints the first N rows. Jobs that keep a lake use the session's
spark.checkpoint.dir as their work folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from bazaar.jobs import behaviour, checks, history, learning, pipeline, profiling, reports, silver, streams

MODULES = (reports, behaviour, checks, history, silver, profiling, pipeline, learning, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bazaar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    spark = SparkSession.builder.appName(f"bazaar-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
