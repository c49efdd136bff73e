"""Run one job over a folder of input tables and write its result.

    python -m lexiscore JOB INPUT_FOLDER OUTPUT [--format parquet|csv|json|markdown]
    python -m lexiscore --list

The input folder holds review_crawl, polarity_lexicon, graded_lexicon,
emotion_lexicon and stop_words as Parquet.  OUTPUT must not exist yet; jobs that write several tables fill it with
a folder for each, in formats of their own.  Spark settings (master, memory, spark.checkpoint.dir, ...) come from
spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from lexiscore.plans import insights, jobs, learning, report, streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, insights, learning, streams, report):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lexiscore", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("input", nargs="?", help="folder with the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "markdown"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if not (args.job and args.input and args.output):
        parser.error("JOB, INPUT_FOLDER and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"lexiscore {args.job}").getOrCreate()
    if "output" in inspect.signature(registry[args.job]).parameters:
        if args.format != "parquet":
            parser.error(f"{args.job} writes several tables, in formats of their own")
        registry[args.job](spark, args.input, output=args.output)
        return 0
    result = registry[args.job](spark, args.input)
    if args.format == "markdown":
        if args.job != "sentiment_report":
            parser.error("--format markdown is for sentiment_report")
        report.write_report(result, args.output)
    elif args.format == "csv":
        result.write.option("header", True).csv(args.output)
    else:
        getattr(result.write, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
