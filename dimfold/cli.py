"""Run one job from the command line, e.g. under spark-submit.

    spark-submit dimfold/cli.py users_cumulated_day_job --source /data/raw \\
        --warehouse /data/warehouse --day 2023-01-31
    spark-submit dimfold/cli.py activity_bitmap --source /data/raw --output /data/out/bitmap

Stateful jobs (``*_job``, ``daily_activity_run``, ``actors_yearly_run`` and the
streams) write their own tables under ``--warehouse``.  Every other function
returns rows, which are written as Parquet to ``--output``.  Period options
(``--day``, ``--year``, ...) are passed through to the job as keyword
arguments.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from dimfold.plans import activity, actors, build, facts, graph, web
from dimfold.session import configure
from dimfold.streaming import jobs as streams

MODULES = [activity, actors, build, facts, graph, web, streams]
PERIOD_OPTIONS = ["day", "year", "as_of", "start", "end", "month_start", "from_year", "run_id", "load_id"]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        pass
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one dimfold job.")
    parser.add_argument("job")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--warehouse", help="folder of the job's stored tables")
    parser.add_argument("--output", help="where a returning query writes its rows")
    parser.add_argument("--shuffle-partitions", type=int)
    for option in PERIOD_OPTIONS:
        parser.add_argument(f"--{option.replace('_', '-')}", dest=option)
    parser.add_argument("--first", action="store_true", default=None, help="start the job's tables with this period")
    args = parser.parse_args(argv)

    fn = find_job(args.job)
    params = inspect.signature(fn).parameters
    kwargs = {k: _value(getattr(args, k)) for k in PERIOD_OPTIONS if getattr(args, k) is not None and k in params}
    if args.first:
        kwargs["first"] = True
    spark = configure(SparkSession.builder.appName(f"dimfold-{args.job}"), args.shuffle_partitions).getOrCreate()
    if "warehouse" in params:
        if not args.warehouse:
            raise SystemExit(f"{args.job} keeps state: pass --warehouse")
        result = fn(spark, args.source, args.warehouse, **kwargs)
    else:
        result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    elif "warehouse" not in params:
        raise SystemExit(f"{args.job} returns rows: pass --output")


if __name__ == "__main__":
    main(sys.argv[1:])
