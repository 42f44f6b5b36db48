"""Run one job from the command line.

    python -m cardmetrics daily_metrics /data/reports --output /warehouse/daily_metrics
    python -m cardmetrics declined_over_threshold /data/reports --param threshold=1000000 --show 20
    python -m cardmetrics --list

Without ``--output`` the first ``--show`` rows are printed; with it the result
is written as Parquet (replacing what was there).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cardmetrics.plans import analyst, deliveries, learning, models, publish, quality, streams

JOB_MODULES = (models, analyst, quality, deliveries, publish, streams, learning)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardmetrics", description="Run one payment-analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding acceptance_report.parquet and friends")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {summary}")
        return
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"cardmetrics-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
