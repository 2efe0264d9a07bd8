"""Command line: run a query over a data folder and write its result.

    spark-submit --py-files shiftledger.zip -m shiftledger list
    spark-submit ... -m shiftledger run salary_per_hour /data/payroll /data/out/salary_effectivity
    python -m shiftledger run duplicate_timesheets /data/payroll /data/out/duplicates --format csv

Queries are the ``(spark, data_dir)`` functions of ``shiftledger.plans``.
The result is written by the executors; nothing is collected to the driver
except with ``--show``.
"""

import argparse
import inspect
import sys

from shiftledger.plans import audits, closing, comparisons, jobs, metric, results, shifts
from shiftledger.session import build_session

MODULES = (metric, comparisons, audits, shifts, results, jobs, closing)


def available_queries() -> dict:
    """Every query of the plan modules runnable from ``(spark, data_dir)`` alone, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shiftledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    run.add_argument("output", nargs="?", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    append = sub.add_parser("append-csv", help="compute the rates from two CSV files and append them to a result table")
    append.add_argument("employees", help="CSV file or folder of salary records")
    append.add_argument("timesheets", help="CSV file or folder of punches")
    append.add_argument("target", help="folder of the result table, created when missing")
    args = parser.parse_args(argv)

    if args.command == "append-csv":
        spark = build_session(app_name="shiftledger append-csv")
        jobs.append_from_csv_files(spark, args.employees, args.timesheets, args.target)
        return 0
    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")
    spark = build_session(app_name=f"shiftledger {args.query}")
    df = queries[args.query](spark, args.data_dir)
    if args.show:
        df.show(args.show, truncate=False)
    elif args.output:
        writer = df.write.mode(args.mode).format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        parser.error("give an output folder or --show")
    return 0


if __name__ == "__main__":
    sys.exit(main())
