"""Runs one job from the command line.

    spark-submit -m carelake top_diagnoses /data/raw
    python -m carelake top_diagnoses /data/gold --gold
    python -m carelake suppress_small_groups /data/raw --salt "$SECRET" --k 5
    python -m carelake rebuild_star_schema_end_to_end /data/raw --output /data/reports/rebuild

Without ``--output`` the result is printed; with it, the result is written as
Parquet (a staged replace of that folder).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from carelake.plans import jobs
from carelake.plans.layers import stored_warehouse
from carelake.sources.sinks import publish


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder with one Parquet snapshot per raw source")
    parser.add_argument("--gold", action="store_true",
                        help="source_dir holds a stored star schema: report from its tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--salt", help="secret of the jobs that pseudonymise patients")
    parser.add_argument("--k", type=int, help="smallest group that a release may show, or rows of a ranking")
    args = parser.parse_args(argv)
    options = {name: value for name, value in (("salt", args.salt), ("k", args.k)) if value is not None}
    wanted = inspect.signature(known[args.job]).parameters
    for name, parameter in list(wanted.items())[2:]:
        if parameter.default is parameter.empty and name not in options:
            parser.error(f"{args.job} needs --{name}")
    if unknown := options.keys() - wanted:
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = SparkSession.builder.appName(f"carelake-{args.job}").getOrCreate()
    source = stored_warehouse(spark, args.source_dir) if args.gold else args.source_dir
    result = known[args.job](spark, source, **options)
    if args.output:
        print(f"{args.job}: {publish(result, args.output)} rows written to {args.output}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
