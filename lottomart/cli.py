"""Command-line entry point for running the jobs with spark-submit.

    python -m lottomart curate --sales S --population P --out O [--table T]
    python -m lottomart report trends.sales_by_month --data DIR --out OUT [--format parquet] [--current TABLE]
    python -m lottomart explain trends.sales_by_month --data DIR

``curate`` runs the batch curation job. ``report`` runs any job of
``lottomart.plans`` that takes (spark, data_dir) and writes its result;
``explain`` prints that job's formatted physical plan without running it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from lottomart.plans.current import STORED_CURRENT


def _job(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"give the job as module.function, e.g. trends.sales_by_month (got {name!r})")
    return getattr(importlib.import_module(f"lottomart.plans.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lottomart")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("curate", help="curate raw extracts into the partitioned sales table")
    c.add_argument("--sales", nargs="*", default=[], help="locations of sales extracts")
    c.add_argument("--sales-tables", nargs="*", default=[], help="catalog tables holding sales extracts")
    c.add_argument("--population", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--table")
    c.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    r = sub.add_parser("report", help="run one job over a folder of raw tables and write the result")
    r.add_argument("job")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet")
    r.add_argument("--current", help="maintained current-sales table to read instead of the raw extracts")
    e = sub.add_parser("explain", help="print a job's formatted physical plan")
    e.add_argument("job")
    e.add_argument("--data", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lottomart-{args.command}").getOrCreate()
    if args.command == "curate":
        from lottomart.plans import curate
        curate.run(spark, args.sales, args.population, args.out, table=args.table,
                   input_format=args.input_format, sales_tables=args.sales_tables)
    elif args.command == "report":
        if args.current:
            spark.conf.set(STORED_CURRENT, args.current)
        _job(args.job)(spark, args.data).write.mode("overwrite").format(args.format).save(args.out)
    else:
        _job(args.job)(spark, args.data).explain("formatted")


if __name__ == "__main__":
    main()
