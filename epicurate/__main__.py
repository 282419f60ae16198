"""Command line for one reporting run, for use with ``spark-submit``.

    spark-submit --py-files epicurate.zip -m epicurate \\
        --feeds s3a://bucket/raw --feeds-format csv --out s3a://bucket/covid \\
        --jdbc-url jdbc:sqlserver://host;databaseName=reporting \\
        --jdbc-driver com.microsoft.sqlserver.jdbc.SQLServerDriver \\
        --jdbc-user reporter --jdbc-password-file /secure/reporter.password

Builds the five curated tables under ``--out`` and publishes the reporting
and dimension tables, then prints the rows written per target as JSON.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import sys

from pyspark.sql import SparkSession

from epicurate.config import Layout
from epicurate.plans import reporting
from epicurate.sinks.jdbc import JdbcTarget
from epicurate.sources.feeds import Feeds


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="epicurate", description="Build and publish the reporting tables.")
    p.add_argument("--feeds", required=True, help="folder of the raw feeds (delimited layer or <table>.parquet)")
    p.add_argument("--feeds-format", choices=["csv", "parquet"], default="csv")
    p.add_argument("--out", required=True, help="root of the raw/curated/presentation layout")
    p.add_argument("--table-format", default="parquet", help="curated table format (parquet or delta)")
    p.add_argument("--run-date", type=_dt.date.fromisoformat, default=None, help="load date, default today (UTC)")
    p.add_argument("--week-match", choices=["parsed", "literal", "iso"], default="parsed")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--jdbc-driver", required=True)
    p.add_argument("--jdbc-user", default=None)
    p.add_argument("--jdbc-password-file", default=None, help="file holding the password (not echoed)")
    p.add_argument("--jdbc-partitions", type=int, default=16, help="parallel connections per write")
    return p.parse_args(argv)


def target_from(args: argparse.Namespace) -> JdbcTarget:
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_file:
        with open(args.jdbc_password_file) as fh:
            props["password"] = fh.read().strip()
    return JdbcTarget(url=args.jdbc_url, driver=args.jdbc_driver, properties=props,
                      num_partitions=args.jdbc_partitions)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("epicurate-reporting").getOrCreate()
    feeds = Feeds(spark, args.feeds, args.feeds_format)
    layout = Layout.under(args.out, args.table_format)
    try:
        report = reporting.run_reporting(spark, feeds, layout, target_from(args), args.run_date, args.week_match)
    except reporting.StepFailed as failure:
        print(json.dumps({"failed_step": failure.step, "error": str(failure.__cause__)}), file=sys.stderr)
        return 1
    print(json.dumps(report.rows, sort_keys=True))
    return 0


if __name__ == "__main__":
    sys.exit(main())
