"""Command line for the three jobs.

    python -m callframe treat  LINES OUT          # export lines (Parquet) or a folder of *.csv exports
    python -m callframe load   TREATED_CSV TABLE LOCATION
    python -m callframe reprocess LINES TABLE LOCATION DAY
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from callframe.plans import daily, loader, treatment
from callframe.sources import delimited
from callframe.sources import export_lines as lines_src


def _lines(spark: SparkSession, source: str):
    if source.endswith(".parquet"):
        return spark.read.parquet(source)
    return lines_src.read_export_files(spark, source)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callframe")
    sub = parser.add_subparsers(dest="job", required=True)
    t = sub.add_parser("treat", help="clean export files into treated calls and reports")
    t.add_argument("lines")
    t.add_argument("out")
    ld = sub.add_parser("load", help="load the treated delimited export into a catalog table")
    ld.add_argument("treated_csv")
    ld.add_argument("table")
    ld.add_argument("location")
    ld.add_argument("--detect-dates", action="store_true", help="load all-midnight date columns as DATE")
    rp = sub.add_parser("reprocess", help="replace one file day of the day-partitioned treated table")
    rp.add_argument("lines")
    rp.add_argument("table")
    rp.add_argument("location")
    rp.add_argument("day")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"callframe-{args.job}").getOrCreate()
    if args.job == "treat":
        print(json.dumps(treatment.run_treatment(spark, _lines(spark, args.lines), args.out)))
    elif args.job == "load":
        source = delimited.read_table_csv(spark, args.treated_csv)
        audit = loader.load_bronze(
            spark,
            source,
            args.table,
            args.location,
            detect_dates=args.detect_dates,
        )
        print(audit.first().asDict())
    else:
        daily.ensure_treated_table(spark, args.table, args.location)
        rows = daily.reprocess_day(spark, _lines(spark, args.lines), args.table, args.day)
        print(json.dumps({"day": args.day, "rows": rows.count()}))


if __name__ == "__main__":
    main()
