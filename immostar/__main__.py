"""Command line: run the listing flow from raw deliveries to the star schema.

    python -m immostar star --raw <folder or files> [--csv] --aliases <parquet>
                            --out <output folder> [--as-of-year 2025]

Raw deliveries are parquet files in the stored raw shape, or CSV files
(``--csv``) with the thirteen listing columns and a header. Outputs (staging,
cleaned listings and their outlier report, features, CSV exports, four
dimensions and the fact table) are published under ``--out``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from immostar.plans import listings as L
from immostar.session import configure_for_input
from immostar.plans.jobs import run_listings_to_star
from immostar.sources.catalog import OUTPUT_DIR_CONF, Warehouse
from immostar.sources.listings import (
    ALIAS_SCHEMA,
    RAW_STORED_SCHEMA,
    read_delivered_csv,
    type_raw_columns,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="immostar")
    sub = parser.add_subparsers(dest="command", required=True)
    star = sub.add_parser("star", help="raw deliveries -> published star schema")
    star.add_argument("--raw", nargs="+", required=True)
    star.add_argument("--csv", action="store_true", help="deliveries are CSV files")
    star.add_argument("--aliases", required=True, help="parquet city alias map (alias, ville)")
    star.add_argument("--out", required=True)
    star.add_argument("--as-of-year", type=int, default=L.DEFAULT_AS_OF_YEAR)
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("immostar")
        .config("spark.ui.enabled", "false")
        .config(OUTPUT_DIR_CONF, args.out)
        .getOrCreate()
    )
    configure_for_input(spark, args.raw)
    if args.csv:
        stored = read_delivered_csv(spark, args.raw)
    else:
        stored = spark.read.schema(RAW_STORED_SCHEMA).parquet(*args.raw)
    aliases = spark.read.schema(ALIAS_SCHEMA).parquet(args.aliases)
    reports = run_listings_to_star(spark, type_raw_columns(stored), aliases, Warehouse(spark, args.out), args.as_of_year)
    print(json.dumps([{"stage": r.name, "table": r.table, **r.figures} for r in reports], default=str))


if __name__ == "__main__":
    main()
