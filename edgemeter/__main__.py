"""Command line: bill a period, or every listed period, from tables or raw files.

    spark-submit --py-files edgemeter.zip edgemeter/__main__.py bill --tables DIR --start 2026-03-08T00:00:00Z \
        --end 2026-03-22T00:00:00Z --out DIR [--on-error quarantine]
    spark-submit --py-files edgemeter.zip edgemeter/__main__.py bill --raw DIR --start ... --end ... --out DIR \
        [--domain-pattern REGEX]
    spark-submit --py-files edgemeter.zip edgemeter/__main__.py backfill --tables DIR --out DIR
    spark-submit --py-files edgemeter.zip edgemeter/__main__.py ingest --tables DIR --out DIR

``bill`` writes the usage summary, rejects and events under ``--out`` and exits
with status 2 when a strict run meets fatal lines (nothing is written then). With
``--raw`` it reads a folder of ``<node>/*.log.gz`` logs, ``domain_registry*.tsv`` files
and ``country_map.tsv``; with ``--raw-files`` a Parquet table of such files with their
contents, of which the latest write of each path counts.
``backfill`` writes events and rejects of all ``billing_periods`` rows as Parquet.
``ingest`` writes the typed request table, partitioned by event date.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from edgemeter import BillingPeriod
from edgemeter.config import DEFAULT_DOMAIN_PATTERN
from edgemeter.plans.backfill import run_backfill
from edgemeter.plans.billing import BillingPaths, FatalLinesError, run_billing
from edgemeter.plans.billing_steps import ingest_request_table
from edgemeter.sources.raw_files import country_map_of, domain_registry_of, latest_writes, log_lines_of
from edgemeter.sources.tables import Tables
from edgemeter.sources.text_files import (
    read_access_log_files,
    read_country_map_file,
    read_domain_registry_file,
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="edgemeter")
    sub = parser.add_subparsers(dest="command", required=True)
    bill = sub.add_parser("bill", help="bill one period")
    inputs = bill.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--tables")
    inputs.add_argument("--raw")
    inputs.add_argument("--raw-files")
    bill.add_argument("--domain-pattern", default=DEFAULT_DOMAIN_PATTERN)
    bill.add_argument("--start", required=True)
    bill.add_argument("--end", required=True)
    bill.add_argument("--out", required=True)
    bill.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")
    backfill = sub.add_parser("backfill", help="bill every period of billing_periods")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--out", required=True)
    ingest = sub.add_parser("ingest", help="write the typed request table")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"edgemeter-{args.command}").getOrCreate()
    if args.command == "bill":
        period = BillingPeriod(args.start, args.end)
        if args.raw_files:
            files = latest_writes(spark.read.parquet(args.raw_files))
            lines, registry, country_map = log_lines_of(files), domain_registry_of(files), country_map_of(files)
        elif args.raw:
            lines = read_access_log_files(spark, args.raw, "*/*.log.gz")
            registry = read_domain_registry_file(spark, f"{args.raw}/domain_registry*.tsv")
            country_map = read_country_map_file(spark, f"{args.raw}/country_map.tsv")
        else:
            t = Tables(spark, args.tables)
            lines, registry, country_map = t.log_lines, t.domain_registry, t.country_map
        try:
            fatal = run_billing(
                lines, registry, country_map, period, BillingPaths.under(args.out),
                on_error=args.on_error, domain_pattern=args.domain_pattern,
            )
        except FatalLinesError as err:
            print(err, file=sys.stderr)
            return 2
        for reason, lines in sorted(fatal.items()):
            print(f"quarantined {lines} {reason} lines", file=sys.stderr)
        return 0
    t = Tables(spark, args.tables)
    if args.command == "ingest":
        ingest_request_table(t.log_lines, args.out)
        return 0
    run_backfill(t, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
