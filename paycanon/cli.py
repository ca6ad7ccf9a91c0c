"""Command line for the jobs: ``spark-submit -m paycanon.cli <job> ...``.

    ingest      --cards P --transfers P --bills P --rates P --store P --quarantine P [--ingested-at T]
    migrate     --legacy P --out P [--ingested-at T]
    revalidate  --store P

Feeds are headered CSV exports (``--format csv``, the default) or Parquet.
The ingest time defaults to now (UTC), second precision.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from .plans import jobs
from .session import build_session
from .sources.feeds import scan_feed_table, scan_legacy, scan_raw_csv, scan_rates
from .sources.store import scan_canonical


def _now() -> str:
    return datetime.now(timezone.utc).replace(microsecond=0).isoformat()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="paycanon")
    sub = parser.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="feeds to the canonical store and quarantine")
    for name in ("cards", "transfers", "bills", "rates", "store", "quarantine"):
        ing.add_argument(f"--{name}", required=True)
    ing.add_argument("--format", choices=("csv", "parquet"), default="csv")
    ing.add_argument("--ingested-at", default=None)
    mig = sub.add_parser("migrate", help="legacy v1 events to a separate v2 table, all or nothing")
    mig.add_argument("--legacy", required=True)
    mig.add_argument("--out", required=True)
    mig.add_argument("--ingested-at", default=None)
    rev = sub.add_parser("revalidate", help="audit the stored events against the contract")
    rev.add_argument("--store", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"paycanon-{args.job}")
    if args.job == "ingest":
        read = scan_raw_csv if args.format == "csv" else scan_feed_table
        feeds = {"cards": read(spark, args.cards), "transfers": read(spark, args.transfers),
                 "bill_payments": read(spark, args.bills)}
        report = jobs.ingest(feeds, scan_rates(spark, args.rates), args.store, args.quarantine,
                             args.ingested_at or _now())
        report.show(truncate=False)
    elif args.job == "migrate":
        n = jobs.migrate_store(scan_legacy(spark, args.legacy), args.out, args.ingested_at or _now())
        print(f"migrated_rows={n}")
    else:
        jobs.revalidate_store(scan_canonical(spark, args.store)).show()


if __name__ == "__main__":
    main()
