"""Command line: build the marts, run the data tests, or ask for metrics.

    python -m ledgerline build   --raw RAW --out OUT [--as-of 2026-12-31]
    python -m ledgerline test    --raw RAW [--tables raw_orders,fct_orders]
    python -m ledgerline metrics --raw RAW --metrics total_revenue,order_count
                                 [--group-by metric_time__month,geography] [--where SQL] [--start D] [--end D]

RAW holds the raw tables as ``<name>.parquet``. ``--master`` picks the Spark
master when no cluster session is configured (default ``local[*]``).
"""

from __future__ import annotations

import argparse
import sys

from ledgerline.plans import build, quality
from ledgerline.plans.models import DEFAULT_AS_OF, ShopModels
from ledgerline.plans.semantic import query_metrics
from ledgerline.session import build_session
from ledgerline.sources.tables import RAW_TABLES, RawTables


def _split(value: str | None) -> list[str]:
    return [v.strip() for v in value.split(",") if v.strip()] if value else []


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="core, marketing and finance builds, then the data tests")
    b.add_argument("--raw", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())

    t = sub.add_parser("test", help="run the declared data tests")
    t.add_argument("--raw", required=True)
    t.add_argument("--tables", default=None, help="comma-separated table names (default: all)")
    t.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())

    q = sub.add_parser("metrics", help="query metrics by name")
    q.add_argument("--raw", required=True)
    q.add_argument("--metrics", required=True)
    q.add_argument("--group-by", default=None)
    q.add_argument("--where", default=None)
    q.add_argument("--start", default=None)
    q.add_argument("--end", default=None)
    q.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat())

    args = parser.parse_args(argv)
    spark = build_session(args.master, app=f"ledgerline-{args.command}")
    models = ShopModels(RawTables(spark, args.raw), args.as_of)

    if args.command == "build":
        report = build.build_all_marts(models, args.out)
    elif args.command == "test":

        def table(name: str):
            name = quality.SOURCE_TABLES.get(name, name)
            return models.raw.table(name) if name in RAW_TABLES else models.model(name)

        report = quality.run_data_tests(table, _split(args.tables) or None)
    else:
        report = query_metrics(
            models, _split(args.metrics), _split(args.group_by), args.where, args.start, args.end
        )
    print("\t".join(report.columns))
    for row in report.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
