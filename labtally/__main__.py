"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m labtally``.

    python -m labtally report --tables DIR --out FOLDER [--as-of TIME] [--months 6] [--preset 3] [--no-region]
    python -m labtally site-report --tables DIR --out FOLDER [--site NAME] [--headerless] [--as-of TIME]
    python -m labtally backfill --tables DIR --history FOLDER --first 2025-01 --last 2025-06

Without ``--as-of`` the report time is now, in whole seconds.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from labtally.plans import exports, lake
from labtally.session import build_session


def _time(text: str | None) -> datetime:
    return datetime.fromisoformat(text) if text else datetime.now().replace(microsecond=0)


def _month(text: str) -> date:
    year, month = text.split("-")[:2]
    return date(int(year), int(month), 1)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labtally", description="Lab reservation usage reports on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="consolidated report of every site as a UTF-8 CSV with byte-order mark")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True, help="folder to create for the CSV file")
    rep.add_argument("--as-of")
    rep.add_argument("--months", type=int, default=6)
    rep.add_argument("--preset", type=int, default=3)
    rep.add_argument("--no-region", action="store_true")

    site = sub.add_parser("site-report", help="one site's report as an exchange CSV")
    site.add_argument("--tables", required=True)
    site.add_argument("--out", required=True)
    site.add_argument("--site")
    site.add_argument("--headerless", action="store_true")
    site.add_argument("--as-of")
    site.add_argument("--months", type=int, default=6)
    site.add_argument("--preset", type=int, default=3)

    back = sub.add_parser("backfill", help="monthly report history, resuming after a stop")
    back.add_argument("--tables", required=True)
    back.add_argument("--history", required=True)
    back.add_argument("--first", required=True, help="first month, YYYY-MM")
    back.add_argument("--last", required=True, help="last month, YYYY-MM")
    back.add_argument("--months", type=int, default=6)
    back.add_argument("--preset", type=int, default=3)

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        lines = exports.usage_report_csv_export(
            spark, args.tables, args.out, _time(args.as_of), args.months, args.preset, not args.no_region
        )
        print(f"wrote {lines.count()} lines to {args.out}")
    elif args.command == "site-report":
        job = exports.site_report_headerless_export if args.headerless else exports.site_report_csv_export
        lines = job(spark, args.tables, args.out, args.site, _time(args.as_of), args.months, args.preset)
        print(f"wrote {lines.count()} lines to {args.out}")
    else:
        history = lake.backfill_monthly_reports(
            spark, args.tables, args.history, _month(args.first), _month(args.last), args.months, args.preset
        )
        print(f"history holds {len(history.completed_months())} months in {args.history}")


if __name__ == "__main__":
    main()
