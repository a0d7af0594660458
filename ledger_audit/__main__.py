"""Command line: ``python -m ledger_audit <command> ...``.

report   build a period's report from a folder of tables, write it to the
         period-partitioned report table and, optionally, export it as text
stage    stage the ledger by invoice month (all months, or those loaded after a time)
"""

from __future__ import annotations

import argparse

from ledger_audit.operators.period import check_period
from ledger_audit.plans import ledger, report, sinks
from ledger_audit.functions.links import period_label
from ledger_audit.session import build_session
from ledger_audit.sources.tables import read_ledger


def _months(text: str) -> list[int]:
    return [int(m.strip()) for m in text.split(",") if m.strip()]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledger_audit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="build and write a period's audit report")
    rep.add_argument("--data", required=True, help="folder holding jib_lines.parquet and invoice_images.parquet")
    rep.add_argument("--year", required=True, type=int)
    rep.add_argument("--months", required=True, type=_months, help="comma-separated, first one names the period")
    rep.add_argument("--table", required=True, help="report table, partitioned by period")
    rep.add_argument("--export", help="folder for the delimited-text export")

    stage = sub.add_parser("stage", help="stage the ledger by invoice month")
    stage.add_argument("--data", required=True)
    stage.add_argument("--out", required=True)
    stage.add_argument("--since", help="rewrite only months with lines loaded after this time")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        year, months = check_period(args.year, args.months)
        wide = report.full_report_job(spark, args.data, year, months).checkpoint(eager=True)
        result = sinks.write_report_period(wide, args.table, period_label(year, months[0]))
        print(f"period {result['period']}: {result['rows']} lines written"
              + (" (replaced a partial earlier write)" if result["partial_before"] else ""))
        if args.export:
            print("exported to", sinks.export_report_file(wide, args.export, year, months))
    elif args.command == "stage":
        lines = read_ledger(spark, args.data)
        months = ledger.staged_since(lines, args.since) if args.since else None
        ledger.write_staged_ledger(ledger.stage_ledger(lines), args.out, months)
        print("staged", "all months" if months is None else ", ".join(months))


if __name__ == "__main__":
    main()
