"""Complete reports for every month of the ledger, written in one job.

Each month is reported by itself: its own repeats, totals, order and numbering.  Scan links
point at the quarter of the month and the next one, so one plan serves all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import strip_timezone
from ledger_audit.functions.links import hyperlink, quarter_folder
from ledger_audit.operators.crosswalk import IMAGE_COLS, dedupe_crosswalk
from ledger_audit.plans.report import report_months
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import work_path
from ledger_audit.sources.parts import read_parts, replace_parts, written_parts
from ledger_audit.sources.tables import CROSSWALK, read_ledger, read_table


def _filing_lines(ledger: DataFrame, xref: DataFrame, rules: Rules) -> DataFrame:
    """Every kept line of every month with all ledger columns and scans."""
    kept = report_months(ledger, rules).select(
        "period", "position", "seq_no", "row_id", "is_first", "first_amt", "invoice_total", "filing_name", "inv_ts")
    # Only lines of an invoice that is kept look their scans up, so null numbers never meet in one task.
    source = [c for c in ledger.columns if c != "inv_ts"]
    wide = kept.join(ledger.select(source), "row_id")
    wide = wide.join(dedupe_crosswalk(xref).select("invoice_no", *IMAGE_COLS), "invoice_no", "left")
    return wide.withColumns({c: F.coalesce(c, F.lit("0")) for c in IMAGE_COLS})


def _with_links(wide: DataFrame, source: list[str], rules: Rules) -> DataFrame:
    """Filing lines in report layout, with the scan links and the empty review columns."""
    folders = {"cur": quarter_folder(F.col("inv_ts")), "next": quarter_folder(F.add_months("inv_ts", 3))}
    links = {f"{name}_link_{k}_{tag}": hyperlink(image, root, folder, rules, F.col("is_first"))
             for name, root in (("web", rules.web_root), ("drive", rules.drive_root))
             for k, image in enumerate(IMAGE_COLS, start=1) for tag, folder in folders.items()}
    review = {name: F.lit("") for name, _ in rules.review_columns if name not in source}
    return strip_timezone(wide.withColumns(links | review).select(
        "period", "position", "seq_no", *source, "first_amt", "invoice_total", *IMAGE_COLS, *links, "filing_name", *review))


def monthly_filings(ledger: DataFrame, xref: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every kept line of every month with all ledger columns, scans, links and empty review columns.

    ``ledger`` needs ``inv_ts``.  ``position`` numbers a month's lines in report order.  Times
    with a zone keep their clock time and lose the zone, as spreadsheets have none.
    """
    return _with_links(_filing_lines(ledger, xref, rules), [c for c in ledger.columns if c != "inv_ts"], rules)


def write_monthly_filings(ledger: DataFrame, xref: DataFrame, table_path: str, rules: Rules = DEFAULT_RULES) -> dict[str, int]:
    """Make the table hold the reports of the ledger's months; returns the lines of each.

    A month that no longer has kept lines, or no lines at all, becomes empty.
    """
    spark = ledger.sparkSession
    months = ledger.where(F.col("inv_ts").isNotNull()).select(F.date_format("inv_ts", "yyyyMM").alias("m")).distinct()
    periods = sorted({r.m for r in months.collect()} | set(written_parts(spark, table_path)))
    source = [c for c in ledger.columns if c != "inv_ts"]
    # The sixteen links of a line are longer than the line, so they are made after it is sorted.
    return replace_parts(_filing_lines(ledger, xref, rules), table_path, "period", periods, ["position"],
                         lambda lines: _with_links(lines, source, rules))


def monthly_filing_reports_job(spark: SparkSession, data_dir: str, table_path: str | None = None,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the report of every month of the ledger and return the table's rows."""
    path = table_path or work_path(spark, "monthly-filings")
    write_monthly_filings(read_ledger(spark, data_dir), read_table(spark, data_dir, CROSSWALK), path, rules)
    return read_parts(spark, path, "period").drop("position")
