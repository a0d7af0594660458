"""Writing reports: the period-partitioned report table, safe reruns, and
delimited-text exports with display labels.

The report table holds one part per ``period``.  Writing a period replaces that
part only, and readers see either the old rows or the new ones (``sources/parts.py``).
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.links import period_label, quarter_context
from ledger_audit.operators.crosswalk import IMAGE_COLS
from ledger_audit.operators.period import check_period
from ledger_audit.plans.report import DEFAULT_MONTHS, DEFAULT_YEAR, full_report_job
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import work_path
from ledger_audit.sources.parts import read_parts, replace_parts, unfinished_parts

log = logging.getLogger(__name__)

# Display labels of the ledger columns, as the ledger export names them.
LEDGER_LABELS = {
    "row_id": "Row Id",
    "vendor_name": "Vendor Name",
    "vendor_code": "Vendor Code",
    "invoice_no": "Txn Invoice No",
    "property": "Property",
    "property_hid": "Property Hid",
    "billing_cat": "Billing Cat",
    "billing_cat_type": "Billing Cat Type",
    "owner": "Owner",
    "gross_amt": "Txn Gross Amt",
    "net_amt": "Txn Net Amt",
    "interest": "Interest",
    "entity_tax_paid_amt": "NNOGC Entity Tax Pd Amt",
    "inv_date": "Txn Inv Date",
    "billing_date": "Billing Date",
    "acct_date": "Txn Acct Date",
    "addr_1": "Addr 1",
    "color_code": "Color Code",
    "line_desc": "Line Desc",
    "source_file": "Source File",
    "loaded_at": "Loaded At",
}

# Display labels of the report's own columns.
REPORT_LABELS = {
    "seq_no": "For Sequence #",
    "seq_label": "Sequence #",
    "first_amt": "Gross amount of first occurrence",
    "invoice_total": "Gross Amount of 100% of Invoice",
    "filing_name": "Filename of Image for the UT Tax Comm.",
}


def display_labels(columns: list[str], year: int, first_month: int, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Display label of every report column for a single-period export."""
    ctx = quarter_context(year, first_month)
    labels = dict(LEDGER_LABELS) | REPORT_LABELS
    labels |= {c: f"Image {k} from Elk Look-up" for k, c in enumerate(IMAGE_COLS, start=1)}
    for k in range(1, 5):
        for tag, q in (("cur", ctx.quarter), ("next", ctx.next_quarter)):
            labels[f"web_link_{k}_{tag}"] = f"{rules.web_root} Link to Image {k} for Q{q}"
            labels[f"drive_link_{k}_{tag}"] = f"F drive Link to Image {k} for Q{q}"
    labels |= dict(rules.review_columns)
    return {c: labels.get(c, c) for c in columns}


def report_file_name(year: int, first_month: int) -> str:
    """Name of a period's export, e.g. ``2024 01 Sales Tax - NNOGC PY d1-4-4``."""
    return f"{year} {int(first_month):02d} Sales Tax - NNOGC PY d1-4-4"


def export_frame(report: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The wide report with display labels, in report order.

    Link columns keep their ``=HYPERLINK`` formulas; any other text starting
    with '=' gets a leading apostrophe so a spreadsheet shows it as text.
    """
    year, months = check_period(year, months)
    keep = [c for c in report.columns if c not in ("position", "period")]
    labels = display_labels(keep, year, months[0], rules)
    types = dict(report.dtypes)
    cols = []
    for c in keep:
        col = F.col(c)
        if types[c] == "string" and "_link_" not in c:
            col = F.when(col.startswith("="), F.concat(F.lit("'"), col)).otherwise(col)
        cols.append(col.alias(labels[c]))
    return report.orderBy("position").select(*cols)


def export_report_file(report: DataFrame, out_dir: str, year: int, months, rules: Rules = DEFAULT_RULES) -> str:
    """Write a period's report as delimited text under ``out_dir``.

    The rows are range-partitioned by report position, so the part files, read
    in name order, give the report order.
    """
    year, months = check_period(year, months)
    frame = export_frame(report, year, months, rules)
    path = os.path.join(out_dir, report_file_name(year, months[0]))
    frame.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
    return path


def export_report_files_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                            out_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Export the period's report as delimited text and return what was written."""
    report = full_report_job(spark, data_dir, year, months, rules).checkpoint(eager=True)
    out = out_dir or work_path(spark, "exports")
    path = export_report_file(report, out, year, months, rules)
    log.info("report written to %s", path)
    return export_frame(report, year, months, rules)


def write_report_period(report: DataFrame, table_path: str, period: str) -> dict:
    """Make ``report`` the whole content of ``period`` in the report table, rows in report order.

    Says whether an earlier write of the period had stopped half-way.  Other periods are not touched.
    """
    partial = period in unfinished_parts(report.sparkSession, table_path)
    if partial:
        log.warning("an earlier write of period %s did not end; writing it again", period)
    # The sort runs its input more than once; kept, the report reads the ledger once for it.
    kept = report.withColumn("period", F.lit(period)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = replace_parts(kept, table_path, "period", [period], ["position"])
    finally:
        kept.unpersist()
    return {"period": period, "partial_before": partial, "rows": rows[period]}


def rerun_report_period(spark: SparkSession, data_dir: str, table_path: str, year: int = DEFAULT_YEAR,
                        months=DEFAULT_MONTHS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuild a period into the report table and return the period's rows as stored."""
    year, months = check_period(year, months)
    period = period_label(year, months[0])
    write_report_period(full_report_job(spark, data_dir, year, months, rules), table_path, period)
    return read_parts(spark, table_path, "period", [period]).select("period", "row_id", "seq_no")
