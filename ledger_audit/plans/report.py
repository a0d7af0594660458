"""The audit report: the project's whole job as one composed plan.

For a year and the months typed for it, the report

1. cuts the ledger to the period span plus one neighbouring line on each side
   (the whole ledger, with a warning, when nothing is dated in the period);
2. counts repeated charges once and totals every invoice number;
3. keeps the lines of material invoices (absolute total at least the
   threshold) whose number starts with no excluded prefix;
4. orders them by signed total (credits last), vendor, invoice, property,
   category, amount descending, date; numbers them 1..n (``position``) and
   gives every run of one invoice number a filing sequence number and, on its
   first line, a filing name;
5. attaches the scan names of the earliest cross-walk row of the invoice,
   builds the sixteen scan links and adds the empty review columns.

Work runs on a narrow projection of the ledger; the wide source columns are
joined back by ``row_id`` only for the kept lines.
"""

from __future__ import annotations

import logging
import warnings

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.links import (
    filing_name,
    link_columns,
    period_label,
    period_stamp,
    quarter_context,
    sequence_label,
)
from ledger_audit.functions.text import starts_with_any
from ledger_audit.operators.crosswalk import IMAGE_COLS, dedupe_crosswalk
from ledger_audit.operators.numbering import number_rows
from ledger_audit.operators.period import check_period, in_period, month_edges, period_slice, resolve_slice
from ledger_audit.operators.repeats import REPEAT_KEYS, flag_repeats, material_lines, present_keys
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import checkpoint_dir
from ledger_audit.sources.parts import replace_parts
from ledger_audit.sources.tables import CROSSWALK, LEDGER, read_ledger, read_table

log = logging.getLogger(__name__)

NARROW = ["row_id", *REPEAT_KEYS]

DEFAULT_YEAR = 2024
DEFAULT_MONTHS = (1, 2, 3)


# Line order: vendor, invoice, property and category ascending, amount descending.
LINE_ORDER = (("vendor_name", "asc"), ("invoice_no", "asc"), ("property", "asc"), ("billing_cat", "asc"),
              ("gross_amt", "desc"))


def _ordered(spec, columns) -> list[Column]:
    out = []
    for name, how in spec:
        if columns is None or name in columns:
            out.append(F.col(name).desc_nulls_last() if how == "desc" else F.col(name).asc_nulls_last())
    return out


def date_order(ts: str = "inv_ts") -> list[Column]:
    """Parsed date ascending, undated last, then row_id."""
    return [F.col(ts).asc_nulls_last(), F.col("row_id").asc()]


def line_order(columns=None) -> list[Column]:
    """The line keys in report direction, then date order; keys a ledger lacks are skipped."""
    return _ordered(LINE_ORDER, columns) + date_order()


def report_order(ts: str = "inv_ts", columns=None) -> list[Column]:
    """Signed total descending, then the line keys, then date order; nulls last.
    With ``columns``, keys the ledger lacks are left out."""
    return _ordered((("invoice_total", "desc"),), columns) + _ordered(LINE_ORDER, columns) + date_order(ts)


def number_report(kept: DataFrame, stamp: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Positions, runs, sequence labels and filing names of kept report lines."""
    numbered = number_rows(kept, report_order(columns=kept.columns), run_col="invoice_no", group_cols=group_cols)
    return numbered.withColumns({
        "seq_label": sequence_label("seq_no"),
        "filing_name": filing_name("seq_no", "is_first", stamp),
    })


def material_report_lines(lines: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES,
                          edges: DataFrame | None = None, month_col: str | None = None) -> tuple[DataFrame, bool]:
    """Kept lines of the period with ``first_amt`` and ``invoice_total``, and whether
    the period fell back to the whole ledger.  ``lines`` needs ``inv_ts``."""
    sliced, s = period_slice(lines, year, months, rules, edges, month_col)
    if s.fallback:
        msg = f"no ledger line is dated in {year} months {list(months)}; reporting the whole ledger"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
    # Prefixes remove whole invoices, so they may go before totalling -- but only
    # after the slice, whose bounds and neighbours may be excluded lines.
    sliced = sliced.where(~starts_with_any("invoice_no", rules.excluded_prefixes))
    keys = present_keys(sliced)
    if "gross_amt" not in keys:
        # Without amounts there are no totals and no materiality cut: every line
        # stays, null invoice numbers included, each null starting its own run.
        return sliced.withColumns({
            "first_amt": F.lit(None).cast("decimal(18,2)"),
            "invoice_total": F.lit(None).cast("decimal(28,2)"),
            "is_repeat": F.lit(False),
        }), s.fallback
    flagged = flag_repeats(sliced, keys, with_totals=True)
    return material_lines(flagged, rules), s.fallback


def audit_report(ledger: DataFrame, xref: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES,
                 wide: bool = True, edges: DataFrame | None = None, month_col: str | None = None) -> DataFrame:
    """The report for one period.

    ``ledger`` needs ``row_id``, the repeat keys and ``inv_ts``; with ``wide``
    every other ledger column is carried through unchanged and the links and
    review columns are added.
    """
    year, months = check_period(year, months)
    if edges is None:
        checkpoint_dir(ledger.sparkSession)
        edges = month_edges(ledger).checkpoint()
    # The slice is cut before anything is kept or joined, the wide columns included.
    # Of a ledger staged by month only the slice's months are read from here on.
    ledger = ledger.where(resolve_slice(ledger, year, months, rules, edges).predicate(month_col))
    if month_col:
        ledger = ledger.drop(month_col)
    # Kept while the repeats are grouped and the lines numbered; the numbered
    # lines come from a checkpoint, so it is released after.
    keep = [c for c in NARROW if c in ledger.columns] + ["inv_ts"]
    narrow = ledger.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    kept, _ = material_report_lines(narrow, year, months, rules, edges)
    numbered = number_report(kept, period_stamp(year, months[0]))
    narrow.unpersist()
    images = dedupe_crosswalk(xref).select("invoice_no", *IMAGE_COLS)
    report = numbered.join(images, "invoice_no", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit("0")) for c in IMAGE_COLS}
    ).withColumn("period", F.lit(period_label(year, months[0])))
    if not wide:
        return report
    return widen_report(report, ledger, year, months, rules)


def widen_report(report: DataFrame, ledger: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Carry the source columns, add the scan links and the review columns, in report layout."""
    derived = {"seq_no", "seq_label", "first_amt", "invoice_total", "filing_name", "position", "period",
               "is_first", "is_repeat", "group_size", *IMAGE_COLS}
    source_cols = [c for c in ledger.columns if c not in derived and c != "inv_ts"]
    extra = report.select("row_id", *[c for c in report.columns if c in derived])
    wide = ledger.select(*source_cols).join(extra, "row_id")
    ctx = quarter_context(year, months[0])
    links = link_columns(IMAGE_COLS, ctx, rules, enabled=F.col("is_first"))
    wide = wide.withColumns(links)
    review = {name: F.lit("") for name, _ in rules.review_columns if name not in source_cols}
    wide = wide.withColumns(review)
    layout = (
        ["position", "seq_no", "seq_label"]
        + source_cols
        + ["first_amt", "invoice_total", *IMAGE_COLS]
        + list(links)
        + ["filing_name"]
        + list(review)
        + ["period"]
    )
    return wide.select(*layout)


# Columns of the report's line-level result.
REPORT_COLUMNS = ["row_id", "position", "invoice_no", "seq_no", "first_amt", "invoice_total", "filing_name",
                  *IMAGE_COLS]


def audit_report_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The period report over the tables in ``data_dir``: one row per kept line."""
    ledger = read_ledger(spark, data_dir, NARROW)
    xref = read_table(spark, data_dir, CROSSWALK)
    return audit_report(ledger, xref, year, months, rules, wide=False).select(*REPORT_COLUMNS)


def full_report_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The wide report (every source column, links, review columns) over ``data_dir``."""
    ledger = read_ledger(spark, data_dir)
    xref = read_table(spark, data_dir, CROSSWALK)
    return audit_report(ledger, xref, year, months, rules, wide=True)


def material_invoice_lines_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of the period's material invoices, with their counted amount and total."""
    year, months = check_period(year, months)
    ledger = read_ledger(spark, data_dir, NARROW)
    kept, _ = material_report_lines(ledger, year, months, rules)
    return kept.select("row_id", "invoice_no", "first_amt", "invoice_total")


def material_invoices_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per material invoice of the period: total, lines, repeated lines and vendors."""
    year, months = check_period(year, months)
    ledger = read_ledger(spark, data_dir, NARROW)
    kept, _ = material_report_lines(ledger, year, months, rules)
    return kept.groupBy("invoice_no").agg(
        F.first("invoice_total").alias("invoice_total"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count(F.when(F.col("is_repeat"), F.lit(1))).cast("long").alias("repeat_lines"),
        F.countDistinct("vendor_name").cast("long").alias("vendor_count"),
    )


def report_numbering_job(spark: SparkSession, data_dir: str, stamp: str = "2401",
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Positions, sequence numbers and filing names over the whole ledger."""
    ledger = read_ledger(spark, data_dir, NARROW)
    kept = material_lines(
        flag_repeats(ledger.where(~starts_with_any("invoice_no", rules.excluded_prefixes)), with_totals=True),
        rules,
    )
    numbered = number_report(kept, stamp)
    return numbered.select("row_id", "position", "seq_no", "seq_label", "filing_name")


def audit_report_by_month(ledger: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One report per month in one job: exact month filter, repeats and totals per
    month, numbering restarted per month.  ``ledger`` needs ``inv_ts``."""
    year, months = check_period(year, months)
    return report_months(ledger.where(in_period("inv_ts", year, months)), rules)


def report_months(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Kept and numbered lines of every month (``period``) that ``ledger`` has dates in; undated lines are left out."""
    lines = ledger.select(*NARROW, "inv_ts").where(F.col("inv_ts").isNotNull())
    lines = lines.where(~starts_with_any("invoice_no", rules.excluded_prefixes))
    lines = lines.withColumn("period", F.date_format("inv_ts", "yyyyMM"))
    flagged = flag_repeats(lines, with_totals=True, scope=("period",))
    kept = material_lines(flagged, rules)
    stamp = F.substring("period", 3, 4)
    numbered = number_rows(kept, report_order(), run_col="invoice_no", group_cols=("period",),
                           keep=["period", "row_id", "invoice_no", "inv_ts", "first_amt", "invoice_total"])
    return numbered.withColumn("filing_name", filing_name("seq_no", "is_first", stamp))


def write_monthly_reports(reports: DataFrame, table_path: str, year: int, months) -> None:
    """Replace the report of every given month; a month without kept lines becomes empty.

    Other months stay as they are.  Read the table with ``read_parts``.
    """
    year, months = check_period(year, months)
    replace_parts(reports, table_path, "period", [period_label(year, m) for m in months], ["position"])


def audit_report_by_month_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    ledger = read_ledger(spark, data_dir, NARROW)
    out = audit_report_by_month(ledger, year, months, rules)
    return out.select("period", "row_id", "invoice_no", "seq_no", "first_amt", "invoice_total", "filing_name")


__all__ = [
    "LEDGER",
    "audit_report",
    "audit_report_by_month",
    "audit_report_by_month_job",
    "audit_report_job",
    "full_report_job",
    "material_invoice_lines_job",
    "material_invoices_job",
    "report_numbering_job",
    "report_order",
    "widen_report",
]
