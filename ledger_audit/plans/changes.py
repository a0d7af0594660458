"""What late ledger lines change in a report that is already filed.

Lines keep arriving after a period was filed.  One of them can lift an invoice over
the threshold, repeat a charge or shift the period's span, and every filing number
behind it moves.  Reviewers need just the report lines that differ, as filed and as
of now.

Both reports come from the same steps, not from two runs: one aggregate finds the
months' edges with and without the late lines, one grouping of repeated charges gives
both totals of an invoice, and one sort numbers the kept lines of both reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.links import filing_name, period_stamp
from ledger_audit.functions.text import starts_with_any
from ledger_audit.operators.numbering import number_rows
from ledger_audit.operators.period import check_period, month_edges, resolve_slice
from ledger_audit.operators.repeats import REPEAT_KEYS, TOTAL_TYPE
from ledger_audit.plans.report import DEFAULT_MONTHS, DEFAULT_YEAR, NARROW, report_order
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import checkpoint_dir
from ledger_audit.sources.tables import read_ledger

FILED_AT = "2024-04-15 00:00:00"
VERSIONS = ("old", "new")


def both_totals(lines: DataFrame) -> DataFrame:
    """Per invoice number its total over the lines ``in_old`` and over those ``in_new``, repeated charges counted once."""
    charges = lines.groupBy(*REPEAT_KEYS).agg(*(F.max(f"in_{v}").alias(f"in_{v}") for v in VERSIONS))
    return charges.groupBy("invoice_no").agg(*(
        F.coalesce(F.sum(F.when(F.col(f"in_{v}"), F.col("gross_amt"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"{v}_total")
        for v in VERSIONS))


def report_changes(ledger: DataFrame, year: int, months, filed_at: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report lines whose total, filing number or filing name differs from the report filed at ``filed_at``.

    ``ledger`` needs the line keys, ``inv_ts`` and ``loaded_at``; a line without a load
    time counts as late.  A line in one of the reports only has nulls for the other.
    """
    year, months = check_period(year, months)
    checkpoint_dir(ledger.sparkSession)
    on_time = F.coalesce(F.col("loaded_at") <= F.lit(filed_at).cast("timestamp_ntz"), F.lit(False))
    lines = ledger.select(*NARROW, "inv_ts", on_time.alias("on_time"))
    edges = month_edges(lines, ("on_time",)).checkpoint()
    now = edges.groupBy("ym").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    filed = resolve_slice(lines.where("on_time"), year, months, rules, edges.where("on_time"))
    current = resolve_slice(lines, year, months, rules, now)
    lines = lines.withColumns({"in_old": F.col("on_time") & F.coalesce(filed.predicate(), F.lit(False)),
                               "in_new": F.coalesce(current.predicate(), F.lit(False))})
    lines = lines.where((F.col("in_old") | F.col("in_new")) & F.col("invoice_no").isNotNull()
                        & ~starts_with_any("invoice_no", rules.excluded_prefixes))

    def material(version: str):
        return F.abs(f"{version}_total") >= F.lit(rules.threshold)

    totals = both_totals(lines).where(material("old") | material("new"))
    entries = F.array(*(F.struct(F.lit(v).alias("version"), F.col(f"{v}_total").alias("invoice_total"),
                                 (F.col(f"in_{v}") & material(v)).alias("kept")) for v in VERSIONS))
    kept = (lines.join(totals, "invoice_no").select(*NARROW, "inv_ts", F.inline(entries))
            .where("kept").drop("kept"))
    numbered = number_rows(kept, report_order(), run_col="invoice_no", group_cols=("version",)).withColumn(
        "filing_name", filing_name("seq_no", "is_first", period_stamp(year, months[0])))
    fields = {"total": "invoice_total", "seq_no": "seq_no", "filing_name": "filing_name"}
    sides = [F.max(F.when(F.col("version") == v, F.col(source))).alias(f"{v}_{name}")
             for name, source in fields.items() for v in VERSIONS]
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in fields]
    return numbered.groupBy("row_id", "invoice_no").agg(*sides).where(~(same[0] & same[1] & same[2]))


def report_diff_after_late_lines_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                                     filed_at: str = FILED_AT, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What lines loaded after ``filed_at`` change in the period's report."""
    return report_changes(read_ledger(spark, data_dir, [*NARROW, "loaded_at"]), year, months, filed_at, rules)
