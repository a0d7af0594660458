"""Ledger-level jobs: dates, period cuts, repeats, invoice totals and quality checks.

Each ``*_job`` reads the tables in a folder and returns one DataFrame; the
DataFrame-level building blocks live in ``ledger_audit.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import year_month
from ledger_audit.functions.text import matched_prefix, starts_with_any, unicode_trim
from ledger_audit.operators.numbering import number_rows
from ledger_audit.operators.period import check_period, lines_in_period, month_edges, period_bounds, period_slice
from ledger_audit.operators.repeats import (
    REPEAT_KEYS,
    TOTAL_TYPE,
    flag_repeats,
    invoice_totals,
    null_safe_join,
    totals_from_groups,
)
from ledger_audit.plans.report import DEFAULT_MONTHS, DEFAULT_YEAR, NARROW
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.sources.tables import read_ledger, table_exists

THRESHOLDS = (500, 1000, 2000, 5000, 10000, 50000)
EDGES = "_month_edges"
DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def parse_invoice_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with its parsed invoice date and whether it has one."""
    ledger = read_ledger(spark, data_dir, ["row_id"])
    return ledger.select("row_id", "inv_ts", F.col("inv_ts").isNotNull().alias("dated"))


def period_bounds_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      months=DEFAULT_MONTHS) -> DataFrame:
    """Earliest and latest date in the period and the number of matching lines."""
    return period_bounds(read_ledger(spark, data_dir, ["row_id"]), year, months)


def period_slice_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, months=DEFAULT_MONTHS,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of the padded period span with their place in date order."""
    year, months = check_period(year, months)
    ledger = read_ledger(spark, data_dir, ["row_id"])
    sliced, s = period_slice(ledger, year, months, rules)
    flagged = sliced.select(
        "row_id", "inv_ts", s.pad_flag().alias("pad"), F.lit(s.fallback).alias("fallback")
    )
    numbered = number_rows(flagged, [F.col("inv_ts").asc_nulls_last(), F.col("row_id").asc()], position="pos")
    return numbered.select("row_id", "pos", "pad", "fallback")


def lines_in_period_job(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        months=DEFAULT_MONTHS) -> DataFrame:
    """Lines dated in the year and months, without span, padding or fallback."""
    ledger = read_ledger(spark, data_dir, ["row_id"])
    return lines_in_period(ledger, year, months).select("row_id", "inv_ts", F.month("inv_ts").alias("month"))


def flag_duplicate_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line marked first-of-charge or repeat, with the amount that counts."""
    flagged = flag_repeats(read_ledger(spark, data_dir, NARROW))
    return flagged.select("row_id", "is_repeat", "first_amt", F.col("group_size").cast("long").alias("group_size"))


def invoice_totals_job(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every invoice number's deduplicated total over the whole ledger."""
    ledger = read_ledger(spark, data_dir, list(REPEAT_KEYS), with_dates=False)
    return invoice_totals(ledger, rules).select("invoice_no", "invoice_total", "line_count", "repeat_lines",
                                                "material")


def excluded_prefix_invoices_job(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Material invoices the report drops for a journal or PE prefix."""
    ledger = read_ledger(spark, data_dir, list(REPEAT_KEYS), with_dates=False)
    totals = invoice_totals(ledger, rules)
    return totals.where(F.col("material") & starts_with_any("invoice_no", rules.excluded_prefixes)).select(
        "invoice_no",
        matched_prefix("invoice_no", rules.excluded_prefixes).alias("prefix"),
        "invoice_total",
        "line_count",
    )


def shared_invoice_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers carried by two or more vendor codes."""
    ledger = read_ledger(spark, data_dir, ["invoice_no", "vendor_code", "gross_amt"], with_dates=False)
    per = ledger.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.sort_array(F.collect_set("vendor_code")).alias("vendor_codes"),
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum("gross_amt").cast(TOTAL_TYPE).alias("gross_sum"),
    )
    return per.where(F.size("vendor_codes") >= 2).select("invoice_no", "vendor_codes", "line_count", "gross_sum")


def threshold_sensitivity_job(spark: SparkSession, data_dir: str, thresholds=THRESHOLDS,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Invoices and money kept by the materiality cut at several thresholds.

    One pass: every threshold is a conditional aggregate over the invoice
    totals, then the single result row is unpivoted.
    """
    ledger = read_ledger(spark, data_dir, list(REPEAT_KEYS), with_dates=False)
    totals = invoice_totals(ledger, rules).where(~starts_with_any("invoice_no", rules.excluded_prefixes))
    a = F.abs("invoice_total")
    aggs = []
    for t in thresholds:
        keep = a >= F.lit(t)
        aggs += [
            F.count(F.when(keep, F.lit(1))).cast("long").alias(f"n{t}"),
            F.coalesce(F.sum(F.when(keep, a)), F.lit(0)).cast(TOTAL_TYPE).alias(f"s{t}"),
            F.count(F.when(keep & (F.col("invoice_total") < 0), F.lit(1))).cast("long").alias(f"c{t}"),
        ]
    wide = totals.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"n{t}").alias("invoices"),
                 F.col(f"s{t}").alias("abs_total"), F.col(f"c{t}").alias("credits"))
        for t in thresholds
    ])
    return wide.select(F.inline(rows))


def credit_invoices_job(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Material credit invoices with their first date and vendor."""
    ledger = read_ledger(spark, data_dir, [*REPEAT_KEYS, "vendor_code"])
    totals = invoice_totals(ledger.select(*REPEAT_KEYS), rules)
    attrs = ledger.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min("inv_ts").alias("first_ts"), F.min("vendor_code").alias("vendor_code")
    )
    credits = totals.where(
        (F.col("invoice_total") <= -F.lit(rules.threshold)) & ~starts_with_any("invoice_no", rules.excluded_prefixes)
    )
    return credits.join(attrs, "invoice_no").select("invoice_no", "invoice_total", "first_ts", "vendor_code")


def late_lines_job(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Dated lines loaded more than ``days`` whole days after their invoice date."""
    ledger = read_ledger(spark, data_dir, ["row_id", "invoice_no", "loaded_at"])
    late = F.datediff(F.to_date("loaded_at"), F.to_date("inv_ts"))
    return ledger.where(F.col("inv_ts").isNotNull() & (late > days)).select(
        "row_id", "invoice_no", year_month("inv_ts").alias("month"), late.cast("int").alias("days_late")
    )


def changed_periods(ledger: DataFrame, cutoff: str) -> DataFrame:
    """Invoice months that received lines after ``cutoff``; ``ledger`` needs ``inv_ts``."""
    new = ledger.where(F.col("loaded_at") > F.lit(cutoff).cast("timestamp_ntz"))
    return new.groupBy(year_month("inv_ts").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_lines"),
        F.countDistinct("invoice_no").cast("long").alias("new_invoices"),
        F.max("loaded_at").cast("timestamp_ntz").alias("last_loaded"),
    )


def changed_periods_since_job(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Invoice months with lines loaded after the cutoff, whose reports need rebuilding."""
    return changed_periods(read_ledger(spark, data_dir, ["invoice_no", "loaded_at"]), cutoff)


def rebuild_changed_periods(spark: SparkSession, ledger: DataFrame, state_path: str, rebuild,
                            initial_cutoff: str = "1900-01-01 00:00:00") -> str:
    """Rebuild the months changed since the recorded cutoff, then record the new one.

    ``rebuild(months)`` gets the list of changed ``yyyy-MM`` months (None for
    undated lines).  The new cutoff -- the latest load time seen -- is written
    to the small table at ``state_path`` only after ``rebuild`` returns, so a
    failed rebuild is retried from the old cutoff on the next run.
    """
    cutoff = initial_cutoff
    if table_exists(spark, state_path):
        row = spark.read.parquet(state_path).orderBy(F.col("recorded_at").desc()).first()
        cutoff = row["cutoff"] if row else initial_cutoff
    changed = changed_periods(ledger, cutoff)
    summary = changed.agg(F.collect_list("month").alias("months"), F.max("last_loaded").alias("last")).first()
    if summary["last"] is None:
        return cutoff
    rebuild(list(summary["months"]))
    new_cutoff = summary["last"].isoformat(sep=" ")
    record = spark.createDataFrame([(new_cutoff, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                   "cutoff string, recorded_at timestamp_ntz")
    record.write.mode("append").parquet(state_path)
    return new_cutoff


def unparseable_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct invoice-date text that does not parse, with its counts."""
    ledger = read_ledger(spark, data_dir, ["inv_date", "source_file"])
    return ledger.where(F.col("inv_ts").isNull()).groupBy(F.col("inv_date").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("source_file").cast("long").alias("files"),
    )


def ledger_quality_profile(ledger: DataFrame) -> DataFrame:
    """Per source file: line counts and defects.  ``ledger`` needs ``inv_ts``."""
    firsts = ledger.groupBy(*REPEAT_KEYS).agg(F.min("row_id").alias("first_row_id"))
    marked = null_safe_join(ledger, firsts, REPEAT_KEYS)
    return marked.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("invoice_no").isNull(), F.lit(1))).cast("long").alias("no_invoice"),
        F.count(F.when(F.col("gross_amt").isNull(), F.lit(1))).cast("long").alias("no_amount"),
        F.count(F.when(F.col("inv_ts").isNull(), F.lit(1))).cast("long").alias("undated"),
        F.count(F.when(F.col("invoice_no") != unicode_trim("invoice_no"), F.lit(1))).cast("long").alias(
            "padded_invoice"),
        F.count(F.when(F.col("row_id") != F.col("first_row_id"), F.lit(1))).cast("long").alias("repeat_lines"),
        F.sum("gross_amt").cast(TOTAL_TYPE).alias("gross_sum"),
    )


def ledger_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir, ["row_id", *REPEAT_KEYS, "source_file"])
    return ledger_quality_profile(ledger)


def quality_gate(profile: DataFrame, max_share: dict[str, float]) -> DataFrame:
    """Files breaching the caller's limits: ``max_share`` maps a defect column of the
    profile to the largest allowed share of the file's lines."""
    breach = F.lit(False)
    reasons = []
    for col, limit in max_share.items():
        hit = (F.col(col) / F.col("lines")) > F.lit(limit)
        breach = breach | hit
        reasons.append(F.when(hit, F.lit(col)))
    return profile.withColumn("breaches", F.filter(F.array(*reasons), lambda x: x.isNotNull())).where(breach)


def without_flagged_files(ledger: DataFrame, flagged: DataFrame) -> DataFrame:
    """The ledger without the lines of files the quality gate flagged."""
    return ledger.join(flagged.select("source_file"), "source_file", "left_anti")


def stage_ledger(ledger: DataFrame) -> DataFrame:
    """Typed ledger: source columns plus ``inv_ts`` and ``month`` ('yyyy-MM' or 'undated')."""
    return ledger.withColumn("month", F.coalesce(year_month("inv_ts"), F.lit("undated")))


def write_staged_ledger(staged: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Write the staged ledger partitioned by month.

    With ``months`` only those partitions are rewritten (dynamic partition
    overwrite), so a reload touches only months whose lines changed.
    """
    out = staged if months is None else staged.where(F.col("month").isin(months))
    # Range partitioning on (month, row_id): a large month is written by several
    # tasks, and most tasks hold one month, so files stay few and large.
    (out.repartitionByRange("month", "row_id").sortWithinPartitions("month", "row_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    # The first and last line of every month, beside the partitions: period jobs
    # resolve their slice from this small table instead of a pass over the ledger.
    edges = month_edges(spark_read_staged(out.sparkSession, path, months))
    (edges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym")
     .parquet(f"{path.rstrip('/')}/{EDGES}"))


def spark_read_staged(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path).withColumn("month", F.col("month").cast("string"))
    return df if months is None else df.where(F.col("month").isin(months))


def read_staged(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A ledger staged by month and its month-edges table."""
    edges = spark.read.parquet(f"{path.rstrip('/')}/{EDGES}").withColumn("ym", F.col("ym").cast("string"))
    return spark_read_staged(spark, path), edges


def audit_report_from_staged(spark: SparkSession, staged_path: str, xref: DataFrame, year: int, months,
                             rules: Rules = DEFAULT_RULES, wide: bool = True) -> DataFrame:
    """The period report over a ledger staged by month, reading only the months it needs."""
    from ledger_audit.plans.report import audit_report

    staged, edges = read_staged(spark, staged_path)
    return audit_report(staged, xref, year, months, rules, wide=wide, edges=edges, month_col="month")


def stage_ledger_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged ledger as the period jobs read it (key columns shown)."""
    staged = stage_ledger(read_ledger(spark, data_dir))
    return staged.select("row_id", "inv_ts", "month")


def staged_since(ledger: DataFrame, cutoff: str | dt.datetime) -> list[str]:
    """Months ('yyyy-MM' or 'undated') holding lines loaded after ``cutoff``."""
    c = cutoff.isoformat(sep=" ") if isinstance(cutoff, dt.datetime) else cutoff
    rows = (stage_ledger(ledger).where(F.col("loaded_at") > F.lit(c).cast("timestamp_ntz"))
            .select("month").distinct().collect())
    return sorted(r["month"] for r in rows)


__all__ = [name for name in dir() if name.endswith("_job")] + [
    "changed_periods",
    "ledger_quality_profile",
    "quality_gate",
    "rebuild_changed_periods",
    "stage_ledger",
    "staged_since",
    "totals_from_groups",
    "without_flagged_files",
    "write_staged_ledger",
]
