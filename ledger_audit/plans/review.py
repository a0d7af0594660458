"""Reviewer input: current values, the wide review columns, validation and progress.

Reviewers type values into report lines; the entry table is append-only, so
the same line and field is often entered again.  The current entry of a
(line, field) is the one with the greatest ``entered_at``, ties to the greater
``entry_id``.  It is found with a ``max`` over a struct led by those two
columns -- a partial aggregation, so one busy line never lands whole in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.amounts import parse_typed_amount
from ledger_audit.operators.numbering import number_rows
from ledger_audit.rules import AMOUNT_FIELDS, TAX_STATUSES
from ledger_audit.sources.tables import REVIEWS, read_table

KEY = ["row_id", "field"]


def _latest(*payload: str) -> Column:
    return F.max(F.struct("entered_at", "entry_id", *payload))


def latest_review_values(entries: DataFrame) -> DataFrame:
    """The current entry of every (row_id, field) and how many versions it has."""
    agg = entries.groupBy(*KEY).agg(
        _latest("value", "reviewer").alias("c"), F.count(F.lit(1)).cast("long").alias("versions")
    )
    return agg.select(
        *KEY,
        F.col("c.value").alias("value"),
        F.col("c.reviewer").alias("reviewer"),
        F.col("c.entered_at").alias("entered_at"),
        F.col("c.entry_id").alias("entry_id"),
        "versions",
    )


def upsert_review_table(table: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Merge new entries into a stored review table keyed by (row_id, field).

    The stored table holds one current row per key (as ``latest_review_values``
    returns it); later entries replace older values, and an older entry
    arriving late never overwrites a newer one.
    """
    incoming = latest_review_values(entries)
    if table is None:
        return incoming
    both = table.select(*incoming.columns).unionByName(incoming)
    agg = both.groupBy(*KEY).agg(
        F.max(F.struct("entered_at", "entry_id", "value", "reviewer")).alias("c"),
        F.sum("versions").cast("long").alias("versions"),
    )
    return agg.select(*KEY, "c.value", "c.reviewer", "c.entered_at", "c.entry_id", "versions")


def write_review_table(table: DataFrame, path: str) -> None:
    """Write a new version of the keyed review table, bucketed by line for later merges."""
    table.repartition("row_id").write.mode("overwrite").parquet(path)


def latest_review_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_review_values(read_table(spark, data_dir, REVIEWS))


def review_columns(entries: DataFrame) -> DataFrame:
    """One wide row per reviewed line: current amounts of the amount fields (parsed),
    the current notes and the current tax status, in a single aggregation."""
    aggs = [
        F.max(F.when(F.col("field") == F.lit(f), F.struct("entered_at", "entry_id", "value"))).alias(f)
        for f in (*AMOUNT_FIELDS, "review_notes", "tax_status")
    ]
    wide = entries.groupBy("row_id").agg(*aggs)
    cols = [parse_typed_amount(F.col(f).getField("value")).alias(f) for f in AMOUNT_FIELDS]
    cols += [F.col("review_notes").getField("value").alias("review_notes"),
             F.col("tax_status").getField("value").alias("tax_status")]
    return wide.select("row_id", *cols)


def merge_review_into_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_columns(read_table(spark, data_dir, REVIEWS))


def merge_into_report(report: DataFrame, entries: DataFrame) -> DataFrame:
    """The report with reviewers' current values in its review columns.

    A reviewer's value replaces the report's; where a line has no entry for a
    field, a value the ledger already carried (such as the entity tax paid)
    is kept.  Columns keep their places in the report layout.
    """
    reviewed = review_columns(entries).drop("tax_status")
    fields = [c for c in reviewed.columns if c != "row_id"]
    renamed = reviewed.select("row_id", *[F.col(c).alias(f"__rv_{c}") for c in fields])
    joined = report.join(renamed, "row_id", "left")
    types = dict(reviewed.dtypes)
    merged = {}
    for c in fields:
        if c in report.columns:
            kept = F.col(c).try_cast(types[c]) if types[c] != "string" else F.nullif(F.col(c), F.lit(""))
            merged[c] = F.coalesce(F.col(f"__rv_{c}"), kept)
        else:
            merged[c] = F.col(f"__rv_{c}")
    out = joined.withColumns(merged)
    return out.select(*report.columns, *[c for c in fields if c not in report.columns])


def parse_review_amounts(entries: DataFrame) -> DataFrame:
    """Every amount entry with its parsed amount and whether it parsed."""
    amt = parse_typed_amount("value")
    return entries.where(F.col("field").isin(list(AMOUNT_FIELDS))).select(
        "entry_id", "field", "value", amt.alias("amount"), amt.isNotNull().alias("ok")
    )


def parse_review_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_review_amounts(read_table(spark, data_dir, REVIEWS))


def write_rejects(parsed: DataFrame, path: str) -> None:
    """Send entries that fail to parse to a rejects table, for the reviewer to fix."""
    parsed.where(~F.col("ok")).write.mode("append").parquet(path)


def current_status(entries: DataFrame) -> DataFrame:
    """Current tax status of every line that has one, trimmed and lower-cased."""
    cur = entries.where(F.col("field") == "tax_status").groupBy("row_id").agg(_latest("value").alias("c"))
    return cur.select("row_id", F.lower(F.regexp_replace("c.value", r"(?U)^\s+|\s+$", "")).alias("status"))


def review_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report period: invoices, lines and entries touched and outcome counts."""
    entries = read_table(spark, data_dir, REVIEWS)
    status = current_status(entries)
    lines = entries.select("period", "row_id").distinct().join(status, "row_id", "left")
    outcomes = lines.groupBy("period").agg(
        *[F.count(F.when(F.col("status") == F.lit(s), F.lit(1))).cast("long").alias(s) for s in TAX_STATUSES]
    )
    touched = entries.groupBy("period").agg(
        F.countDistinct("invoice_no").cast("long").alias("invoices"),
        F.countDistinct("row_id").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )
    return touched.join(outcomes, "period").select("period", "invoices", "lines", "entries", *TAX_STATUSES)


def reviewer_handle(c: str = "reviewer") -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def reviewer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, lines, invoices and corrections per normalised reviewer and day.

    A correction is any entry that is not the first of its (row_id, field);
    the first is found by aggregation and joined back, not by a window.
    """
    entries = read_table(spark, data_dir, REVIEWS)
    firsts = entries.groupBy(*KEY).agg(F.min(F.struct("entered_at", "entry_id")).getField("entry_id").alias("first_id"))
    marked = entries.join(firsts, KEY)
    return marked.groupBy(reviewer_handle().alias("reviewer"), F.to_date("entered_at").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.countDistinct("row_id").cast("long").alias("lines"),
        F.countDistinct("invoice_no").cast("long").alias("invoices"),
        F.count(F.when(F.col("entry_id") != F.col("first_id"), F.lit(1))).cast("long").alias("corrections"),
    )


def review_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that replaced a different earlier value of the same line and field.

    Each entry's predecessor comes from the global numbering scan (ordered by
    line, field, entry time and id), not from a window: one line and field
    with a huge history is spread over many tasks.
    """
    entries = read_table(spark, data_dir, REVIEWS)
    ordered = number_rows(entries, [F.col("entered_at").asc(), F.col("entry_id").asc()], run_col="value",
                          group_cols=tuple(KEY), position="n", lag="old_value")
    return ordered.where((F.col("n") > 1) & ~F.col("old_value").eqNullSafe(F.col("value"))).select(
        "entry_id", "row_id", "field", "old_value", F.col("value").alias("new_value"),
        F.col("reviewer").alias("changed_by"), F.col("entered_at").alias("changed_at"),
    )


def refund_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices reviewers marked refund-due, with their recorded tax amounts."""
    entries = read_table(spark, data_dir, REVIEWS)
    per_row = review_columns(entries).join(current_status(entries), "row_id", "left")
    inv = entries.where(F.col("invoice_no").isNotNull())
    links = inv.select("invoice_no", "row_id").distinct()
    per_inv = links.join(per_row, "row_id").groupBy("invoice_no").agg(
        F.max((F.col("status") == F.lit("refund_due")).cast("int")).alias("refund"),
        F.sum("combined_sales_tax").cast("decimal(28,2)").alias("combined_tax"),
        F.sum("state_sales_tax").cast("decimal(28,2)").alias("state_tax"),
        F.countDistinct("row_id").cast("long").alias("lines"),
    )
    periods = inv.groupBy("invoice_no").agg(F.max("period").alias("period"))
    return per_inv.where(F.col("refund") == 1).join(periods, "invoice_no").select(
        "invoice_no", "period", "lines", "combined_tax", "state_tax"
    )


def reviewed_report_job(spark: SparkSession, data_dir: str, year: int = 2024, months=(1, 2, 3)) -> DataFrame:
    """The period's full report with reviewers' current values in its review columns."""
    from ledger_audit.plans.report import full_report_job

    return merge_into_report(full_report_job(spark, data_dir, year, months), read_table(spark, data_dir, REVIEWS))
