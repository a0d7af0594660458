"""The writing steps around the queries: staged months, quality gates, cutoffs,
rejects, quarantines, keyed merges, monthly partitions and exports.

Every table is written under the test's own temporary folder.
"""

import csv
import glob
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledger_audit.plans import ledger as ledger_jobs
from ledger_audit.plans import report, review, sinks
from ledger_audit.sources.parts import begin_parts, read_parts, unfinished_parts
from ledger_audit.sources.tables import read_ledger, read_table


def _files(path: str, part: str) -> set:
    return {(f, os.path.getmtime(f)) for f in glob.glob(os.path.join(path, part, "*.parquet"))}


def test_staged_ledger_rewrites_only_changed_months(spark, sf0001, tmp_path):
    staged = ledger_jobs.stage_ledger(read_ledger(spark, sf0001))
    path = str(tmp_path / "staged")
    ledger_jobs.write_staged_ledger(staged, path)
    months = sorted(r.month for r in spark.read.parquet(path).select("month").distinct().collect())
    assert "undated" in months and len(months) > 3
    keep, change = months[0], months[1]
    before = _files(path, f"month={keep}")
    ledger_jobs.write_staged_ledger(staged, path, months=[change])
    assert _files(path, f"month={keep}") == before
    assert spark.read.parquet(path).count() == staged.count()


def test_quality_gate_leaves_flagged_files_out(spark, odd):
    lines = read_ledger(spark, odd, ["row_id", "vendor_name", "invoice_no", "property", "billing_cat", "gross_amt",
                                     "source_file"])
    profile = ledger_jobs.ledger_quality_profile(lines)
    flagged = ledger_jobs.quality_gate(profile, {"undated": 0.05, "no_invoice": 0.05})
    bad = {r.source_file for r in flagged.collect()}
    assert bad
    for r in flagged.collect():
        assert r.breaches and set(r.breaches) <= {"undated", "no_invoice"}
    kept = ledger_jobs.without_flagged_files(lines, flagged)
    assert not {r.source_file for r in kept.select("source_file").distinct().collect()} & bad
    assert kept.count() + lines.where(F.col("source_file").isin(list(bad))).count() == lines.count()


def test_cutoff_recorded_only_after_rebuild(spark, sf0001, tmp_path):
    lines = read_ledger(spark, sf0001, ["invoice_no", "loaded_at"])
    state = str(tmp_path / "cutoff")
    seen = []

    def fail(months):
        raise RuntimeError("rebuild failed")

    with pytest.raises(RuntimeError):
        ledger_jobs.rebuild_changed_periods(spark, lines, state, fail)
    assert not os.path.exists(state)
    cutoff = ledger_jobs.rebuild_changed_periods(spark, lines, state, seen.append)
    assert seen and cutoff == lines.agg(F.max("loaded_at")).first()[0].isoformat(sep=" ")
    again = []
    assert ledger_jobs.rebuild_changed_periods(spark, lines, state, again.append) == cutoff
    assert again == []


def test_review_table_merge_keeps_newest(spark, sf001):
    entries = read_table(spark, sf001, "review_entries")
    cut = entries.agg(F.percentile_approx("entered_at", 0.5)).first()[0]
    late, early = entries.where(F.col("entered_at") >= F.lit(cut)), entries.where(F.col("entered_at") < F.lit(cut))
    # Newer entries are merged first; the older ones arrive afterwards.
    table = review.upsert_review_table(None, late)
    table = review.upsert_review_table(table, early)
    want = review.latest_review_values(entries)
    cols = ["row_id", "field", "value", "reviewer", "entry_id", "versions"]
    assert sorted(map(tuple, table.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str)


def test_monthly_reports_rerun_one_month(spark, sf001, tmp_path):
    path = str(tmp_path / "monthly")
    by_month = report.audit_report_by_month(read_ledger(spark, sf001, report.NARROW), 2024, [1, 2, 3])
    report.write_monthly_reports(by_month, path, 2024, [1, 2, 3])
    before = _files(path, "run=*/period=*")
    again = report.audit_report_by_month(read_ledger(spark, sf001, report.NARROW), 2024, [2])
    report.write_monthly_reports(again, path, 2024, [2])
    new = _files(path, "run=*/period=*") - before
    assert before <= _files(path, "run=*/period=*") and new and all("period=202402" in f for f, _ in new)
    stored = read_parts(spark, path, "period")
    assert sorted(stored.select("period", "row_id").collect()) == sorted(by_month.select("period", "row_id").collect())


def test_a_period_is_replaced_whole_or_not_at_all(spark, tmp_path):
    path = str(tmp_path / "table")

    def rows(ids):
        return spark.createDataFrame([(i, i) for i in ids], "position long, row_id long")

    def stored(period):
        return sorted(r.row_id for r in read_parts(spark, path, "period", [period]).collect())

    sinks.write_report_period(rows([1, 2, 3]), path, "202401")
    sinks.write_report_period(rows([7]), path, "202402")
    # A write that stops after some rows: the old ones stay in force.
    run = begin_parts(spark, path, ["202401"])
    rows([9]).write.parquet(f"{path}/run={run}/period=202401")
    assert stored("202401") == [1, 2, 3] and unfinished_parts(spark, path) == ["202401"]
    assert sinks.write_report_period(rows([4, 5]), path, "202401") == {"period": "202401", "partial_before": True, "rows": 2}
    assert stored("202401") == [4, 5] and unfinished_parts(spark, path) == []
    # A run without rows leaves none behind.
    assert sinks.write_report_period(rows([]), path, "202401")["rows"] == 0
    assert stored("202401") == [] and stored("202402") == [7]
    assert read_parts(spark, path, "period").columns == ["position", "row_id", "period"]


def test_export_round_trip(spark, sf001, tmp_path):
    wide = report.full_report_job(spark, sf001).checkpoint(eager=True)
    # A made-up line text starting with '=' that must not become a formula.
    wide = wide.withColumn("line_desc", F.when(F.col("position") == 1, F.lit("=SUM(A1:A9)"))
                           .otherwise(F.col("line_desc")))
    path = sinks.export_report_file(wide, str(tmp_path / "out"), 2024, [1, 2, 3])
    assert Path(path).name == "2024 01 Sales Tax - NNOGC PY d1-4-4"
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, newline="") as fh:
            reader = csv.DictReader(fh)
            rows.extend(reader)
    assert len(rows) == wide.count()
    assert list(rows[0])[:2] == ["For Sequence #", "Sequence #"]
    assert "www.dropbox.com Link to Image 1 for Q1" in rows[0] and "F drive Link to Image 4 for Q2" in rows[0]
    assert rows[0]["Line Desc"] == "'=SUM(A1:A9)"
    seqs = [int(r["For Sequence #"]) for r in rows]
    assert seqs == sorted(seqs) and seqs[0] == 1
    links = [v for r in rows for k, v in r.items() if "Link to Image" in k and v != "0"]
    assert links and all(v.startswith('=HYPERLINK("') for v in links)


def test_reviewed_report_carries_reviewer_values(spark, sf001):
    got = review.reviewed_report_job(spark, sf001)
    entries = review.latest_review_values(read_table(spark, sf001, "review_entries"))
    typed = entries.where("field = 'combined_sales_tax'").where(F.col("value").rlike(r"^\s*\$?[0-9,]+\.?[0-9]*\s*$"))
    row = got.join(typed.select("row_id", "value"), "row_id").first()
    assert row is not None and row.combined_sales_tax is not None
    wide = report.full_report_job(spark, sf001)
    assert got.count() == wide.count()
    unreviewed = got.join(entries.select("row_id").distinct(), "row_id", "left_anti")
    assert unreviewed.where(F.col("combined_sales_tax").isNotNull()).count() == 0
