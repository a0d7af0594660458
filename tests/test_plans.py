"""Plan shape: pruned scans, pushed filters, map-side aggregation, partition
pruning, and no step that funnels line-level data into one task."""

import contextlib
import io

from pyspark.sql import functions as F

from ledger_audit.plans import ledger, report, sinks
from ledger_audit.sources.tables import read_ledger


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_invoice_totals_prunes_columns_and_aggregates_map_side(spark, sf0001):
    plan = physical(ledger.invoice_totals_job(spark, sf0001))
    assert ("ReadSchema: struct<vendor_name:string,invoice_no:string,property:string,billing_cat:string,"
            "gross_amt:decimal(18,2)>") in plan
    assert "IsNotNull(invoice_no)" in plan
    assert plan.count("partial_") >= 2
    assert "SinglePartition" not in plan


def test_report_steps_avoid_single_partition_exchanges(spark, sf0001):
    for job in (report.report_numbering_job, report.audit_report_job, ledger.flag_duplicate_lines_job,
                report.audit_report_by_month_job):
        plan = physical(job(spark, sf0001))
        assert "SinglePartition" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_staged_months_prune_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "staged")
    ledger.write_staged_ledger(ledger.stage_ledger(read_ledger(spark, sf0001)), path)
    q = spark.read.parquet(path).where(F.col("month").isin("2024-01", "2024-02")).select("row_id", "gross_amt")
    plan = physical(q)
    assert "PartitionFilters: [" in plan and "month" in plan and "IN (2024-01,2024-02)" in plan
    assert "ReadSchema: struct<row_id:bigint,gross_amt:decimal(18,2)>" in plan


def test_report_from_staged_ledger_reads_only_its_months(spark, sf001, tmp_path):
    from ledger_audit.plans.ledger import audit_report_from_staged
    from ledger_audit.sources.tables import read_table

    path = str(tmp_path / "staged")
    ledger.write_staged_ledger(ledger.stage_ledger(read_ledger(spark, sf001)), path)
    xref = read_table(spark, sf001, "invoice_images")
    got = audit_report_from_staged(spark, path, xref, 2024, [1, 2, 3], wide=False).select(*report.REPORT_COLUMNS)
    want = report.audit_report_job(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    plan = physical(audit_report_from_staged(spark, path, xref, 2024, [1, 2, 3], wide=True))
    assert "PartitionFilters: [" in plan and "2024-01" in plan and "2023-12" in plan


def test_wide_report_cuts_the_ledger_before_joining_it(spark, sf001):
    plan = physical(report.full_report_job(spark, sf001))
    # The kept lines come from a checkpoint, so the only dates left are those of the wide read's filter.
    assert any("2024-0" in line for line in plan.splitlines() if line.startswith("Condition"))


def test_report_is_worked_out_once_when_written(spark, tmp_path):
    lines = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(position):
        lines.add(1)
        return position

    rows = spark.range(1, 101, 1, 4).select(F.col("id").alias("row_id"), counted("id").alias("position"))
    written = sinks.write_report_period(rows, str(tmp_path / "reports"), "202401")
    assert written == {"period": "202401", "partial_before": False, "rows": 100}
    assert lines.value == 100
