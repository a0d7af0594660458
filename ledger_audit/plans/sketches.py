"""Approximate vendor statistics cheap enough for dashboards over the full ledger.

Each uses a bounded-size sketch merged across partitions: a Greenwald-Khanna
quantile summary (``percentile_approx``), a DataSketches HLL sketch
(``hll_sketch_agg``; it keeps exact coupons while a group is small, so small
counts carry no error), and, for heavy hitters, per-vendor counts combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.plans.vendors import vendor_invoices
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.sources.tables import read_ledger


def approx_invoice_total_quantiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per vendor.

    ``accuracy`` bounds the rank error to ``n / accuracy``; the answers are
    always totals that occur in the data.
    """
    inv = vendor_invoices(spark, data_dir, rules).where(F.col("vendor_code").isNotNull())
    q = F.percentile_approx("invoice_total", [0.5, 0.9, 0.99], accuracy)
    per = inv.groupBy("vendor_code").agg(F.count(F.lit(1)).cast("long").alias("invoices"), q.alias("q"))
    return per.select(
        "vendor_code", "invoices",
        *[F.col("q")[i].cast("decimal(28,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_invoices_per_vendor_job(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct invoice numbers per vendor and year, with exact line counts.

    ``lg_k`` = 14 gives a relative standard error of about 0.8% in a 16 KB sketch.
    """
    lines = read_ledger(spark, data_dir, ["vendor_code", "invoice_no"]).where(
        F.col("vendor_code").isNotNull() & F.col("invoice_no").isNotNull() & F.col("inv_ts").isNotNull()
    )
    return lines.groupBy("vendor_code", F.year("inv_ts").cast("int").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", lg_k)).cast("long").alias("invoices"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def heavy_hitter_vendors_job(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Vendor codes carrying at least ``share`` of all ledger lines, in one scan.

    Per-vendor counts are combined map-side, so the shuffle carries one partial
    count per vendor and partition.  The total line count comes from the files' footers.
    """
    lines = read_ledger(spark, data_dir, ["vendor_code"], with_dates=False)
    total = lines.count()
    counts = lines.where(F.col("vendor_code").isNotNull()).groupBy("vendor_code").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= share * total).withColumn("share", F.col("est_lines") / F.lit(total))
