"""Streaming jobs over ledger lines as they load.

* ``ingest``: lines into the ledger table exactly once; lines sent again are
  recognised by ``row_id`` among the stored ones of their load days;
* ``material_invoices``: invoice totals and material flags kept current, late
  lines included, with repeat groups de-duplicated in the state store;
* ``late_line_alerts``: lines loaded more than 90 days after their invoice
  date, each alerted once;
* ``vendor_daily_loads``: lines, gross and distinct invoices per vendor and load
  day, kept per (vendor, day, invoice) so no state key grows with a busy vendor.

Every job takes the folder of the source table and a work folder for its
checkpoint and sink, and returns the sink's content once caught up.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import parse_invoice_date
from ledger_audit.functions.text import starts_with_any
from ledger_audit.operators.repeats import REPEAT_KEYS, TOTAL_TYPE
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import work_path
from ledger_audit.sources.tables import LEDGER, table_exists
from ledger_audit.streaming.common import (
    read_keyed,
    read_stream,
    run_all_until_caught_up,
    run_until_caught_up,
)

ALERT_COLUMNS = ("row_id", "invoice_no", "inv_ts", "loaded_at")


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or work_path(spark, name)


def _append_new_lines(table: str) -> Callable[[DataFrame, int], None]:
    """Sink that appends the lines of a batch that ``table`` doesn't hold yet.

    A line sent again has the load time it had at first, so a batch is compared only with
    stored lines between its first and last load day.  Each batch is one partition, whatever
    the number of its load days; a repeated batch writes the same one again.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["row_id"]).withColumn("load_day", F.to_date("loaded_at"))
        if table_exists(spark, table):
            first, last = batch.select(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
            stored = spark.read.parquet(table).where(
                (F.col("batch") != batch_id) & F.col("load_day").between(F.lit(first), F.lit(last)))
            lines = lines.join(stored.select("row_id"), "row_id", "left_anti")
        (lines.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))

    return append


def ingest(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Append ledger lines to the ledger table at ``{work_dir}/table`` exactly once, in whatever order they arrive."""
    table = os.path.join(work_dir, "table")
    lines = read_stream(spark, source_dir, LEDGER, max_files_per_trigger)
    run_until_caught_up(lines.writeStream.foreachBatch(_append_new_lines(table))
                        .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    return table


def stream_ledger_ingest_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The ledger table after ingesting every line of the source stream."""
    wd = _work(spark, work_dir, "ledger-ingest")
    table = ingest(spark, data_dir, wd)
    return spark.read.parquet(table).select("row_id", "invoice_no", "gross_amt", "loaded_at")


def material_invoices(spark: SparkSession, source_dir: str, work_dir: str, rules: Rules = DEFAULT_RULES,
                      max_files_per_trigger: int | None = None) -> str:
    """Keep invoice totals current as lines stream in.

    Two queries over the line stream, both in update mode with no watermark,
    so a late line for an old invoice still counts:

    * totals: ``dropDuplicates`` on the five repeat keys (state per repeat
      group, spread over the state store's partitions) feeding a running sum
      per invoice number -- each group's amount counts once however often its
      lines arrive;
    * last load: the greatest ``loaded_at`` per invoice over all its lines.

    Each micro-batch appends the changed invoices to a keyed table (newest
    batch wins), so a replayed batch changes nothing.  Reading joins the two
    tables by invoice number.
    """
    lines = read_stream(spark, source_dir, LEDGER, max_files_per_trigger).select(*REPEAT_KEYS, "loaded_at").where(
        F.col("invoice_no").isNotNull())
    totals = lines.dropDuplicates(list(REPEAT_KEYS)).groupBy("invoice_no").agg(
        F.sum("gross_amt").cast(TOTAL_TYPE).alias("gross"))
    loads = lines.groupBy("invoice_no").agg(F.max("loaded_at").alias("last_loaded"))
    writers = []
    for name, agg in (("totals", totals), ("loads", loads)):
        path = os.path.join(work_dir, name)

        def merge(batch: DataFrame, batch_id: int, path: str = path) -> None:
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

        writers.append(agg.writeStream.outputMode("update").foreachBatch(merge)
                       .option("checkpointLocation", os.path.join(work_dir, f"checkpoint-{name}")))
    run_all_until_caught_up(writers)
    return work_dir


def invoice_table(spark: SparkSession, work_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current invoice totals, material flags and last load times of the stream."""
    totals = read_keyed(spark, os.path.join(work_dir, "totals"), ["invoice_no"], ["batch_id"]).select("invoice_no", "gross")
    loads = read_keyed(spark, os.path.join(work_dir, "loads"), ["invoice_no"], ["batch_id"]).select("invoice_no", "last_loaded")
    total = F.coalesce(F.col("gross"), F.lit(0)).cast(TOTAL_TYPE)
    return totals.join(loads, "invoice_no").select(
        "invoice_no", total.alias("invoice_total"),
        ((F.abs(total) >= F.lit(rules.threshold)) & ~starts_with_any("invoice_no", rules.excluded_prefixes)).alias(
            "material"),
        "last_loaded",
    )


def stream_material_invoices_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The invoice table after the whole stream: totals, material flag, last load."""
    wd = _work(spark, work_dir, "material-invoices")
    return invoice_table(spark, material_invoices(spark, data_dir, wd))


def late_line_alerts(spark: SparkSession, source_dir: str, work_dir: str, days: int = 90,
                     max_files_per_trigger: int | None = None) -> str:
    """Alert once on each dated line loaded more than ``days`` x 24 hours after its invoice date."""
    lines = read_stream(spark, source_dir, LEDGER, max_files_per_trigger)
    late = lines.withColumn("inv_ts", parse_invoice_date("inv_date")).where(
        F.col("inv_ts").isNotNull()
        & (F.col("loaded_at") > F.col("inv_ts") + F.make_dt_interval(F.lit(days)))
    ).select(*ALERT_COLUMNS)
    table = os.path.join(work_dir, "alerts")
    run_until_caught_up(late.writeStream.foreachBatch(_append_new_lines(table))
                        .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    return table


def stream_late_line_alerts_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    wd = _work(spark, work_dir, "late-alerts")
    return spark.read.parquet(late_line_alerts(spark, data_dir, wd)).select(*ALERT_COLUMNS)


def vendor_daily_loads(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Lines and gross per (vendor code, load day, invoice number), kept current per batch.

    The streaming aggregation's state is keyed by the full triple, so a busy
    vendor-day is spread over many state keys instead of one growing set;
    each batch's changed triples are appended to a keyed table.
    Reading the table sums the triples per vendor and day and
    counts their non-null invoice numbers, which gives exact distinct counts.
    """
    lines = read_stream(spark, source_dir, LEDGER, max_files_per_trigger)
    agg = lines.groupBy("vendor_code", F.to_date("loaded_at").alias("day"), "invoice_no").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("gross_amt").cast(TOTAL_TYPE).alias("gross"),
    )
    path = os.path.join(work_dir, "daily")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = (agg.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    run_until_caught_up(writer)
    return path


def daily_loads_table(spark: SparkSession, path: str) -> DataFrame:
    """The per-vendor, per-day view of the daily-loads table."""
    return read_keyed(spark, path, ["vendor_code", "day", "invoice_no"], ["batch_id"]).groupBy("vendor_code", "day").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast(TOTAL_TYPE).alias("gross"),
        F.count("invoice_no").cast("long").alias("invoices"),
    )


def stream_vendor_daily_loads_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    wd = _work(spark, work_dir, "vendor-daily")
    return daily_loads_table(spark, vendor_daily_loads(spark, data_dir, wd))
