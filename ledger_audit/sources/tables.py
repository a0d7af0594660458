"""Reading the audit's input tables from a folder of Parquet tables.

Each table lives at ``{data_dir}/{name}.parquet`` (a file or a folder of part
files).  Readers select only the columns a job needs, so Parquet reads just
those columns; filters written on raw columns are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import parse_invoice_date

LEDGER = "jib_lines"
CROSSWALK = "invoice_images"
IMAGE_STORE = "image_files"
REVIEWS = "review_entries"
SHEET_ROWS = "sheet_rows"
WORKBOOK_FILES = "workbook_files"
REQUESTS = "report_requests"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def read_ledger(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                with_dates: bool = True) -> DataFrame:
    """Ledger lines, with ``inv_ts`` (the parsed invoice date) when asked."""
    cols = list(columns) if columns else None
    if cols and with_dates and "inv_date" not in cols:
        cols.append("inv_date")
    df = read_table(spark, data_dir, LEDGER, cols)
    if with_dates:
        df = df.withColumn("inv_ts", parse_invoice_date(F.col("inv_date")))
        if columns and "inv_date" not in columns:
            df = df.drop("inv_date")
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
