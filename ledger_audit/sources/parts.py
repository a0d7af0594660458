"""Tables whose parts (say, periods) are replaced as a whole.

Each write puts its rows in a folder of its own, ``run=<id>/<column>=<part>``, and then adds
one small file to the table's log that names the run for all parts written.  Readers follow the
log.  A write that stops at any point therefore leaves the earlier rows in force, and a write
without rows leaves its parts empty.  Folders of replaced runs are no longer read; they stay until
the table's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_audit.sources.tables import table_exists

LOG = "_log"
LOG_SCHEMA = "part string, run string, done boolean, rows long, columns string, at timestamp_ntz"


def _record(spark: SparkSession, path: str, run: str, rows: dict[str, int | None], columns: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(part, run, n is not None, n, columns, now) for part, n in rows.items()]
    # One file, which appears whole or not at all.
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{LOG}")


def _latest(spark: SparkSession, path: str, done_only: bool) -> dict[str, T.Row]:
    """The newest log entry of each part."""
    if not table_exists(spark, f"{path}/{LOG}"):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/{LOG}")
    newest = log.where(F.col("done") | F.lit(not done_only)).groupBy("part").agg(
        F.max(F.struct("at", "done", "run", "rows", "columns")).alias("entry"))
    return {r["part"]: r["entry"] for r in newest.collect()}


def unfinished_parts(spark: SparkSession, path: str) -> list[str]:
    """Parts whose last write began but did not end."""
    return sorted(part for part, entry in _latest(spark, path.rstrip("/"), done_only=False).items() if not entry["done"])


def written_parts(spark: SparkSession, path: str) -> list[str]:
    """Parts that some write has filled or emptied."""
    return sorted(_latest(spark, path.rstrip("/"), done_only=True))


def begin_parts(spark: SparkSession, path: str, parts: list[str]) -> str:
    """Log the start of a write of ``parts`` and return its run id."""
    run = uuid.uuid4().hex
    _record(spark, path.rstrip("/"), run, dict.fromkeys(parts), "")
    return run


def replace_parts(rows: DataFrame, path: str, column: str, parts: list[str], order: list[str],
                  finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, int]:
    """Make ``rows`` the whole content of ``parts`` of the table; returns the rows of each part.

    ``column`` (text) says which part a row belongs to; rows of other parts are not written.
    Files are cut and sorted by ``order``.  ``finish`` makes the stored columns from the sorted
    rows, row by row, so that long ones need not be sorted.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    run = begin_parts(spark, path, parts)
    ordered = rows.where(F.col(column).isin(parts)).repartitionByRange(column, *order).sortWithinPartitions(column, *order)
    stored = finish(ordered)
    stored.write.partitionBy(column).parquet(f"{path}/run={run}")
    written = spark.read.schema(stored.schema).parquet(f"{path}/run={run}").groupBy(column).count()
    counts = dict.fromkeys(parts, 0) | {r[column]: r["count"] for r in written.collect()}
    _record(spark, path, run, counts, stored.schema.json())
    return counts


def read_parts(spark: SparkSession, path: str, column: str, parts: list[str] | None = None) -> DataFrame:
    """The rows in force of the table, or of some of its parts.

    Columns are those of the newest write; older parts show null in columns they lack.
    """
    path = path.rstrip("/")
    current = _latest(spark, path, done_only=True)
    if not current:
        raise ValueError(f"nothing has been written to {path}")
    schema = T.StructType.fromJson(json.loads(max(current.values(), key=lambda e: e["at"])["columns"]))
    folders = [f"{path}/run={e['run']}/{column}={part}" for part, e in sorted(current.items())
               if e["rows"] and (parts is None or part in parts)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
