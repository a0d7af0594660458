"""Shared fixtures: a local Spark session, the test tables, and a result comparer.

The test tables live in the folder named by the environment variable
``TEST_DATA_DIR`` (it holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

import ledger_audit

PACKAGE_DIR = Path(ledger_audit.__file__).parent
TABLES = ["jib_lines", "invoice_images", "image_files", "review_entries", "sheet_rows", "report_requests"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledger-audit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-audit-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def sql_text(name: str) -> str:
    hits = list(PACKAGE_DIR.rglob(f"{name}.sql"))
    assert len(hits) == 1, f"expected one {name}.sql, found {hits}"
    return hits[0].read_text()


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else None
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v


def canon_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    got = spark_df.toPandas()
    columns = columns or list(expected.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns), (list(got.columns), columns)
    a, b = canon_rows(got, columns), canon_rows(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n got      {x}\n expected {y}"


def each_request(served):
    """The lines of every request, those included whose report stands under another request."""
    served = served.cache()
    lines, others = served.where("same_as is null").drop("same_as"), served.where("same_as is not null")
    assert others.where("row_id is not null").count() == 0
    others = others.select("request_id", "period", others.same_as.alias("leader"))
    shared = lines.withColumnRenamed("request_id", "leader").join(others, ["leader", "period"])
    return lines.unionByName(shared.drop("leader"))
