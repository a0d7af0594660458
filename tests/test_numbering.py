"""The global numbering scan against a brute-force pandas computation.

Tiny Arrow batches and many sort partitions put group and run boundaries
across batches and partitions; groups range from one huge group to many tiny
ones, and run values include nulls.
"""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledger_audit.operators.numbering import number_rows


def brute(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["g", "k"]).copy()
    out = []
    for _, grp in pdf.groupby("g", sort=True):
        prev = None
        has_prev = False
        seq = 0
        for i, (k, v) in enumerate(zip(grp.k, grp.v), start=1):
            start = not (has_prev and v is not None and prev is not None and v == prev)
            seq += int(start)
            out.append((k, i, start, seq, prev if has_prev else None))
            prev, has_prev = v, True
    return pd.DataFrame(out, columns=["k", "position", "is_first", "seq_no", "prev_v"])


@pytest.mark.parametrize("groups", [1, 3, 400])
def test_numbering_matches_brute_force(spark, groups):
    rnd = random.Random(groups)
    rows = []
    for k in range(3000):
        g = rnd.randrange(groups)
        v = rnd.choice(["a", "b", None, "c"]) if rnd.random() < 0.5 else rows[-1][2] if rows else "a"
        rows.append((k, g, v))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.createDataFrame(rows, "k long, g long, v string").repartition(5)
        got = number_rows(df, [F.col("k").asc()], run_col="v", group_cols=("g",), lag="prev_v").toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    want = brute(pd.DataFrame(rows, columns=["k", "g", "v"]).astype(object))
    merged = got.merge(want, on="k", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    for c in ("position", "is_first", "seq_no"):
        assert (merged[c] == merged[f"{c}_want"]).all(), c
    assert [None if pd.isna(x) else x for x in merged.prev_v] == [None if x is None else x for x in merged.prev_v_want]


def test_columns_only_sorted_by_are_not_returned(spark):
    rows = spark.createDataFrame([(1, "b", "x"), (2, "a", "y"), (3, "c", "y")], "row_id long, name string, run string")
    out = number_rows(rows, [F.col("name"), F.col("row_id")], run_col="run", keep=["row_id", "run"])
    assert "name" not in out.columns
    assert sorted((r.position, r.row_id, r.seq_no) for r in out.collect()) == [(1, 2, 1), (2, 1, 2), (3, 3, 3)]
