"""Positions, run numbers and previous values over a global order, without a
one-task window.

The report numbers its lines 1..n in report order and gives every run of
equal invoice numbers one filing sequence number.  Written literally that is
a window with no partition key: the whole input in one task.  Here it is a
two-pass scan over a range-partitioned sort instead:

1. Sort by (group, order).  The sort key ends in a unique column, so range
   partitioning spreads even one huge group evenly over tasks.  The sorted
   data is checkpointed to the shared work folder: partition boundaries are
   then fixed, and a lost executor cannot move rows between the passes.
2. Pass one (``mapInPandas``) summarises every partition by its first and its
   last group only -- rows, run starts, first and last run value.  Groups in
   the middle of a partition start and end there and need nothing from
   outside, so the summary has at most two rows per partition however many
   groups there are.  It is collected and turned into the carry-in of each
   partition (a prefix scan over partitions).
3. Pass two (``mapInPandas``) continues the carried-in group and numbers all
   other groups from scratch, vectorised per batch.

A run starts where the run value differs from the previous row's in the same
group; a null run value always starts a run.  With ``lag`` the previous row's
run value in the group is returned too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_audit.session import checkpoint_dir, ship_package

_PID = "__pid"
_GRP = "__grp"

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("which", T.StringType()),
    T.StructField("grp", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("starts", T.LongType()),
    T.StructField("first_val", T.StringType()),
    T.StructField("first_null", T.BooleanType()),
    T.StructField("last_val", T.StringType()),
    T.StructField("last_null", T.BooleanType()),
])


def _batch(pdf: pd.DataFrame, run_col: str | None, carry: dict | None) -> dict:
    """Vectorised scan of one sorted batch.

    ``carry`` is the group open at the batch's start (``grp``, ``pos``,
    ``seq``, ``last``, ``last_null``), or None.  Returns per-row positions
    (and run starts, run numbers and previous values with ``run_col``) and the
    segment id of every row: 0-based runs of one group within the batch.
    """
    grp = pdf[_GRP].astype(str).to_numpy()
    n = len(grp)
    new_seg = np.ones(n, dtype=bool)
    new_seg[1:] = grp[1:] != grp[:-1]
    seg = np.cumsum(new_seg) - 1
    continues = carry is not None and grp[0] == carry["grp"]
    local = pd.Series(np.ones(n, dtype=np.int64)).groupby(seg).cumsum().to_numpy()
    pos = local + (np.where(seg == 0, carry["pos"], 0) if continues else 0)
    out = {"seg": seg, "grp": grp, "pos": pos, "continues": continues}
    if run_col is None:
        return out
    raw = pdf[run_col]
    notna = raw.notna().to_numpy()
    text = (raw if raw.dtype == object else raw.astype(str)).to_numpy(dtype=object).copy()
    text[~notna] = None
    prev = np.empty(n, dtype=object)
    prev[1:] = text[:-1]
    prev[new_seg] = None
    prev_ok = np.zeros(n, dtype=bool)
    prev_ok[1:] = notna[:-1]
    prev_ok[new_seg] = False
    has_prev = ~new_seg
    if continues:
        prev[0] = None if carry["last_null"] else carry["last"]
        prev_ok[0] = not carry["last_null"]
        has_prev[0] = True
    both = has_prev & notna & prev_ok
    same = np.zeros(n, dtype=bool)
    same[both] = text[both] == prev[both]
    starts = ~same
    seq = pd.Series(starts.astype(np.int64)).groupby(seg).cumsum().to_numpy()
    if continues:
        seq = seq + np.where(seg == 0, carry["seq"], 0)
    out.update(text=text, prev=prev, has_prev=has_prev, starts=starts, seq=seq)
    return out


def _chunk(b: dict, s: int, run_col: str | None) -> dict:
    idx = np.flatnonzero(b["seg"] == s)
    f_val = b["text"][idx[0]] if run_col else None
    l_val = b["text"][idx[-1]] if run_col else None
    return {"grp": b["grp"][idx[0]], "rows": int(len(idx)),
            "starts": int(b["starts"][idx].sum()) if run_col else 0,
            "first_val": f_val, "first_null": f_val is None, "last_val": l_val, "last_null": l_val is None}


def _summarise(run_col: str | None):
    def run(batches):
        pid, first, cur = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf[_PID].iloc[0])
            carry = None if cur is None else {"grp": cur["grp"], "pos": cur["rows"], "seq": cur["starts"],
                                              "last": cur["last_val"], "last_null": cur["last_null"]}
            b = _batch(pdf, run_col, carry)
            segs = int(b["seg"][-1]) + 1
            head = _chunk(b, 0, run_col)
            if b["continues"]:
                cur["rows"] += head["rows"]
                cur["starts"] += head["starts"]
                cur["last_val"], cur["last_null"] = head["last_val"], head["last_null"]
            else:
                if cur is not None and first is None:
                    first = cur
                cur = head
            if segs > 1:
                if first is None:
                    first = cur
                cur = _chunk(b, segs - 1, run_col)
        if pid is None:
            return
        first = first if first is not None else cur
        out = [dict(first, pid=pid, which="first")]
        if cur is not first:
            out.append(dict(cur, pid=pid, which="last"))
        yield pd.DataFrame(out, columns=[f.name for f in _SUMMARY_SCHEMA.fields])

    return run


def _carries(summary: list, with_runs: bool) -> dict:
    """Carry-in of every partition: the group left open by earlier partitions,
    with the rows and runs it already has and its last run value."""

    def extend(base, stats):
        joins = (with_runs and base is not None and not base["last_null"] and not stats["first_null"]
                 and base["last"] == stats["first_val"])
        return {"grp": stats["grp"], "pos": (base["pos"] if base else 0) + stats["rows"],
                "seq": (base["seq"] if base else 0) + stats["starts"] - (1 if joins else 0),
                "last": stats["last_val"], "last_null": stats["last_null"]}

    by_pid: dict[int, dict] = {}
    for r in summary:
        by_pid.setdefault(r["pid"], {})[r["which"]] = r
    carries = {}
    open_grp = None
    for pid in sorted(by_pid):
        first, last = by_pid[pid]["first"], by_pid[pid].get("last")
        cont = open_grp is not None and open_grp["grp"] == first["grp"]
        carries[pid] = dict(open_grp) if cont else None
        open_grp = extend(open_grp if cont else None, first) if last is None else extend(None, last)
    return carries


def _assign(run_col: str | None, carries: dict, position: str, seq: str, is_first: str, lag: str | None,
            out_cols: list[str]):
    def run(batches):
        state, started = None, False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                state, started = carries.get(int(pdf[_PID].iloc[0])), True
            b = _batch(pdf, run_col, state)
            pdf[position] = b["pos"].astype("int64")
            end = len(pdf) - 1
            state = {"grp": b["grp"][end], "pos": int(b["pos"][end]), "seq": 0, "last": None, "last_null": True}
            if run_col is not None:
                pdf[is_first] = b["starts"].astype(bool)
                pdf[seq] = b["seq"].astype("int64")
                if lag is not None:
                    pdf[lag] = b["prev"]
                state.update(seq=int(b["seq"][end]), last=b["text"][end], last_null=b["text"][end] is None)
            yield pdf[out_cols]

    return run


def number_rows(df: DataFrame, order: list[Column], run_col: str | None = None, group_cols: tuple[str, ...] = (),
                position: str = "position", seq: str = "seq_no", is_first: str = "is_first",
                lag: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``position`` (1..n in ``order`` within each group) and, with ``run_col``,
    ``is_first`` (a run starts here), ``seq`` (the run's number, from 1) and,
    if ``lag`` names a new column, the previous row's run value in the group
    as text (null on a group's first row).

    ``order`` must end in a unique column so the numbering is deterministic.
    ``keep`` names the columns to return, all by default; others are sorted by but not stored.
    Any number of groups is fine: between the passes only two summary rows per
    partition reach the driver.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    grp = F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("")
    # The sort runs its input twice (range-boundary sampling, then the sort);
    # keeping the input avoids re-running its lineage for the second pass.
    keyed = df.withColumn(_GRP, grp).persist(StorageLevel.MEMORY_AND_DISK)
    sort_keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    stored = [f for f in df.schema.fields if keep is None or f.name in keep]
    ordered = keyed.orderBy(*sort_keys).select(*[f.name for f in stored], _GRP).checkpoint(eager=True)
    keyed.unpersist()
    tagged = ordered.withColumn(_PID, F.spark_partition_id())

    # Pass one needs only the partition id, the group and the run value.
    slim = tagged.select(_PID, _GRP, *([run_col] if run_col else []))
    summary = [r.asDict() for r in slim.mapInPandas(_summarise(run_col), _SUMMARY_SCHEMA).collect()]
    carries = _carries(summary, run_col is not None)

    extra = [T.StructField(position, T.LongType(), False)]
    if run_col is not None:
        extra += [T.StructField(is_first, T.BooleanType(), False), T.StructField(seq, T.LongType(), False)]
        if lag is not None:
            extra.append(T.StructField(lag, T.StringType(), True))
    out_schema = T.StructType(stored + extra)
    out_cols = [f.name for f in out_schema.fields]
    return tagged.mapInPandas(_assign(run_col, carries, position, seq, is_first, lag, out_cols), out_schema)
