"""Cutting the ledger to a report period.

A period is a year and the months typed for it.  The report does not filter
on those months: it takes the *span* from the first to the last line dated in
the period, in date order (date, undated last, then ``row_id``), plus one
neighbouring line on each side.  Months between typed months are therefore
included ('1, 3' includes February, '12, 1' the whole year), and the line
after the span may be undated.  When no line is dated in the period the
report falls back to the whole ledger.

Plan shape: one aggregation per calendar month (a row per month reaches the
driver) gives the bounds and the neighbours, so nothing is sorted globally;
the slice itself is a plain filter with literal bounds, which prunes month
partitions of a staged ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.dates import in_period
from ledger_audit.rules import DEFAULT_RULES, Rules

UNDATED = "~"
# Partition value of undated lines in a ledger staged by month.
STAGED_UNDATED = "undated"


def check_period(year: int, months) -> tuple[int, list[int]]:
    """Validate a period: a four-digit year and months 1-12, at least one."""
    months = [int(m) for m in months]
    if not (1000 <= int(year) <= 9999):
        raise ValueError(f"year must have four digits: {year!r}")
    if not months or any(m < 1 or m > 12 for m in months):
        raise ValueError(f"months must be 1-12: {months!r}")
    return int(year), months


def lines_in_period(lines: DataFrame, year: int, months) -> DataFrame:
    """Lines dated in ``year`` and one of ``months``: no span, no padding, no fallback."""
    year, months = check_period(year, months)
    return lines.where(in_period("inv_ts", year, months))


def period_bounds(lines: DataFrame, year: int, months) -> DataFrame:
    """One row: earliest and latest matching date and the number of matches."""
    year, months = check_period(year, months)
    m = in_period("inv_ts", year, months)
    return lines.agg(
        F.min(F.when(m, F.col("inv_ts"))).alias("first_ts"),
        F.max(F.when(m, F.col("inv_ts"))).alias("last_ts"),
        F.count(F.when(m, F.lit(1))).cast("long").alias("matches"),
    )


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Slice:
    """Resolved bounds of a period slice."""

    first_ts: object
    last_ts: object
    before_ids: tuple[int, ...]
    after_ids: tuple[int, ...]
    empty: bool = False
    months: tuple[str, ...] = ()

    @property
    def fallback(self) -> bool:
        return self.first_ts is None and not self.empty

    def predicate(self, month_col: str | None = None) -> Column:
        """The slice as a filter.  With ``month_col`` (a ledger staged by month,
        undated lines under ``'undated'``) it also names the months it needs, so
        only those partitions are read."""
        if self.empty:
            return F.lit(False)
        if self.fallback:
            return F.lit(True)
        span = F.col("inv_ts").between(ts_literal(self.first_ts), ts_literal(self.last_ts))
        pads = list(self.before_ids) + list(self.after_ids)
        cond = span | F.col("row_id").isin(pads) if pads else span
        if month_col and self.months:
            cond = F.col(month_col).isin([STAGED_UNDATED if m == UNDATED else m for m in self.months]) & cond
        return cond

    def pad_flag(self) -> Column:
        pads = list(self.before_ids) + list(self.after_ids)
        return F.col("row_id").isin(pads) if pads else F.lit(False)


def month_edges(lines: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """First and last line, in date order, of every calendar month that has lines.

    Undated lines form a last pseudo-month ``'~'`` (it sorts after every
    ``yyyy-MM``), as date order puts them last.  One row per month, and per value of
    the ``scope`` columns.
    """
    key = F.struct(F.col("inv_ts").isNull().alias("undated"), F.col("inv_ts").alias("ts"), F.col("row_id"))
    return lines.groupBy(*scope, F.coalesce(F.date_format("inv_ts", "yyyy-MM"), F.lit(UNDATED)).alias("ym")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("lines"))


def resolve_slice(lines: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES,
                  edges: DataFrame | None = None) -> Slice:
    """Find the period's span and its neighbouring lines in one pass over the ledger.

    Every line of a calendar month in the period matches, so the first
    matching line is the first line of the earliest matching month and the
    last is the last line of the latest one; the neighbour before is the last
    line of the month before, the neighbour after the first line of the month
    after (or the first undated line).  All of that comes from ``month_edges``,
    one row per calendar month.  More than one neighbour per side is found
    with two top-``pad`` scans.
    """
    year, months = check_period(year, months)
    edges = {r["ym"]: r for r in (edges if edges is not None else month_edges(lines)).collect()}
    wanted = {f"{year:04d}-{m:02d}" for m in months}
    hit = sorted(ym for ym in edges if ym in wanted)
    if not hit:
        return Slice(None, None, (), (), empty=not rules.fallback_all)
    lo, hi = edges[hit[0]]["first"], edges[hit[-1]]["last"]
    if rules.pad != 1:
        return _padded_slice(lines, lo["ts"], hi["ts"], rules.pad)
    earlier = [ym for ym in edges if ym < hit[0]]
    later = [ym for ym in edges if ym > hit[-1]]
    before = (edges[max(earlier)]["last"]["row_id"],) if earlier else ()
    after = (edges[min(later)]["first"]["row_id"],) if later else ()
    span = [ym for ym in edges if hit[0] <= ym <= hit[-1]]
    pad_months = ([max(earlier)] if earlier else []) + ([min(later)] if later else [])
    return Slice(lo["ts"], hi["ts"], before, after, months=tuple(sorted(set(span + pad_months))))


def _padded_slice(lines: DataFrame, first_ts, last_ts, pad: int) -> Slice:
    before_ids: tuple[int, ...] = ()
    after_ids: tuple[int, ...] = ()
    if pad > 0:
        lo, hi = ts_literal(first_ts), ts_literal(last_ts)
        before = (lines.where(F.col("inv_ts") < lo)
                  .orderBy(F.col("inv_ts").desc(), F.col("row_id").desc()).limit(pad)
                  .select("row_id").collect())
        after = (lines.where((F.col("inv_ts") > hi) | F.col("inv_ts").isNull())
                 .orderBy(F.col("inv_ts").asc_nulls_last(), F.col("row_id").asc()).limit(pad)
                 .select("row_id").collect())
        before_ids = tuple(int(r["row_id"]) for r in before)
        after_ids = tuple(int(r["row_id"]) for r in after)
    return Slice(first_ts, last_ts, before_ids, after_ids)


def period_slice(lines: DataFrame, year: int, months, rules: Rules = DEFAULT_RULES,
                 edges: DataFrame | None = None, month_col: str | None = None) -> tuple[DataFrame, Slice]:
    """The lines a period report starts from, and the resolved slice.

    For a ledger staged by month, pass its stored ``edges`` (see
    ``month_edges``) and its ``month_col``: the slice then needs no pass over
    the ledger to resolve and reads only the months it covers.
    """
    s = resolve_slice(lines, year, months, rules, edges)
    return lines.where(s.predicate(month_col)), s
