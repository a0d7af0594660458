"""Exact medians per group at scale.

A median needs the middle-ranked values of each group.  Ranks come from the
global numbering scan (``numbering.number_rows``) over a range-partitioned
sort, so a group holding a third of all rows is spread over many tasks and no
group's values are ever gathered in one place; the group sizes are a plain
aggregation.  The median is the mean of the values at ranks
``floor((n + 1) / 2)`` and ``ceil((n + 1) / 2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.numbering import number_rows


def group_medians(df: DataFrame, group: str, value: str, tie: str, name: str = "median") -> DataFrame:
    """``(group, n, name)``: the exact median of ``value`` per ``group``; ``tie`` is a
    unique column that makes the order of equal values deterministic."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    ranked = number_rows(df.select(group, value, tie), [F.col(value).asc(), F.col(tie).asc()],
                         group_cols=(group,), position="rank")
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    middle = ranked.join(sizes, group).where((F.col("rank") == lo) | (F.col("rank") == hi))
    return middle.groupBy(group).agg(F.first("n").alias("n"), F.avg(value).alias(name))
