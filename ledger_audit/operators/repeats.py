"""Repeated charges and invoice totals.

Ledger exports often bill the same charge twice.  Lines equal in vendor name,
invoice number, property, billing category and gross amount -- exact text,
nulls equal -- are one charge, and its amount counts once.  The first line of
a group (earliest invoice date, undated last, then lowest ``row_id``) keeps
its amount; the others get 0.  An invoice total adds one amount per group, so
invoices of different vendors sharing a number are pooled.

Plan shape: every step is an aggregation with map-side partial aggregation
(groups, then invoices), so one repeat group or one invoice holding a large
share of the ledger never lands in one task.  Line-level results join the
small per-group result back on the group keys; adaptive execution splits a
skewed join partition.  No window needs a whole group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.rules import DEFAULT_RULES, REPEAT_KEYS, Rules
from ledger_audit.functions.text import starts_with_any

TOTAL_TYPE = "decimal(28,2)"
AMOUNT_TYPE = "decimal(18,2)"


def date_order_key(ts: str = "inv_ts", row_id: str = "row_id") -> Column:
    """Sortable struct for date order: dated first by date, undated last, then row_id."""
    return F.struct(F.col(ts).isNull().alias("undated"), F.col(ts).alias("ts"), F.col(row_id).alias("row_id"))


def present_keys(df: DataFrame, keys: tuple[str, ...] = REPEAT_KEYS) -> tuple[str, ...]:
    """The repeat keys a ledger actually has; ``invoice_no`` is required.

    Ledgers exported without vendor, property, category or amount columns are
    still reported: the missing columns simply drop out of the keys.
    """
    if "invoice_no" not in df.columns:
        raise ValueError("the ledger has no invoice number column (invoice_no)")
    return tuple(k for k in keys if k in df.columns)


def repeat_groups(lines: DataFrame, keys: tuple[str, ...] = REPEAT_KEYS, with_first: bool = True,
                  scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per repeat group: the keys, ``group_size`` and ``first_row_id``.

    ``first_row_id`` is the group's first line in date order; it needs ``inv_ts``.
    ``scope`` columns (a report period, say) keep groups of different scopes apart.
    """
    aggs = [F.count(F.lit(1)).alias("group_size")]
    if with_first:
        aggs.append(F.min(date_order_key()).getField("row_id").alias("first_row_id"))
    return lines.groupBy(*scope, *keys).agg(*aggs)


def totals_from_groups(groups: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null invoice number: deduplicated total, line and repeat counts."""
    return (
        groups.where(F.col("invoice_no").isNotNull())
        .groupBy(*scope, "invoice_no")
        .agg(
            F.coalesce(F.sum("gross_amt"), F.lit(0)).cast(TOTAL_TYPE).alias("invoice_total"),
            F.sum("group_size").cast("long").alias("line_count"),
            F.sum(F.col("group_size") - 1).cast("long").alias("repeat_lines"),
        )
    )


def invoice_totals(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every invoice of ``lines`` with its deduplicated total and a material flag."""
    totals = totals_from_groups(repeat_groups(lines, with_first=False))
    return totals.withColumn("material", F.abs("invoice_total") >= F.lit(rules.threshold))


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def flag_repeats(lines: DataFrame, keys: tuple[str, ...] = REPEAT_KEYS, with_totals: bool = False,
                 scope: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``is_repeat``, ``first_amt``, ``group_size`` and, if asked,
    ``invoice_total`` (null for lines without an invoice number).

    ``lines`` needs ``row_id``, the keys and ``inv_ts``.  No line is removed.
    With ``scope``, repeats and totals are found within each scope value.
    """
    groups = repeat_groups(lines, keys, scope=scope)
    if with_totals:
        totals = totals_from_groups(groups, scope).select(*scope, "invoice_no", "invoice_total")
        groups = groups.join(totals, [*scope, "invoice_no"], "left")
    joined = null_safe_join(lines, groups, (*scope, *keys))
    is_repeat = F.col("row_id") != F.col("first_row_id")
    return (
        joined.withColumn("is_repeat", is_repeat)
        .withColumn("first_amt", F.when(is_repeat, F.lit(0)).otherwise(F.col("gross_amt")).cast(AMOUNT_TYPE))
        .drop("first_row_id")
    )


def material_lines(flagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of material invoices that the report keeps: a non-null number, an
    absolute total reaching the threshold, and no excluded prefix."""
    return flagged.where(
        F.col("invoice_no").isNotNull()
        & (F.abs("invoice_total") >= F.lit(rules.threshold))
        & ~starts_with_any("invoice_no", rules.excluded_prefixes)
    )


def invoice_attributes(lines: DataFrame) -> DataFrame:
    """Per non-null invoice number: its vendor (smallest non-null vendor code) and
    its earliest parsed date; ``lines`` needs ``inv_ts``."""
    return (
        lines.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("vendor_code").alias("vendor_code"), F.min("inv_ts").alias("first_ts"))
    )
