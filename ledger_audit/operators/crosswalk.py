"""The invoice-to-scan cross-walk: one entry per invoice and the lookup.

The cross-walk lists up to four scan file names per invoice number.  Clerks
leave blank rows and later rescans, so the earliest row (lowest ``row_id``)
of an invoice number wins, even when all its slots are blank.  The lookup is
exact: no trimming, no case folding.  Blank slots (null, empty or white
space, Unicode spaces included) show as the text '0'; filled slots keep their
place and text.

Plan shape: deduplication is a ``min`` over a struct led by ``row_id`` --
a partial aggregation, so a repeated invoice number costs nothing extra.
The lookup is a left equi-join on the invoice number; the cross-walk side has
one row per invoice, and adaptive execution broadcasts it only when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.text import image_or_zero, is_blank, loose_key

IMAGE_COLS = ["image_1", "image_2", "image_3", "image_4"]


def dedupe_crosswalk(xref: DataFrame, blanks_as_zero: bool = True) -> DataFrame:
    """One row per non-null invoice number: the winning row's slots and ``rows``."""
    winner = F.min(F.struct(F.col("row_id"), *[F.col(c) for c in IMAGE_COLS])).alias("w")
    agg = xref.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        winner, F.count(F.lit(1)).cast("long").alias("rows")
    )
    slots = [F.col("w").getField(c) for c in IMAGE_COLS]
    if blanks_as_zero:
        slots = [image_or_zero(s) for s in slots]
    return agg.select(
        "invoice_no",
        *[s.alias(c) for s, c in zip(slots, IMAGE_COLS)],
        F.col("w").getField("row_id").alias("xref_row_id"),
        "rows",
    )


def attach_images(lines: DataFrame, xref: DataFrame) -> DataFrame:
    """Every line with ``image_1..4`` and ``matched``; the line count is unchanged."""
    entries = dedupe_crosswalk(xref).select(
        "invoice_no", *[F.col(c).alias(f"__x_{c}") for c in IMAGE_COLS], F.lit(True).alias("__x_hit")
    )
    joined = lines.join(entries, "invoice_no", "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(f"__x_{c}"), F.lit("0")) for c in IMAGE_COLS}
        | {"matched": F.coalesce(F.col("__x_hit"), F.lit(False))}
    ).drop(*[f"__x_{c}" for c in IMAGE_COLS], "__x_hit")


def near_matches(ledger: DataFrame, xref: DataFrame) -> DataFrame:
    """Ledger invoice numbers that miss the cross-walk exactly but match it once
    both sides are trimmed and upper-cased; ``candidate`` is the lowest-row_id match."""
    inv = ledger.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()
    exact = xref.where(F.col("invoice_no").isNotNull()).select("invoice_no").distinct()
    missing = inv.join(exact, "invoice_no", "left_anti")
    loose = (
        xref.where(F.col("invoice_no").isNotNull())
        .groupBy(loose_key("invoice_no").alias("k"))
        .agg(F.min(F.struct("row_id", "invoice_no")).getField("invoice_no").alias("candidate"))
    )
    return missing.withColumn("k", loose_key("invoice_no")).join(loose, "k").select("invoice_no", "candidate")


def orphan_entries(ledger: DataFrame, xref: DataFrame) -> DataFrame:
    """Cross-walk rows whose loosened invoice number the ledger never has."""
    keys = ledger.where(F.col("invoice_no").isNotNull()).select(loose_key("invoice_no").alias("k")).distinct()
    filled = sum((~is_blank(c)).cast("int") for c in IMAGE_COLS)
    return (
        xref.withColumn("k", loose_key("invoice_no"))
        .join(keys, "k", "left_anti")
        .select("row_id", "invoice_no", filled.cast("int").alias("filled"))
    )
