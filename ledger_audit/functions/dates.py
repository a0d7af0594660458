"""Reading the invoice-date text of ledger exports.

Ledger exports carry ``inv_date`` as text in three forms -- ``yyyy-MM-dd``,
``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy`` -- next to junk such as ``n.d.`` or
``TBD``.  Every period job works on the parsed value, so the rule lives here
once.  The raw text is never changed; the parsed value is a new column.

Each form is first recognised by its exact shape and only then cast, so an
impossible date (``2024-02-30``, ``13/45/2023``) gives null instead of being
rolled over, and the result never depends on the session time zone.  Every
period job parses the whole ledger, some several times, so a text is matched
once and read by a plain cast, which is much faster than date patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes of the date text, white space around it aside.
ISO_DATE = r"^\s*(\d{4}-\d{2}-\d{2}(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)\s*$"
US_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"


def parse_invoice_date(c: Column | str) -> Column:
    """Parsed invoice date as TIMESTAMP_NTZ (midnight for date-only forms), or null."""
    col = F.col(c) if isinstance(c, str) else c
    us_as_iso = F.when(col.rlike(US_DATE), F.regexp_replace(col, US_DATE, "$3-$1-$2"))
    return F.when(col.contains("/"), us_as_iso).otherwise(F.regexp_extract(col, ISO_DATE, 1)).try_cast("timestamp_ntz")


def in_period(ts: Column | str, year: int, months) -> Column:
    """The date falls in ``year`` and one of ``months``; null dates never match."""
    col = F.col(ts) if isinstance(ts, str) else ts
    months = sorted({int(m) for m in months})
    return (
        (col >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz"))
        & (col < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
        & F.month(col).isin(months)
    )


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp, null for null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def strip_timezone(df):
    """Zone-aware timestamp columns as TIMESTAMP_NTZ with the same clock time in the
    session time zone -- what spreadsheets and text exports can hold."""
    casts = {name: F.col(name).cast("timestamp_ntz") for name, kind in df.dtypes if kind == "timestamp"}
    return df.withColumns(casts) if casts else df
