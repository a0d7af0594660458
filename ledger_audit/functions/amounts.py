"""Reading money amounts typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What remains of a typed amount after clean-up must look like this to count.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_typed_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Amount typed as ``12.34``, ``$1,234.56`` or padded text, as a decimal.

    White space is removed, then one leading ``$`` and the thousands commas;
    what remains must be a plain decimal number, else the result is null, so
    ``n/a`` and empty text give null.  The value is rounded to cents.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(col, r"(?U)\s+", "")
    t = F.regexp_replace(t, r"^\$", "")
    t = F.regexp_replace(t, ",", "")
    wide = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(_DECIMAL_TEXT), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def parse_cell_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A workbook cell holding a plain decimal number, rounded to cents; else null."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    wide = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(_DECIMAL_TEXT), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))
