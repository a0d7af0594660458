"""Text tests and normal forms shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value made only of white space, Unicode spaces such as U+00A0 included.
_ALL_SPACE = r"(?U)^\s*$"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"
_UNICODE_SPACE_RUN = r"(?U)\s+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """Null, empty or only white space (Unicode spaces included)."""
    col = col_of(c)
    return col.isNull() | col.rlike(_ALL_SPACE)


def image_or_zero(c: Column | str) -> Column:
    """A scan slot as the report shows it: blank slots become the text '0'."""
    col = col_of(c)
    return F.when(is_blank(col), F.lit("0")).otherwise(col)


def is_reference(c: Column | str) -> Column:
    """A slot that names a file: not blank, not '0' and not 'nan' once trimmed."""
    col = col_of(c)
    t = F.regexp_replace(col, _UNICODE_EDGE_SPACE, "")
    return ~is_blank(col) & (t != F.lit("0")) & (t != F.lit("nan"))


def unicode_trim(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), _UNICODE_EDGE_SPACE, "")


def loose_key(c: Column | str) -> Column:
    """Key for matching invoice numbers that differ only by case or edge spaces."""
    return F.upper(unicode_trim(c))


def starts_with_any(c: Column | str, prefixes) -> Column:
    """Upper-cased text starts with one of ``prefixes``; null text gives false."""
    up = F.upper(col_of(c))
    test = F.lit(False)
    for p in prefixes:
        test = test | up.startswith(p.upper())
    return F.coalesce(test, F.lit(False))


def matched_prefix(c: Column | str, prefixes) -> Column:
    """The first of ``prefixes`` the upper-cased text starts with, else null."""
    up = F.upper(col_of(c))
    out = F.lit(None).cast("string")
    for p in reversed(prefixes):
        out = F.when(up.startswith(p.upper()), F.lit(p)).otherwise(out)
    return out


def collapsed_upper(c: Column | str) -> Column:
    """Trimmed, white-space runs collapsed to one space, upper-cased."""
    return F.upper(F.regexp_replace(unicode_trim(c), _UNICODE_SPACE_RUN, " "))
