"""Filing names, quarter folders and scan-link formulas of the report.

Links and names follow the first month *as typed* in the request, never the
line's own date: one report is filed under one period.  A link is a
spreadsheet ``=HYPERLINK("p", "p")`` formula whose target and label are the
same path ``{root}\\{image folder}\\{yyyy} Q{n} Invoices\\{image}``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.rules import DEFAULT_RULES, Rules


def quarter_folder(day: Column) -> Column:
    """Store folder of the quarter that ``day`` lies in."""
    return F.date_format(day, "yyyy 'Q'q 'Invoices'")


@dataclass(frozen=True)
class QuarterContext:
    """The quarter of the first typed month and the quarter after it, counted from year 0."""

    number: int

    @property
    def quarter(self) -> int:
        return self.number % 4 + 1

    @property
    def next_quarter(self) -> int:
        return (self.number + 1) % 4 + 1

    @property
    def current_folder(self) -> str:
        return f"{self.number // 4} Q{self.quarter} Invoices"

    @property
    def next_folder(self) -> str:
        return f"{(self.number + 1) // 4} Q{self.next_quarter} Invoices"


def quarter_context(year: int, first_month: int) -> QuarterContext:
    return QuarterContext((12 * int(year) + int(first_month) - 1) // 3)


def period_stamp(year: int, first_month: int) -> str:
    """``yyMM`` stamp of filing names: the period label without its century."""
    return period_label(year, first_month)[2:]


def period_label(year: int, first_month: int) -> str:
    """``yyyyMM`` label of a report period, the partition value of report tables."""
    return f"{int(year):04d}{int(first_month):02d}"


def sequence_label(seq: Column | str) -> Column:
    """Sequence number zero-padded to at least three digits."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.format_string("%03d", col)


def filing_name(seq: Column | str, is_first: Column | str, stamp: str | Column) -> Column:
    """``S20{yyMM}-{seq:03d}.pdf`` on the first line of a run, else '0'."""
    first = F.col(is_first) if isinstance(is_first, str) else is_first
    st = F.lit(stamp) if isinstance(stamp, str) else stamp
    name = F.concat(F.lit("S20"), st, F.lit("-"), sequence_label(seq), F.lit(".pdf"))
    return F.when(first, name).otherwise(F.lit("0"))


def scan_path(root: str, folder: str | Column, image: Column, rules: Rules = DEFAULT_RULES) -> Column:
    fold = F.lit(folder) if isinstance(folder, str) else folder
    return F.concat(F.lit(f"{root}\\{rules.image_folder}\\"), fold, F.lit("\\"), image)


def hyperlink(image: Column | str, root: str, folder: str | Column, rules: Rules = DEFAULT_RULES,
              enabled: Column | None = None) -> Column:
    """``=HYPERLINK("p", "p")`` for a scan, or '0'.

    '0' when the slot is '0' or, trimmed, 'nan', or when ``enabled`` is false
    (the report links only the first line of a run).  A double quote inside
    the image name is doubled so the formula stays valid.
    """
    img = F.col(image) if isinstance(image, str) else image
    safe = F.replace(img, F.lit('"'), F.lit('""'))
    p = scan_path(root, folder, safe, rules)
    formula = F.concat(F.lit('=HYPERLINK("'), p, F.lit('", "'), p, F.lit('")'))
    t = F.regexp_replace(img, r"(?U)^\s+|\s+$", "")
    off = img.isNull() | (img == F.lit("0")) | (t == F.lit("nan")) | (t == F.lit(""))
    if enabled is not None:
        off = off | ~F.coalesce(enabled, F.lit(False))
    return F.when(off, F.lit("0")).otherwise(formula)


def link_columns(image_cols: list[str], ctx: QuarterContext, rules: Rules = DEFAULT_RULES,
                 enabled: Column | None = None, names: str = "report") -> dict[str, Column]:
    """The sixteen link columns: per image, current and next quarter, for each root.

    ``names='report'`` gives ``web_link_{k}_cur`` style names; ``names='matrix'``
    gives ``web_{k}_cur``.
    """
    out: dict[str, Column] = {}
    for prefix, root in (("web", rules.web_root), ("drive", rules.drive_root)):
        for k, img in enumerate(image_cols, start=1):
            for tag, folder in (("cur", ctx.current_folder), ("next", ctx.next_folder)):
                name = f"{prefix}_link_{k}_{tag}" if names == "report" else f"{prefix}_{k}_{tag}"
                out[name] = hyperlink(img, root, folder, rules, enabled)
    return out
