"""Business rules of the audit report, gathered in one immutable object.

Every job takes a ``Rules`` so a team can change the materiality cut, the
excluded invoice prefixes or the scan-store layout without touching code.
The defaults are the values the audit has always used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns that say which charges are the same charge billed again: two lines
# equal in all five (nulls equal) are repeats and count once.
REPEAT_KEYS: tuple[str, ...] = ("vendor_name", "invoice_no", "property", "billing_cat", "gross_amt")

# Review columns the report carries for people to fill in, with their display labels.
REVIEW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("combined_sales_tax", "UT + SJ Combined Sales Tax"),
    ("state_sales_tax", "Utah State Sales Tax"),
    ("county_sales_tax", "San Juan County Sales Tax"),
    ("other_local_tax", "Other local Utah tax"),
    ("other_entity_tax", "Other entity collecting tax"),
    ("tax_excluded_sum", "Sum of UT Tx Excl Chrgd by N.N."),
    ("entity_tax_paid_amt", "NNOGC Entity Tax Pd Amt"),
    ("review_notes", "Poley Team Notes"),
)

# Review fields that hold money amounts (the notes and the tax status do not).
AMOUNT_FIELDS: tuple[str, ...] = (
    "combined_sales_tax",
    "state_sales_tax",
    "county_sales_tax",
    "other_local_tax",
    "other_entity_tax",
    "tax_excluded_sum",
    "entity_tax_paid_amt",
)

# Outcomes reviewers record in the tax_status field.
TAX_STATUSES: tuple[str, ...] = ("refund_due", "exempt", "correct")


@dataclass(frozen=True)
class Rules:
    """Parameters of the audit report.

    threshold        invoices whose absolute deduplicated total reaches this are material
    excluded_prefixes invoice numbers whose upper-cased text starts with one of these
                     (journal entries and PE entries) are left out of the report
    web_root, drive_root  the two roots of the scan store the links point at
    image_folder     folder between the root and the quarter folder
    pad              out-of-period lines kept on each side of the period span
    fallback_all     report the whole ledger when no line falls in the period
    """

    threshold: int = 2000
    excluded_prefixes: tuple[str, ...] = ("GJ", "PE")
    web_root: str = "www.dropbox.com"
    drive_root: str = "F:"
    image_folder: str = "Images MP-BC-AP R4Q2"
    pad: int = 1
    fallback_all: bool = True
    review_columns: tuple[tuple[str, str], ...] = field(default=REVIEW_COLUMNS)

    @property
    def roots(self) -> tuple[str, str]:
        return (self.web_root, self.drive_root)


DEFAULT_RULES = Rules()
