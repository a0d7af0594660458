"""Column helpers: filing names, quarter folders, scan links, blanks and typed amounts."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledger_audit.functions.amounts import parse_typed_amount
from ledger_audit.functions.links import (
    filing_name,
    hyperlink,
    period_label,
    period_stamp,
    quarter_context,
    sequence_label,
)
from ledger_audit.functions.text import image_or_zero, is_reference, starts_with_any


def test_quarters_roll_over_the_year():
    q4 = quarter_context(2024, 11)
    assert (q4.current_folder, q4.next_folder) == ("2024 Q4 Invoices", "2025 Q1 Invoices")
    q1 = quarter_context(2024, 1)
    assert (q1.current_folder, q1.next_folder) == ("2024 Q1 Invoices", "2024 Q2 Invoices")


def test_stamps_and_labels():
    assert period_stamp(2024, 3) == "2403"
    assert period_stamp(1997, 12) == "9712"
    assert period_label(2024, 3) == "202403"


def test_names_links_and_blanks(spark):
    # Made-up image names, including a quote and blank or placeholder slots.
    rows = [(1, True, 'a"b.pdf'), (12, False, "x.pdf"), (1234, True, "0"), (5, True, " nan "), (7, True, "\u00a0"),
            (8, True, None)]
    df = spark.createDataFrame(rows, "seq long, first boolean, img string")
    got = df.select(
        sequence_label("seq").alias("label"),
        filing_name("seq", "first", "2401").alias("name"),
        hyperlink(image_or_zero("img"), "F:", "2024 Q1 Invoices").alias("link"),
        image_or_zero("img").alias("slot"),
        is_reference("img").alias("ref"),
    ).collect()
    assert [r.label for r in got] == ["001", "012", "1234", "005", "007", "008"]
    assert [r.name for r in got] == ["S202401-001.pdf", "0", "S202401-1234.pdf", "S202401-005.pdf",
                                     "S202401-007.pdf", "S202401-008.pdf"]
    p = 'F:\\Images MP-BC-AP R4Q2\\2024 Q1 Invoices\\a""b.pdf'
    assert got[0].link == f'=HYPERLINK("{p}", "{p}")'
    assert [r.link for r in got[2:]] == ["0", "0", "0", "0"]
    assert [r.slot for r in got] == ['a"b.pdf', "x.pdf", "0", " nan ", "0", "0"]
    assert [r.ref for r in got] == [True, True, False, False, False, False]


def test_prefixes_are_literal_and_untrimmed(spark):
    df = spark.createDataFrame([("GJ-1",), ("gj-2",), (" GJ-3",), ("PERMIT-4",), ("PENDING",), ("INV-5",), (None,)],
                               "inv string")
    got = [r.x for r in df.select(starts_with_any("inv", ("GJ", "PE")).alias("x")).collect()]
    assert got == [True, True, False, True, True, False, False]


def test_typed_amounts(spark):
    # Made-up amounts as reviewers type them.
    texts = ["12.34", "$1,234.56", "  7 ", "n/a", "", "0", "6.760", "-3.5", "$ 12", "1e3", "$$5", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_typed_amount(F.col("t")).alias("a")).collect()
    assert [r.a for r in got] == [Decimal("12.34"), Decimal("1234.56"), Decimal("7.00"), None, None,
                                  Decimal("0.00"), Decimal("6.76"), Decimal("-3.50"), Decimal("12.00"), None,
                                  None, None]
