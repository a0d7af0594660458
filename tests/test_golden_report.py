"""Hand-written ledgers with known reports: spans, neighbours, repeats, pooled
invoices, runs, credits, prefixes, fallback and naming by the first typed month.

The ledger and cross-walk rows are made up for the test.  Every line's
category is LOE.
"""

import datetime as dt
import warnings
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_audit.functions.dates import parse_invoice_date
from ledger_audit.plans.report import audit_report

LEDGER = [
    (1, "Acme", "OLD-1", "P1", "9000.00", "2023-11-15"),
    (2, "Acme", "PAD-1", "P1", "2500.00", "2023-12-31"),
    (3, "Acme", "A-100", "P1", "3000.00", "2024-01-05"),
    (4, "Acme", "A-100", "P1", "3000.00", "2024-01-05"),
    (5, "Cole", "A-100", "P2", "1000.00", "2024-01-06"),
    (6, "Bolt", "B-200", "P1", "4000.00", "2024-02-10"),
    (7, "Dune", "D-1", "P1", "2000.00", "2024-03-01"),
    (8, "Dune", "D-2", "P1", "1999.99", "2024-03-02"),
    (9, "Echo", "CR-9", "P1", "-5000.00", "2024-03-03"),
    (10, "Echo", "gj-77", "P1", "8000.00", "2024-03-04"),
    (11, "Echo", "PERMIT-4", "P1", "8000.00", "2024-03-05"),
    (12, "Echo", None, "P1", "7000.00", "2024-03-06"),
    (13, "Fern", "F-1", "P1", None, "2024-03-07"),
    (14, "Gale", "PAD-2", "P1", "2200.00", "2024-04-01"),
    (15, "Gale", "PAD-2", "P2", "900.00", "2024-04-02"),
    (16, "Hart", "H-1", "P1", "6000.00", "n.d."),
]

XREF = [
    (1, "A-100", "a1.pdf", "  ", "a3.pdf", None),
    (2, "A-100", "late.pdf", None, None, None),
    (3, "B-200", None, None, None, None),
    (4, "B-200", "b.pdf", None, None, None),
    (5, "d-1", "d.pdf", None, None, None),
]


@pytest.fixture(scope="module")
def tables(spark):
    ledger = spark.createDataFrame(
        [(r, v, i, p, "LOE", None if a is None else Decimal(a), d) for r, v, i, p, a, d in LEDGER],
        "row_id bigint, vendor_name string, invoice_no string, property string, billing_cat string, "
        "gross_amt decimal(18,2), inv_date string",
    ).withColumn("inv_ts", parse_invoice_date("inv_date"))
    xref = spark.createDataFrame(
        XREF, "row_id bigint, invoice_no string, image_1 string, image_2 string, image_3 string, image_4 string")
    return ledger, xref


def run(tables, year, months, wide=False):
    ledger, xref = tables
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        df = audit_report(ledger, xref, year, months, wide=wide)
    return sorted(df.collect(), key=lambda r: r.position)


def test_case_a_span_repeats_pooling_runs_and_images(tables):
    rows = run(tables, 2024, [1, 3])
    got = [(r.row_id, str(r.first_amt), str(r.invoice_total), r.seq_no, r.filing_name, r.image_1, r.image_3)
           for r in rows]
    assert got == [
        (3, "3000.00", "4000.00", 1, "S202401-001.pdf", "a1.pdf", "a3.pdf"),
        (4, "0.00", "4000.00", 1, "0", "a1.pdf", "a3.pdf"),
        (6, "4000.00", "4000.00", 2, "S202401-002.pdf", "0", "0"),
        (5, "1000.00", "4000.00", 3, "S202401-003.pdf", "a1.pdf", "a3.pdf"),
        (2, "2500.00", "2500.00", 4, "S202401-004.pdf", "0", "0"),
        (14, "2200.00", "2200.00", 5, "S202401-005.pdf", "0", "0"),
        (7, "2000.00", "2000.00", 6, "S202401-006.pdf", "0", "0"),
        (9, "-5000.00", "-5000.00", 7, "S202401-007.pdf", "0", "0"),
    ]
    assert all(r.image_2 == "0" and r.image_4 == "0" for r in rows)
    assert [r.position for r in rows] == list(range(1, 9))


def test_case_a_links_only_on_run_starts(tables):
    rows = run(tables, 2024, [1, 3], wide=True)
    by_id = {r.row_id: r for r in rows}
    p = "F:\\Images MP-BC-AP R4Q2\\2024 Q2 Invoices\\a1.pdf"
    assert by_id[3].drive_link_1_next == f'=HYPERLINK("{p}", "{p}")'
    linked = {rid for rid, r in by_id.items()
              if any(v != "0" for k, v in r.asDict().items() if "_link_" in k)}
    assert linked == {3, 5}
    assert sum(1 for k, v in by_id[3].asDict().items() if "_link_" in k and v != "0") == 8
    assert by_id[3].combined_sales_tax == "" and by_id[3].review_notes == ""
    assert by_id[3].inv_date == "2024-01-05"


def test_case_b_undated_trailing_neighbour(tables):
    rows = run(tables, 2024, [4])
    assert [(r.row_id, r.seq_no) for r in rows] == [(16, 1), (14, 2), (15, 2)]
    assert {str(r.invoice_total) for r in rows if r.invoice_no == "PAD-2"} == {"3100.00"}


def test_case_c_empty_period_reports_whole_ledger(tables):
    ledger, xref = tables
    with pytest.warns(UserWarning, match="whole ledger"):
        audit_report(ledger, xref, 2030, [1], wide=False)
    rows = run(tables, 2030, [1])
    assert [r.row_id for r in rows] == [1, 16, 3, 4, 6, 5, 14, 15, 2, 7, 9]
    assert [r.seq_no for r in rows] == [1, 2, 3, 3, 4, 5, 6, 6, 7, 8, 9]
    assert rows[0].filing_name == "S203001-001.pdf"


def test_case_d_names_follow_first_typed_month(tables):
    rows = run(tables, 2024, [11, 1, 3], wide=True)
    assert [r.row_id for r in rows] == [3, 4, 6, 5, 2, 14, 7, 9]
    assert all(r.filing_name == "0" or r.filing_name.startswith("S202411-") for r in rows)
    first = next(r for r in rows if r.row_id == 3)
    assert "2024 Q4 Invoices" in first.web_link_1_cur and "2025 Q1 Invoices" in first.web_link_1_next


def test_bad_periods_are_rejected(tables):
    with pytest.raises(ValueError):
        run(tables, 24, [1])
    with pytest.raises(ValueError):
        run(tables, 2024, [13])


def test_dates_parse_only_real_dates(spark):
    # Made-up date texts, including impossible dates and junk.
    texts = ["2024-01-05", " 2024-01-05 ", "2024-02-30", "1/5/2024", "12/31/2024", "2/29/2023", "13/45/2023",
             "00/00/0000", "2024-01-05 13:45:10", "2024-01-05 25:00:00", "n.d.", "TBD", "", "  ", None, "1/5/24"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_invoice_date("t").alias("ts")).collect()
    assert [r.ts for r in got] == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), None, dt.datetime(2024, 1, 5), dt.datetime(2024, 12, 31),
        None, None, None, dt.datetime(2024, 1, 5, 13, 45, 10), None, None, None, None, None, None, None,
    ]


def test_dates_take_three_forms_only(spark):
    # Made-up date texts: the three forms between white space, then forms that a plain cast would read too.
    texts = ["\t1/5/2024\n", "01/05/2024 ", " 2024-01-05 00:00:00 ", "2024", "2024-01", "2024-1-5", "2024-01-05T00:00:00",
             "2024-01-05 00:00", "2024-01-05 00:00:00.5", "+2024-01-05", "2024-02-30 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_invoice_date("t").alias("ts")).collect()
    assert [r.ts for r in got] == [dt.datetime(2024, 1, 5)] * 3 + [None] * 8


def test_repartitioning_does_not_change_the_report(tables):
    ledger, xref = tables
    base = run(tables, 2024, [1, 3])
    again = sorted(audit_report(ledger.repartition(7, F.col("row_id")), xref.repartition(3), 2024, [1, 3],
                                wide=False).collect(), key=lambda r: r.position)
    assert [r.asDict() for r in again] == [r.asDict() for r in base]


def test_missing_key_columns_drop_out_of_the_keys(tables):
    ledger, xref = tables
    slim = ledger.drop("property", "billing_cat")
    rows = sorted(audit_report(slim, xref, 2024, [1, 3], wide=False).collect(), key=lambda r: r.position)
    base = run(tables, 2024, [1, 3])
    assert [(r.row_id, r.seq_no, r.filing_name) for r in rows] == [(r.row_id, r.seq_no, r.filing_name) for r in base]


def test_without_amounts_every_line_stays(tables):
    ledger, xref = tables
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        rows = sorted(audit_report(ledger.drop("gross_amt"), xref, 2024, [1, 3], wide=False).collect(),
                      key=lambda r: r.position)
    assert {r.row_id for r in rows} == {2, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14}
    assert all(r.invoice_total is None for r in rows)
    seqs = [r.seq_no for r in rows]
    assert seqs[0] == 1 and all(b - a in (0, 1) for a, b in zip(seqs, seqs[1:]))
    null_row = next(r for r in rows if r.invoice_no is None)
    assert null_row.filing_name != "0"
