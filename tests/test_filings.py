import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sql_text
from ledger_audit.plans.filings import monthly_filing_reports_job, write_monthly_filings
from ledger_audit.sources.parts import read_parts
from ledger_audit.sources.tables import CROSSWALK, read_ledger, read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_month_equals_reference_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir, sql_text("monthly_filing_reports"))
    got = monthly_filing_reports_job(spark, data_dir)
    assert got.columns == list(expected.columns)
    assert_same(got, expected)


def test_a_rerun_empties_months_without_lines(spark, sf0001, tmp_path):
    ledger, xref, path = read_ledger(spark, sf0001), read_table(spark, sf0001, CROSSWALK), str(tmp_path / "filings")
    first = write_monthly_filings(ledger, xref, path)
    gone = max(first, key=first.get)
    second = write_monthly_filings(ledger.where(F.date_format("inv_ts", "yyyyMM") != gone), xref, path)
    assert first[gone] > 0 and second == first | {gone: 0}
    assert read_parts(spark, path, "period").where(F.col("period") == gone).count() == 0
