"""Vendor queries whose answers are approximate or random, checked by their
guarantees against brute-force answers computed in pandas."""

import math

import pandas as pd
import pytest
from conftest import duck

from ledger_audit.plans import sketches, vendors

INVOICES_SQL = """
WITH groups AS (SELECT vendor_name, invoice_no, property, billing_cat, gross_amt FROM jib_lines GROUP BY ALL),
totals AS (SELECT invoice_no, coalesce(sum(gross_amt), 0) AS total FROM groups WHERE invoice_no IS NOT NULL GROUP BY 1),
v AS (SELECT invoice_no, min(vendor_code) AS vendor_code FROM jib_lines WHERE invoice_no IS NOT NULL GROUP BY 1)
SELECT invoice_no, CAST(total AS DOUBLE) AS total, vendor_code,
       abs(total) >= 2000 AND NOT (upper(invoice_no) LIKE 'GJ%' OR upper(invoice_no) LIKE 'PE%') AS reported
FROM totals JOIN v USING (invoice_no)
"""


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_components_match_union_find(request, spark, where):
    data_dir = request.getfixturevalue(where)
    pairs = duck(data_dir, "SELECT DISTINCT vendor_code, invoice_no FROM jib_lines WHERE vendor_code IS NOT NULL")
    parent = {v: v for v in pairs.vendor_code.unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in pairs.dropna(subset=["invoice_no"]).groupby("invoice_no"):
        codes = list(grp.vendor_code)
        for c in codes[1:]:
            a, b = find(codes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = vendors.vendor_invoice_components_job(spark, data_dir).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert (r.component, r.size) == expected[r.vendor_code]


def test_review_sample_is_reproducible_and_bounded(spark, sf001):
    inv = duck(sf001, INVOICES_SQL)
    rep = inv[inv.reported & inv.vendor_code.notna()]
    a = vendors.review_sample_invoices_job(spark, sf001, seed=7).toPandas()
    b = vendors.review_sample_invoices_job(spark, sf001, seed=7).toPandas()
    c = vendors.review_sample_invoices_job(spark, sf001, seed=8).toPandas()
    key = ["vendor_code", "invoice_no"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert set(a.invoice_no) != set(c.invoice_no)
    per = rep.groupby("vendor_code").size()
    got = a.groupby("vendor_code").size()
    for v, m in per.items():
        assert got.get(v, 0) == min(5, m)
    merged = a.merge(rep, on="invoice_no")
    assert len(merged) == len(a)
    assert (merged.vendor_code_x == merged.vendor_code_y).all()
    assert all(math.isclose(float(x), y) for x, y in zip(merged.invoice_total, merged.total))


def test_review_sample_is_uniform(spark, sf001):
    # Over many seeds, each invoice of a vendor with m > 5 invoices is drawn
    # about 5/m of the time.
    inv = duck(sf001, INVOICES_SQL)
    rep = inv[inv.reported & inv.vendor_code.notna()]
    sizes = rep.groupby("vendor_code").size()
    vendor = sizes[sizes >= 8].index[0]
    m = sizes[vendor]
    hits = pd.Series(0, index=rep[rep.vendor_code == vendor].invoice_no)
    runs = 40
    for seed in range(runs):
        got = vendors.review_sample_invoices_job(spark, sf001, seed=seed).where(f"vendor_code = '{vendor}'")
        for r in got.select("invoice_no").collect():
            hits[r.invoice_no] += 1
    expected = runs * 5 / m
    assert hits.sum() == runs * 5
    assert hits.max() < expected + 4 * math.sqrt(expected) + 3


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_quantiles_within_rank_bounds(request, spark, where):
    data_dir = request.getfixturevalue(where)
    inv = duck(data_dir, INVOICES_SQL)
    inv = inv[inv.vendor_code.notna()]
    got = sketches.approx_invoice_total_quantiles_job(spark, data_dir).toPandas().set_index("vendor_code")
    assert set(got.index) == set(inv.vendor_code)
    for v, grp in inv.groupby("vendor_code"):
        totals = sorted(grp.total)
        n = len(totals)
        assert got.loc[v, "invoices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = float(got.loc[v, col])
            ranks = [i + 1 for i, t in enumerate(totals) if math.isclose(t, est, abs_tol=0.001)]
            assert ranks, (v, col, est)
            tol = 0.01 * n + 1
            assert any(abs(r - q * n) <= tol for r in ranks), (v, col, est, ranks, q * n)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_distinct_invoices_within_five_percent(request, spark, where):
    data_dir = request.getfixturevalue(where)
    truth = duck(data_dir, """
        WITH p AS (
          SELECT vendor_code, invoice_no, regexp_replace(inv_date, '^\\s+|\\s+$', '', 'g') AS t FROM jib_lines),
        d AS (
          SELECT vendor_code, invoice_no,
                 CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(t, '%Y-%m-%d')
                      WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                           THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                      WHEN regexp_full_match(t, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(t, '%m/%d/%Y') END AS ts
          FROM p)
        SELECT vendor_code, year(ts) AS year, count(DISTINCT invoice_no) AS n, count(*) AS lines FROM d
        WHERE vendor_code IS NOT NULL AND invoice_no IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
    """).set_index(["vendor_code", "year"])
    got = sketches.approx_distinct_invoices_per_vendor_job(spark, data_dir).toPandas().set_index(
        ["vendor_code", "year"])
    assert set(got.index) == set(truth.index)
    joined = got.join(truth, rsuffix="_true")
    assert (joined["lines"] == joined["lines_true"]).all()
    for r in joined.itertuples():
        assert abs(r.invoices - r.n) <= 0.05 * r.n
