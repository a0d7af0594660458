"""Learned and fuzzy queries, checked by held-out accuracy, back-tests and brute force."""

import unicodedata


from pyspark.sql import functions as F

from ledger_audit.plans import learning, vendors
from ledger_audit.plans.review import current_status
from ledger_audit.sources.tables import read_ledger, read_table


def test_tax_status_beats_majority_on_held_out_lines(spark, sf001):
    pred = learning.tax_status_classifier_job(spark, sf001)
    labels = current_status(read_table(spark, sf001, "review_entries")).where(
        F.col("status").isin("refund_due", "exempt", "correct"))
    both = pred.join(labels, "row_id").toPandas()
    assert len(both) == labels.count() == pred.count()
    assert both.predicted.isin(["refund_due", "exempt", "correct"]).all()
    assert both.p_refund.between(0, 1).all()
    held = both[both.row_id % 5 == 0]
    train = both[both.row_id % 5 != 0]
    majority = train.status.value_counts().idxmax()
    accuracy = (held.predicted == held.status).mean()
    baseline = (held.status == majority).mean()
    assert accuracy >= baseline + 0.05, (accuracy, baseline)


def test_category_model_beats_majority_on_held_out_lines(spark, sf001):
    ledger = read_ledger(spark, sf001, ["row_id", "billing_cat", "billing_cat_type", "line_desc", "vendor_code",
                                        "property"], with_dates=False)
    lines = ledger.select("row_id", F.upper(F.trim("billing_cat")).alias("category"),
                          learning._category_tokens().alias("tokens")).where(F.col("category").isNotNull())
    held_out = F.pmod(F.xxhash64("row_id"), F.lit(5)) == 0
    model = learning.billing_category_model(lines.where(~held_out))
    classes = model.stages[0].labels
    scored = model.transform(lines.where(held_out)).toPandas()
    scored["guess"] = [classes[int(p)] for p in scored.prediction]
    majority = lines.where(~held_out).groupBy("category").count().orderBy(F.desc("count")).first()[0]
    accuracy = (scored.guess == scored.category).mean()
    baseline = (scored.category == majority).mean()
    assert accuracy >= baseline + 0.05, (accuracy, baseline)
    imputed = learning.billing_category_imputation_job(spark, sf001).toPandas()
    missing = ledger.where(F.col("billing_cat").isNull() | (F.trim("billing_cat") == "")).count()
    assert len(imputed) == missing
    assert imputed.billing_cat_imputed.isin(classes).all()


def test_forecast_back_test_beats_last_quarter(spark, sf001):
    # Forecast each of the last three complete quarters from the months before
    # it and compare with repeating the previous quarter.
    ledger = read_ledger(spark, sf001, ["vendor_name", "invoice_no", "property", "billing_cat", "gross_amt",
                                        "vendor_code"])
    span, spend = learning.monthly_vendor_spend(ledger)
    last = span.agg(F.max("hi")).first()[0]
    ours, naive = 0.0, 0.0
    for back in (0, 3, 6):
        start = last // 3 * 3 - back
        fc = learning.vendor_spend_forecast(ledger, horizon_end=start - 1).toPandas()
        assert (fc.quarter == f"{start // 12} Q{start % 12 // 3 + 1}").all()
        actual = spend.where(F.col("m").between(start, start + 2)).groupBy("vendor_code").agg(
            F.sum("spend").alias("actual")).toPandas()
        before = spend.where(F.col("m").between(start - 3, start - 1)).groupBy("vendor_code").agg(
            F.sum("spend").alias("before")).toPandas()
        both = fc.merge(actual, on="vendor_code", how="left").merge(before, on="vendor_code", how="left")
        both = both.fillna({"actual": 0.0, "before": 0.0})
        ours += (both.forecast.astype(float) - both.actual).abs().mean()
        naive += (both.before - both.actual).abs().mean()
    assert ours < naive, (ours, naive)


def _key(v):
    base = "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))
    base = "".join(ch if ch.isalnum() else " " for ch in base)
    return " ".join(base.upper().split())


def _lev1(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_name_clusters_match_pairwise_brute_force(spark, odd):
    names = read_ledger(spark, odd, ["vendor_name"], with_dates=False).where(
        F.col("vendor_name").isNotNull()).groupBy("vendor_name").count().toPandas()
    names["k"] = names.vendor_name.map(_key)
    names = names[names.k != ""]
    keys = sorted(set(names.k))
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    long_keys = [k for k in keys if len(k) >= 6]
    for i, a in enumerate(long_keys):
        for b in long_keys[i + 1:]:
            if _lev1(a, b):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    names["root"] = names.k.map(find)
    expected = {frozenset(g.vendor_name) for _, g in names.groupby("root")}
    got = vendors.vendor_name_clusters_job(spark, odd).toPandas()
    assert {frozenset(g.vendor_name) for _, g in got.groupby("canonical")} == expected
    per = names.groupby("root")
    for _, g in per:
        best = g.sort_values(["count", "vendor_name"], ascending=[False, True]).vendor_name.iloc[0]
        assert set(got[got.vendor_name.isin(g.vendor_name)].canonical) == {best}

