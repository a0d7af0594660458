"""Vendor-level audit screens: spend, repeated billing, split bills, double billing,
digit profiles, outlying amounts, name spellings and linked vendors.

Every screen is expressed as aggregations over the ledger (with map-side
partial aggregation) and equi-joins on keys; none compares rows outside a key.
"""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledger_audit.functions.dates import year_month
from ledger_audit.functions.text import collapsed_upper, starts_with_any, unicode_trim
from ledger_audit.operators.graph import connected_components
from ledger_audit.operators.quantiles import group_medians
from ledger_audit.operators.repeats import REPEAT_KEYS, TOTAL_TYPE, invoice_totals, null_safe_join, repeat_groups
from ledger_audit.plans.report import NARROW
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_ledger


def _groups_with_dates(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Repeat groups with their size and earliest dated line."""
    return lines.groupBy(*extra_keys, *REPEAT_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("inv_ts").alias("first_ts")
    )


def vendor_monthly_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated spend per vendor code and month of each charge's earliest dated line."""
    lines = read_ledger(spark, data_dir, [*REPEAT_KEYS, "vendor_code"]).where(F.col("vendor_code").isNotNull())
    groups = _groups_with_dates(lines, ("vendor_code",)).where(F.col("first_ts").isNotNull())
    return groups.groupBy("vendor_code", year_month("first_ts").alias("month")).agg(
        F.coalesce(F.sum("gross_amt"), F.lit(0)).cast(TOTAL_TYPE).alias("gross"),
        F.sum("n").cast("long").alias("lines"),
        F.sum(F.col("n") - 1).cast("long").alias("repeats"),
        F.countDistinct("invoice_no").cast("long").alias("invoices"),
    )


def property_category_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated spend per property, normalised category and year."""
    lines = read_ledger(spark, data_dir, list(REPEAT_KEYS))
    groups = _groups_with_dates(lines).where(F.col("first_ts").isNotNull())
    return groups.groupBy(
        "property", F.upper(unicode_trim("billing_cat")).alias("category"), F.year("first_ts").alias("year")
    ).agg(
        F.coalesce(F.sum("gross_amt"), F.lit(0)).cast(TOTAL_TYPE).alias("gross"),
        F.sum("n").cast("long").alias("lines"),
    )


def vendor_invoices(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every invoice with its deduplicated total, vendor (smallest non-null code),
    earliest parsed date and whether the report keeps it."""
    lines = read_ledger(spark, data_dir, [*REPEAT_KEYS, "vendor_code"])
    totals = invoice_totals(lines.select(*REPEAT_KEYS), rules)
    attrs = lines.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min("vendor_code").alias("vendor_code"), F.min("inv_ts").alias("first_ts")
    )
    kept = F.col("material") & ~starts_with_any("invoice_no", rules.excluded_prefixes)
    return totals.join(attrs, "invoice_no").withColumn("reported", kept)


def top_vendors_by_material_total_job(spark: SparkSession, data_dir: str, top: int = 20,
                                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The vendors carrying the most money in material invoices, ranked."""
    inv = vendor_invoices(spark, data_dir, rules).where(F.col("reported") & F.col("vendor_code").isNotNull())
    per = inv.groupBy("vendor_code").agg(
        F.sum(F.abs("invoice_total")).cast(TOTAL_TYPE).alias("material_abs"),
        F.count(F.lit(1)).cast("long").alias("invoices"),
    )
    best = per.orderBy(F.col("material_abs").desc(), F.col("vendor_code").asc()).limit(top)
    w = Window.orderBy(F.col("material_abs").desc(), F.col("vendor_code").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "vendor_code", "material_abs", "invoices")


def duplicate_charge_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor code: repeated charge lines, their amount and the groups involved."""
    lines = read_ledger(spark, data_dir, [*NARROW, "vendor_code"])
    repeats = _repeat_lines_with_group(lines)
    return repeats.groupBy("vendor_code").agg(
        F.count(F.when(F.col("is_repeat"), F.lit(1))).cast("long").alias("extra_lines"),
        F.coalesce(F.sum(F.when(F.col("is_repeat"), F.col("gross_amt"))), F.lit(0)).cast(TOTAL_TYPE).alias(
            "extra_amount"),
        F.countDistinct(F.when(F.col("group_size") >= 2, F.col("first_row_id"))).cast("long").alias("groups"),
    ).where(F.col("extra_lines") > 0)


def _repeat_lines_with_group(lines: DataFrame) -> DataFrame:
    """Lines with repeat flag, group size and the group's first row id."""
    groups = repeat_groups(lines)
    joined = null_safe_join(lines, groups, REPEAT_KEYS)
    return joined.withColumn("is_repeat", F.col("row_id") != F.col("first_row_id"))


def invoice_line_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice: lines, properties, vendors, date range, undated lines and gross."""
    lines = read_ledger(spark, data_dir, ["invoice_no", "property", "vendor_code", "gross_amt"])
    return lines.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("property").cast("long").alias("properties"),
        F.countDistinct("vendor_code").cast("long").alias("vendors"),
        F.min("inv_ts").alias("first_ts"),
        F.max("inv_ts").alias("last_ts"),
        F.count(F.when(F.col("inv_ts").isNull(), F.lit(1))).cast("long").alias("undated"),
        F.sum("gross_amt").cast(TOTAL_TYPE).alias("gross_sum"),
    )


def threshold_splitting_suspects_job(spark: SparkSession, data_dir: str, low: int = 1800, min_near: int = 3,
                                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Vendor-months with several invoices just under the materiality cut."""
    inv = vendor_invoices(spark, data_dir, rules).where(
        F.col("vendor_code").isNotNull() & F.col("first_ts").isNotNull()
        & (F.col("invoice_total") >= F.lit(low)) & (F.col("invoice_total") < F.lit(rules.threshold))
    )
    per = inv.groupBy("vendor_code", year_month("first_ts").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("near"),
        F.sum("invoice_total").cast(TOTAL_TYPE).alias("near_total"),
    )
    return per.where(F.col("near") >= min_near)


def same_amount_other_invoice_job(spark: SparkSession, data_dir: str, max_days: int = 30,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pairs of a vendor's invoices with equal totals dated at most ``max_days`` apart.

    The self-join is keyed on (vendor, total, time bucket of ``max_days`` days),
    each invoice also offered to the previous bucket, so only invoices in
    neighbouring buckets are ever compared.
    """
    inv = vendor_invoices(spark, data_dir, rules).where(
        F.col("vendor_code").isNotNull() & F.col("first_ts").isNotNull() & (F.col("invoice_total") != 0)
    ).select("invoice_no", "vendor_code", "invoice_total",
             F.datediff(F.to_date("first_ts"), F.lit("1970-01-01").cast("date")).alias("day"))
    inv = inv.withColumn("bucket", F.floor(F.col("day") / F.lit(max_days + 1)).cast("long"))
    left = inv.select(*[F.col(c).alias(f"a_{c}") for c in inv.columns])
    right = inv.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)))
    right = right.select(*[F.col(c).alias(f"b_{c}") for c in right.columns])
    pairs = left.join(
        right,
        (F.col("a_vendor_code") == F.col("b_vendor_code"))
        & (F.col("a_invoice_total") == F.col("b_invoice_total"))
        & (F.col("a_bucket") == F.col("b_bucket")),
    ).where((F.col("a_invoice_no") != F.col("b_invoice_no"))
            & (F.abs(F.col("a_day") - F.col("b_day")) <= max_days))
    return pairs.select(
        F.least("a_invoice_no", "b_invoice_no").alias("invoice_a"),
        F.greatest("a_invoice_no", "b_invoice_no").alias("invoice_b"),
        F.col("a_vendor_code").alias("vendor_code"),
        F.col("a_invoice_total").alias("invoice_total"),
        F.abs(F.col("a_day") - F.col("b_day")).cast("int").alias("days"),
    ).distinct()


def _amount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_ledger(spark, data_dir, ["row_id", "vendor_code", "gross_amt"], with_dates=False)
    return lines.where(F.col("vendor_code").isNotNull() & F.col("gross_amt").isNotNull() & (F.col("gross_amt") != 0))


def benford_first_digit_job(spark: SparkSession, data_dir: str, min_lines: int = 100) -> DataFrame:
    """First-digit shares per vendor against Benford's law, with the mean absolute deviation."""
    lines = _amount_lines(spark, data_dir)
    digit = F.regexp_extract(F.abs("gross_amt").cast("string"), r"([1-9])", 1).cast("int")
    per = lines.groupBy("vendor_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        *[F.count(F.when(digit == d, F.lit(1))).cast("long").alias(f"d{d}") for d in range(1, 10)],
    ).where(F.col("n") >= min_lines)
    rows = F.array(*[
        F.struct(F.lit(d).alias("digit"), F.col(f"d{d}").alias("lines"),
                 F.lit(math.log10(1 + 1 / d)).alias("expected"))
        for d in range(1, 10)
    ])
    long = per.select("vendor_code", "n", F.inline(rows)).withColumn(
        "share", F.col("lines") / F.col("n"))
    mad = long.groupBy("vendor_code").agg((F.sum(F.abs(F.col("share") - F.col("expected"))) / 9).alias("mad"))
    return long.join(mad, "vendor_code").select(
        "vendor_code", F.col("digit").cast("int").alias("digit"), "lines", F.col("share").cast("double"),
        F.col("expected").cast("double"), F.col("mad").cast("double"),
    )


def amount_anomalies_job(spark: SparkSession, data_dir: str, min_lines: int = 30, cut: float = 5.0) -> DataFrame:
    """Lines far from their vendor's usual amount by a robust z-score on log amounts.

    Both medians (of the log amounts, then of their absolute deviations) are
    exact and found by ranking over a distributed sort, so a vendor with a
    third of all lines is never handled in one task.
    """
    lines = _amount_lines(spark, data_dir).withColumn("x", F.ln(F.abs("gross_amt").cast("double")))
    med = group_medians(lines, "vendor_code", "x", "row_id", "m").where(F.col("n") >= min_lines)
    dev = lines.join(med.select("vendor_code", "m"), "vendor_code").withColumn("d", F.abs(F.col("x") - F.col("m")))
    dev = dev.checkpoint(eager=True)
    mad = group_medians(dev, "vendor_code", "d", "row_id", "s").where(F.col("s") > 0)
    scored = dev.join(mad.select("vendor_code", "s"), "vendor_code").withColumn(
        "score", F.col("d") / (F.lit(1.4826) * F.col("s")))
    return scored.where(F.col("score") > cut).select("row_id", "vendor_code", "gross_amt",
                                                     F.col("score").cast("double"))


def vendor_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor codes whose lines spell the name more than one way."""
    lines = read_ledger(spark, data_dir, ["vendor_code", "vendor_name"], with_dates=False)
    counts = lines.where(F.col("vendor_code").isNotNull() & F.col("vendor_name").isNotNull()).groupBy(
        "vendor_code", "vendor_name").agg(F.count(F.lit(1)).alias("c"))
    per = counts.groupBy("vendor_code").agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("vendor_name"))).alias("best"),
        F.sum("c").alias("total"),
    ).where(F.col("variants") >= 2)
    return per.select("vendor_code", "variants", F.col("best.vendor_name").alias("usual"),
                      ((-F.col("best.neg")) / F.col("total")).cast("double").alias("usual_share"))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (null stays null)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def vendor_name_resolution(lines: DataFrame) -> DataFrame:
    """Every raw vendor-name spelling with the canonical spelling of its normal form.

    Only the distinct spellings (with their line counts) reach Python, for the
    NFC step; the rest are JVM expressions and aggregations.
    """
    ship_package(lines.sparkSession)
    spellings = lines.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("c"))
    keyed = spellings.withColumn("norm", collapsed_upper(nfc("vendor_name")))
    canon = keyed.groupBy("norm").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("vendor_name"))).getField("vendor_name").alias("canonical"),
        F.count(F.lit(1)).cast("long").alias("spellings"),
    )
    return keyed.join(canon, "norm").select("vendor_name", "canonical", "spellings")


def vendor_name_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_name_resolution(read_ledger(spark, data_dir, ["vendor_name"], with_dates=False))


def vendor_invoice_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor codes linked, transitively, by shared invoice numbers."""
    lines = read_ledger(spark, data_dir, ["vendor_code", "invoice_no"], with_dates=False).where(
        F.col("vendor_code").isNotNull())
    nodes = lines.select(F.col("vendor_code").alias("id")).distinct()
    pairs = lines.where(F.col("invoice_no").isNotNull()).select("invoice_no", "vendor_code").distinct()
    # Star edges: every code of an invoice links to the invoice's smallest code,
    # which connects the same components as all pairs without emitting them.
    hub = pairs.groupBy("invoice_no").agg(F.min("vendor_code").alias("hub"))
    edges = pairs.join(hub, "invoice_no").select(F.col("hub").alias("src"), F.col("vendor_code").alias("dst"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comps.join(sizes, "component").select(F.col("id").alias("vendor_code"), "component", "size")


def review_sample_invoices_job(spark: SparkSession, data_dir: str, seed: int = 20240101, per_vendor: int = 5,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A reproducible random sample of up to ``per_vendor`` reported invoices per vendor.

    Each invoice gets a pseudo-random key from a 64-bit hash of (seed, invoice
    number); the smallest keys of each vendor win, so every subset of the
    vendor's invoices is equally likely and the same seed gives the same rows.
    The per-vendor cut is a ranked window with a limit, which Spark applies
    partially before the shuffle.
    """
    inv = vendor_invoices(spark, data_dir, rules).where(F.col("reported") & F.col("vendor_code").isNotNull())
    keyed = inv.withColumn("k", F.xxhash64(F.lit(int(seed)), F.col("invoice_no")))
    w = Window.partitionBy("vendor_code").orderBy("k", "invoice_no")
    return keyed.withColumn("r", F.row_number().over(w)).where(F.col("r") <= per_vendor).select(
        "vendor_code", "invoice_no", "invoice_total")


__all__ = [n for n in dir() if n.endswith("_job")] + ["nfc", "vendor_invoices", "vendor_name_resolution"]


@F.pandas_udf(StringType())
def loose_name(s: pd.Series) -> pd.Series:
    """Name key that ignores accents, punctuation, case and spacing."""

    def key(v):
        if v is None:
            return None
        base = "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))
        base = "".join(ch if ch.isalnum() else " " for ch in base)
        return " ".join(base.upper().split())

    return s.map(key)


def vendor_name_clusters(lines: DataFrame, telling_length: int = 6) -> DataFrame:
    """Cluster vendor-name spellings that differ by accents, punctuation, case,
    spacing or one typo.

    Spellings with the same loose key (accents, punctuation and spacing
    dropped, upper case) are one cluster; names without letters or digits stand
    for themselves.  Keys one edit apart are linked too if both have
    ``telling_length`` characters, or if one vendor code bills under both: every
    key is expanded to its one-character deletions and keys sharing an
    expansion are joined -- an equi-join, so only true near neighbours are ever
    compared -- then checked with ``levenshtein``.  Clusters are the connected
    components of those links.  ``canonical`` is the cluster's spelling on most
    lines (ties: smallest text).
    """
    ship_package(lines.sparkSession)
    spellings = lines.where(F.col("vendor_name").isNotNull()).groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("c"))
    keyed = spellings.withColumn(
        "k", F.coalesce(F.nullif(loose_name("vendor_name"), F.lit("")), "vendor_name")).checkpoint(eager=True)
    keys = keyed.select("k").distinct()
    # The key itself (i = 0) and the key without its i-th character (i = 1..n).
    deletions = F.expr("transform(sequence(0, length(k)), i -> IF(i = 0, k, concat(substr(k, 1, i - 1), substr(k, i + 1))))")
    variants = keys.select("k", F.explode(deletions).alias("v")).distinct()
    a = variants.select(F.col("k").alias("src"), "v")
    b = variants.select(F.col("k").alias("dst"), "v")
    near = a.join(b, "v").where((F.col("src") < F.col("dst")) & (F.levenshtein("src", "dst") <= 1)).select(
        "src", "dst").distinct().checkpoint(eager=True)
    telling = F.least(F.length("src"), F.length("dst")) >= telling_length
    codes = lines.where(F.col("vendor_code").isNotNull()).select("vendor_name", "vendor_code").distinct().join(
        keyed, "vendor_name").select("k", "vendor_code").distinct()
    same_code = (near.where(~telling).join(codes.withColumnRenamed("k", "src"), "src")
                 .join(codes.withColumnRenamed("k", "dst"), ["dst", "vendor_code"]).select("src", "dst"))
    edges = near.where(telling).unionByName(same_code)
    comps = connected_components(keys.select(F.col("k").alias("id")), edges)
    members = keyed.join(comps.withColumnRenamed("id", "k"), "k")
    per = members.groupBy("component").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("vendor_name"))).getField("vendor_name").alias("canonical"),
        F.count(F.lit(1)).cast("long").alias("spellings"),
        F.sum("c").cast("long").alias("cluster_lines"),
    )
    return members.join(per, "component").select(
        "vendor_name", "canonical", "spellings", F.col("c").cast("long").alias("lines"), "cluster_lines")


def vendor_name_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_name_clusters(read_ledger(spark, data_dir, ["vendor_name", "vendor_code"], with_dates=False))
