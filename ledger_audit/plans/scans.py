"""Cross-walk and scan-store jobs: lookups, coverage, links and store hygiene.

The report links every material invoice to its scanned images through the
cross-walk and points at quarter folders of two store roots.  These jobs
check both ends: which invoices lack scans, which references are broken,
which store files nobody references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.dates import year_month
from ledger_audit.functions.links import link_columns, quarter_context, quarter_folder
from ledger_audit.functions.text import is_blank, is_reference, starts_with_any
from ledger_audit.operators.crosswalk import IMAGE_COLS, attach_images, dedupe_crosswalk, near_matches, orphan_entries
from ledger_audit.operators.repeats import REPEAT_KEYS, invoice_totals
from ledger_audit.rules import DEFAULT_RULES, Rules
from ledger_audit.sources.tables import CROSSWALK, IMAGE_STORE, read_ledger, read_table


def dedupe_crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cross-walk entry per invoice number, earliest row winning."""
    return dedupe_crosswalk(read_table(spark, data_dir, CROSSWALK)).select("invoice_no", *IMAGE_COLS, "rows")


def attach_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan names for every ledger line by exact invoice number."""
    lines = read_ledger(spark, data_dir, ["row_id", "invoice_no"], with_dates=False)
    xref = read_table(spark, data_dir, CROSSWALK)
    return attach_images(lines, xref).select("row_id", *IMAGE_COLS, "matched")


def crosswalk_coverage_job(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per invoice month: material invoices with and without a scan entry."""
    ledger = read_ledger(spark, data_dir, list(REPEAT_KEYS))
    totals = invoice_totals(ledger.select(*REPEAT_KEYS), rules)
    material = totals.where(F.col("material") & ~starts_with_any("invoice_no", rules.excluded_prefixes))
    first = ledger.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(F.min("inv_ts").alias("first_ts"))
    xref = dedupe_crosswalk(read_table(spark, data_dir, CROSSWALK), blanks_as_zero=False)
    scanned = xref.where(~is_blank("image_1")).select("invoice_no", F.lit(True).alias("scanned"))
    per = material.join(first, "invoice_no").join(scanned, "invoice_no", "left")
    out = per.groupBy(year_month("first_ts").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.count(F.when(F.col("scanned"), F.lit(1))).cast("long").alias("with_scan"),
    )
    return out.withColumn("missing", F.col("invoices") - F.col("with_scan"))


def crosswalk_near_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger invoice numbers that miss the cross-walk only by case or edge spaces."""
    lines = read_ledger(spark, data_dir, ["invoice_no"], with_dates=False)
    return near_matches(lines, read_table(spark, data_dir, CROSSWALK))


def orphan_crosswalk_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-walk rows for invoices the ledger does not have, even loosely."""
    lines = read_ledger(spark, data_dir, ["invoice_no"], with_dates=False)
    return orphan_entries(lines, read_table(spark, data_dir, CROSSWALK))


def image_link_matrix(xref: DataFrame, year: int, first_month: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sixteen link formulas of every cross-walk invoice for a report period."""
    ctx = quarter_context(year, first_month)
    entries = dedupe_crosswalk(xref)
    links = link_columns(IMAGE_COLS, ctx, rules, names="matrix")
    ordered = [f"web_{k}_{t}" for k in range(1, 5) for t in ("cur", "next")] + \
              [f"drive_{k}_{t}" for k in range(1, 5) for t in ("cur", "next")]
    return entries.withColumns(links).select("invoice_no", *ordered)


def image_link_matrix_job(spark: SparkSession, data_dir: str, year: int = 2024, first_month: int = 1,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    return image_link_matrix(read_table(spark, data_dir, CROSSWALK), year, first_month, rules)


def broken_image_links_job(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scan references missing from the store folders their links point to.

    Each reference may sit in the quarter folder of the invoice's first date or
    of the quarter after it.  References are expanded to those two candidate
    folders and equi-joined with the store listing on (folder, file name), so
    no pair of reference and file is ever compared outside its key.
    """
    ledger = read_ledger(spark, data_dir, ["invoice_no"])
    first = (ledger.where(F.col("invoice_no").isNotNull() & F.col("inv_ts").isNotNull())
             .groupBy("invoice_no").agg(F.min("inv_ts").alias("t")))
    xref = dedupe_crosswalk(read_table(spark, data_dir, CROSSWALK), blanks_as_zero=False)
    slots = F.array(*[F.struct(F.lit(k).alias("slot"), F.col(c).alias("image"))
                      for k, c in enumerate(IMAGE_COLS, start=1)])
    refs = (first.join(xref, "invoice_no")
            .select("invoice_no", "t", F.inline(slots))
            .where(is_reference("image")))
    cands = refs.select("invoice_no", "slot", "image",
                        F.explode(F.array(quarter_folder(F.col("t")), quarter_folder(F.add_months("t", 3)))).alias("folder"))
    roots = list(rules.roots)
    store = (read_table(spark, data_dir, IMAGE_STORE, ["root", "folder", "file_name"])
             .where(F.col("root").isin(roots)).distinct())
    hits = cands.join(store, (cands.folder == store.folder) & (cands.image == store.file_name), "left")
    found = hits.groupBy("invoice_no", "slot", "image").agg(F.collect_set(store.root).alias("found"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(r) for r in roots]), F.col("found")))
    return (found.select("invoice_no", F.col("slot").cast("int").alias("slot"), "image",
                         missing.alias("missing_roots"))
            .where(F.size("missing_roots") > 0))


def image_store_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store files filed in more than one quarter folder of one root."""
    store = read_table(spark, data_dir, IMAGE_STORE, ["root", "folder", "file_name", "size_bytes"])
    per = store.groupBy("root", "file_name").agg(
        F.array_sort(F.collect_set("folder")).alias("folders"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    )
    return per.where(F.size("folders") >= 2)


def stray_image_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store files no cross-walk slot names."""
    xref = read_table(spark, data_dir, CROSSWALK)
    refs = xref.select(F.explode(F.array(*[F.col(c) for c in IMAGE_COLS])).alias("file_name")) \
        .where(F.col("file_name").isNotNull()).distinct()
    store = read_table(spark, data_dir, IMAGE_STORE, ["file_id", "root", "folder", "file_name", "size_bytes"])
    return store.join(refs, "file_name", "left_anti").select("file_id", "root", "folder", "file_name", "size_bytes")


def scans_per_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and empty files per store root and quarter folder."""
    store = read_table(spark, data_dir, IMAGE_STORE)
    return store.groupBy("root", "folder").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        F.countDistinct("file_name").cast("long").alias("distinct_names"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).cast("long").alias("empty_files"),
        F.max("modified_at").alias("last_modified"),
    )
