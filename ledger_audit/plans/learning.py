"""Learning from the ledger and the reviewers: tax-outcome classifier, billing
category imputation and vendor spend forecasts.

Models are Spark ML pipelines (or closed-form aggregates), so training and
scoring are distributed jobs over the full tables; no data is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.text import unicode_trim
from ledger_audit.operators.repeats import REPEAT_KEYS, invoice_totals
from ledger_audit.plans.review import current_status
from ledger_audit.rules import DEFAULT_RULES, TAX_STATUSES, Rules
from ledger_audit.sources.tables import REVIEWS, read_ledger, read_table

HOLD_OUT_MODULUS = 5


def line_features(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ledger line: its own attributes and its invoice's deduplicated total and size."""
    totals = invoice_totals(ledger.select(*REPEAT_KEYS), rules).select("invoice_no", "invoice_total", "line_count")
    lines = ledger.select(
        "row_id", "invoice_no", "vendor_code", "billing_cat_type",
        F.upper(unicode_trim("billing_cat")).alias("category"),
        F.col("gross_amt").cast("double").alias("amount"),
        F.col("entity_tax_paid_amt").isNotNull().cast("double").alias("tax_paid"),
    )
    feats = lines.join(totals, "invoice_no", "left")
    return feats.select(
        "row_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("category", "billing_cat_type", "vendor_code")],
        F.log1p(F.abs(F.coalesce("amount", F.lit(0.0)))).alias("log_amount"),
        (F.coalesce("amount", F.lit(0.0)) < 0).cast("double").alias("credit"),
        F.log1p(F.abs(F.coalesce(F.col("invoice_total").cast("double"), F.lit(0.0)))).alias("log_invoice_total"),
        F.log1p(F.coalesce(F.col("line_count").cast("double"), F.lit(1.0))).alias("log_invoice_lines"),
        "tax_paid",
    )


def _status_pipeline() -> Pipeline:
    cats = ["category", "billing_cat_type", "vendor_code"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["log_amount", "credit", "log_invoice_total", "log_invoice_lines",
                                                "tax_paid"],
        outputCol="features",
    )
    label = StringIndexer(inputCol="status", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, label, model])


def tax_status_classifier(ledger: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predicted tax outcome and refund probability for every labelled line.

    Lines whose ``row_id`` is divisible by 5 are held out of training, so their
    predictions measure the model.  Labels are the current tax status of each
    line, trimmed and lower-cased.
    """
    labels = current_status(entries).where(F.col("status").isin(list(TAX_STATUSES)))
    # Every labelled line is scored; one missing from the ledger gets neutral features.
    data = labels.join(line_features(ledger, rules), "row_id", "left").fillna(
        "(none)", ["category", "billing_cat_type", "vendor_code"]).fillna(
        0.0, ["log_amount", "credit", "log_invoice_total", "log_invoice_lines", "tax_paid"])
    train = data.where(F.col("row_id") % HOLD_OUT_MODULUS != 0)
    fitted = _status_pipeline().fit(train)
    classes = fitted.stages[-2].labels
    scored = fitted.transform(data)
    probs = vector_to_array("probability")
    refund_ix = classes.index("refund_due") if "refund_due" in classes else None
    predicted = F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1)
    p_refund = probs[refund_ix] if refund_ix is not None else F.lit(0.0)
    return scored.select("row_id", predicted.alias("predicted"), p_refund.cast("double").alias("p_refund"))


def tax_status_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir, ["row_id", *REPEAT_KEYS, "vendor_code", "billing_cat_type", "entity_tax_paid_amt"],
                         with_dates=False)
    return tax_status_classifier(ledger, read_table(spark, data_dir, REVIEWS))


def _category_tokens() -> F.Column:
    words = F.split(F.lower(F.coalesce(F.col("line_desc"), F.lit(""))), r"[^\p{L}\p{N}]+")
    words = F.filter(words, lambda w: w != "")
    extra = F.array(
        F.concat(F.lit("vendor="), F.coalesce(F.col("vendor_code"), F.lit("none"))),
        F.concat(F.lit("property="), F.coalesce(F.col("property"), F.lit("none"))),
        F.concat(F.lit("type="), F.coalesce(F.col("billing_cat_type"), F.lit("none"))),
    )
    return F.concat(words, extra)


def billing_category_model(known: DataFrame):
    """A Naive Bayes model of the (normalised) category from description words,
    vendor, property and category type; ``known`` needs a ``category`` column."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ])
    return pipeline.fit(known)


def billing_category_imputation(ledger: DataFrame) -> DataFrame:
    """Every line without a usable billing category, with the imputed category and
    the model's probability for it.  Known categories are compared upper-cased
    and trimmed, so 'loe' and 'LOE' are one class."""
    lines = ledger.select(
        "row_id", "billing_cat", F.upper(unicode_trim("billing_cat")).alias("category"),
        _category_tokens().alias("tokens"),
    )
    missing = F.col("category").isNull() | (F.col("category") == "")
    known = lines.where(~missing)
    model = billing_category_model(known)
    classes = model.stages[0].labels
    scored = model.transform(lines.where(missing))
    probs = vector_to_array("probability")
    best = F.array_max(probs)
    return scored.select(
        "row_id",
        F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("prediction").cast("int") + 1).alias(
            "billing_cat_imputed"),
        best.cast("double").alias("confidence"),
    )


def billing_category_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir, ["row_id", "billing_cat", "billing_cat_type", "line_desc", "vendor_code",
                                           "property"], with_dates=False)
    return billing_category_imputation(ledger)


def monthly_vendor_spend(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicated spend per vendor code and month index (year * 12 + month - 1),
    each charge placed by its earliest dated line, and each vendor's first and
    last month."""
    groups = ledger.where(F.col("vendor_code").isNotNull()).groupBy("vendor_code", *REPEAT_KEYS).agg(
        F.min("inv_ts").alias("first_ts"))
    spend = groups.where(F.col("first_ts").isNotNull()).groupBy(
        "vendor_code", (F.year("first_ts") * 12 + F.month("first_ts") - 1).alias("m")
    ).agg(F.coalesce(F.sum("gross_amt"), F.lit(0)).cast("double").alias("spend"))
    span = spend.groupBy("vendor_code").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    return span, spend


def vendor_spend_forecast(ledger: DataFrame, history_months: int = 24, horizon_end: int | None = None) -> DataFrame:
    """Forecast of each vendor's deduplicated spend in the calendar quarter after
    the quarter of the ledger's last dated month.

    ``forecast`` is the vendor's run rate: three times its mean monthly spend
    over the last ``history_months`` months (zeros for months without
    billing).  Vendor billing is lumpy, and in back-tests on held-out quarters
    this beat both last quarter's spend and a fitted trend.  Two alternatives
    are reported beside it: ``trend_forecast``, a least-squares line over the
    same months (closed-form sums in the same aggregation, never extrapolated
    below zero for a vendor with positive spend), and ``run_rate_forecast``,
    the run rate of the last twelve months.
    ``horizon_end`` (a month index, year*12 + month-1) fixes the last month of
    history; by default it is the ledger's last dated month.
    """
    span, spend = monthly_vendor_spend(ledger)
    last = horizon_end if horizon_end is not None else span.agg(F.max("hi")).first()[0]
    first = last - history_months + 1
    months = span.select("vendor_code", F.explode(F.sequence(F.greatest("lo", F.lit(first)), F.lit(last))).alias("m"))
    hist = months.join(spend.where(F.col("m").between(first, last)), ["vendor_code", "m"], "left").fillna(
        0.0, ["spend"]).withColumn("t", (F.col("m") - F.lit(first)).cast("double"))
    fit = hist.groupBy("vendor_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("spend").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("spend")).alias("sty"),
        F.sum(F.when(F.col("m") > F.lit(last - 12), F.col("spend"))).alias("last_year"),
        F.countDistinct(F.when(F.col("m") > F.lit(last - 12), F.col("m"))).alias("last_year_months"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    next_start = (last // 3 + 1) * 3
    t_next = [F.lit(float(next_start + k - first)) for k in (0, 1, 2)]
    trend = sum(intercept + slope * t for t in t_next)
    seasonal = F.coalesce(F.col("last_year") / F.greatest(F.col("last_year_months"), F.lit(1)) * 3, F.lit(0.0))
    # A falling line must not extrapolate a billing vendor into large credits.
    trend = F.when((seasonal >= 0) & (trend < 0), F.lit(0.0)).otherwise(trend)
    label = F.lit(f"{next_start // 12} Q{next_start % 12 // 3 + 1}")
    return fit.select(
        "vendor_code",
        label.alias("quarter"),
        F.round(F.col("sy") / F.col("n") * 3, 2).cast("decimal(28,2)").alias("forecast"),
        F.round(trend, 2).cast("decimal(28,2)").alias("trend_forecast"),
        F.round(seasonal, 2).cast("decimal(28,2)").alias("run_rate_forecast"),
        F.col("n").cast("long").alias("history_months"),
    )


def vendor_spend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = read_ledger(spark, data_dir, [*REPEAT_KEYS, "vendor_code"])
    return vendor_spend_forecast(ledger)
