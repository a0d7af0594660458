import random

from pyspark.sql import functions as F

from ledger_audit.llm.toxicity import fit_toxicity, learn_toxicity
from ledger_audit.session import ship_package

SYLLABLES = "ta re mi no sel dor ka vin lu pe".split()


def text(draw, toxic):
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(draw.randint(40, 300))]
    for _ in range(4 * toxic):
        words[draw.randrange(len(words))] = draw.choice(["ghastly", "wretchfool", "bumblehead"])  # made up for the test
    return " ".join(words)


def test_held_out_texts(spark):
    ship_package(spark)
    draw = random.Random(2)
    model = fit_toxicity([text(draw, True) for _ in range(150)], [text(draw, False) for _ in range(300)])
    rows = [(int(i % 2), text(draw, i % 2)) for i in range(100)] + [(0, None), (0, ""), (0, "漢字")]
    got = spark.createDataFrame(rows, "toxic int, text string").select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in got) >= 0.9 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_chances_follow_all_labels_and_not_the_sample(spark):
    ship_package(spark)
    draw = random.Random(4)
    # Nothing tells the labels apart, so every text's chance is the share of toxic ones: a tenth.
    rows = [(i, text(draw, False), int(i % 10 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), most_texts=90)
    assert 0.05 < table.select(F.avg(model.score(F.col("text")))).first()[0] < 0.2


def test_too_few_labels(spark):
    ship_package(spark)
    model = fit_toxicity(["bad"], [])
    one = spark.createDataFrame([("x",), (None,)], "text string")
    assert all(0 <= r[0] <= 1 for r in one.select(model.score(F.col("text"))).collect())
