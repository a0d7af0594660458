import random

from pyspark.sql import functions as F

from ledger_audit.llm.language import learn_languages

WORDS = {"one": "bada goda moda lada dado boda", "two": "stri kren plig drin grik prist", "three": "ñoñe äüö ßeñ üßä öñä äßü"}


def texts(seed):
    draw = random.Random(seed)
    return [(lang, " ".join(draw.choices(words.split(), k=30))) for lang, words in WORDS.items() for _ in range(20)]


def test_held_out_texts(spark):
    train = spark.createDataFrame([*texts(1), (None, "stri"), ("one", None), ("four", "")], "lang string, text string")
    found = learn_languages(train).closest(F.col("text"))
    out = spark.createDataFrame(texts(2), "lang string, text string").select("lang", found.alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in out)


def test_texts_without_letters_and_nothing_learned(spark):
    train = spark.createDataFrame(texts(1), "lang string, text string")
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("x",), ("漢" * 70_000,)], "text string")
    out = [r[0] for r in odd.select(learn_languages(train).closest(F.col("text"))).collect()]
    assert [(r.lang, r.score) for r in out[:3]] == [("und", 0.0)] * 3
    assert all(r.lang in WORDS for r in out[3:])
    nothing = learn_languages(train.limit(0))
    assert {r[0].lang for r in odd.select(nothing.closest(F.col("text"))).collect()} == {"und"}
