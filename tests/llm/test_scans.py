"""Scans for secrets and personal data.  All names, keys and numbers here are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ledger_audit.llm import private_data, secret_scan
from ledger_audit.llm.spans import joined, mask
from ledger_audit.session import ship_package

ODD = [(-1, None), (-2, ""), (-3, "x" * 200_000), (-4, "1 " * 50_000), (-5, "a@b" * 20_000)]


def found(spark, rows, column):
    table = spark.createDataFrame(rows + ODD, "id int, text string").withColumn("spans", column)
    return {r.id: r for r in table.select("id", joined(F.col("spans")).alias("spans"), mask(F.col("text"), F.col("spans")).alias("masked")).collect()}


def test_secret_patterns_follow_their_rules():
    spans = secret_scan.pattern_spans
    assert spans('Token = "abcdef" secret=ab') == [("assign", 0, 15)]
    assert spans("secret=token: abcdefgh") == []  # the short match uses up the second name
    assert spans("AKIA" + "B7" * 8) == [("access", 0, 20)]
    assert spans("é " + "0f" * 12) == [("hex", 2, 26)]


def test_network_finds_a_secret_without_its_name(spark):
    ship_package(spark)
    draw = random.Random(1)

    def key():
        return "".join(draw.choices("0123456789abcdef", k=20))

    train = [(f"some words then password={key()} and more words",) for _ in range(200)]
    train += [(f"see www.pages{i}.example.com/list for more of it",) for i in range(200)]
    network = secret_scan.learn_secrets(spark.createDataFrame(train, "text string"))
    bare = key()
    got = found(spark, [(1, f"the key is {bare} here"), (2, "see www.pages7000.example.com/list for more")],
                secret_scan.find_secrets(F.col("text"), network))
    assert got[1].spans == "network:11:31" and got[1].masked == "the key is [network] here"
    assert got[2].spans == "" and got[-1].masked is None


def test_masking_secrets_takes_one_python_worker(spark):
    ship_package(spark)
    texts = [f"é password=abc{i}defgh then AKIA{'B7' * 8} and secret=token: {'0f' * 12} end" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, *(text for _, text in ODD)])), "doc_id int, text string")
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    spans = secret_scan.find_secrets(F.col("text"), secret_scan.learn_secrets(docs))
    assert sorted(masked.collect(), key=str) == sorted(docs.withColumn("text", mask(F.col("text"), spans)).collect(), key=str)
    assert masked.where("doc_id = 0").first().text.startswith("é [assign] then [access] and ")


def test_network_learns_from_texts_without_any_secret(spark):
    ship_package(spark)
    words = "the river runs under old bridges while people walk home with bread and read papers from 1987 or later".split()
    draw = random.Random(3)
    train = [(" ".join(draw.choices(words, k=60)),) for _ in range(100)]
    network = secret_scan.learn_secrets(spark.createDataFrame(train, "text string"))
    path = "//www.example.com/old-bridges-1987/people-walk-home/read-papers-with-bread/"
    got = found(spark, [(1, "we use k7Qz9XbT2mWv8RfL4pYc for it"), (2, "see old-bridges-1987/people-walk-home.html now"),
                        (3, f"see {path}k7Qz9XbT2mWv8RfL4pYcH3sN now"), (4, f"see {path}later.html now")],
                secret_scan.find_secrets(F.col("text"), network))
    assert got[1].spans == "network:7:27" and got[2].spans == ""
    assert got[3].spans == f"network:4:{4 + len(path) + 24}" and got[4].spans == ""  # the key lies beyond one window


def test_network_leaves_ordinary_names_alone(spark):
    ship_package(spark)
    words = ("the river runs under old bridges while people walk home with bread and read papers from 1987 or later about "
             "users names buffers and sizes of photos that customers order in great number by the default time").split()
    draw = random.Random(8)
    network = secret_scan.learn_secrets(spark.createDataFrame([(" ".join(draw.choices(words, k=60)),) for _ in range(300)], "text string"))
    names = ("release-2.14.3-build.7 INV-2024-000123-17 IMG_20240117_143522.jpg src/utils/string_helpers2.py readUserNameByNumber7 "
             "DEFAULT_BUFFER_SIZE_7 customer_order_numbers_2 order-number-0004711-2024").split()
    keys = ["".join(draw.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24)) for _ in range(40)]
    rows = [(i, f"you will see {name} in the list") for i, name in enumerate(names + keys)]
    got = found(spark, rows, secret_scan.find_secrets(F.col("text"), network))
    assert sum(got[i].spans != "" for i in range(len(names))) <= 1
    assert sum(got[i].spans != "" for i in range(len(names), len(rows))) >= 36


def test_personal_data_patterns_follow_their_rules():
    spans = private_data.pattern_spans
    assert spans("x a.b@c-d.example.com.") == [("email", 2, 21)]
    assert spans("a@b.cc+d@e.ff") == [("email", 0, 6), ("email", 6, 13)]
    assert spans("10.0.0.255 10.0.0.256") == [("ip", 0, 10)]
    assert spans("4111 1111 1111 1111") == [("card", 0, 19)] and spans("4111 1111 1111 1112") == []
    assert spans("+1 (555) 010-9999") == [("phone", 0, 17)]


def test_field_finds_a_number_whose_pattern_is_broken(spark):
    ship_package(spark)
    docs = [(f"call +1 (555) 010-{i:04d} now or pay 4111111111111111 in room {i}",) for i in range(300)]
    field = private_data.learn_field(spark.createDataFrame(docs, "text string"))
    # The phone number runs into the card number, so neither pattern holds.
    got = found(spark, [(1, "call +1 (555) 010-1234 4111111111111111 now"), (2, "room 12 of 90")],
                private_data.find_private_data(F.col("text"), field))
    assert "likely_card:23:39" in got[1].spans and "likely_phone" in got[1].spans
    assert got[2].spans == ""
