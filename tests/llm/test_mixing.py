import pytest
from pyspark.sql import functions as F

from ledger_audit.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight, and the excess over twice the source again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        level = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if level[s] > most * sizes[s]]
        if not over:
            return fixed | level
        fixed |= {s: most * sizes[s] for s in over}


def rows(spark):
    made = [(i, None if i % 11 == 0 else f"s{i % 5}", 0 if i % 17 == 0 else 1 + i * 7 % 400) for i in range(3000)]
    made += [(5000 + i, "hot", 50) for i in range(9000)] + [(1, "s1", 8), (1, "s1", 8), (None, "s2", 5)]
    return spark.createDataFrame(made, "doc_id long, source string, size long")


def test_targets_and_taken_words(spark):
    sized = rows(spark)
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    mixed = mixing.mix_sources(sized)
    got = mixed.groupBy("source").agg(F.first("target").alias("target"), F.max("size").alias("most"),
                                      F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("top"))
    expected = plain_targets(sizes)
    for r in got.collect():
        assert r.target == pytest.approx(expected[r.source])
        assert abs(r.taken - r.target) <= r.most
        assert r.top <= 2
    assert mixed.count() == sized.count()


def test_reruns_agree_whatever_the_partitions(spark):
    one = mixing.mix_sources(rows(spark).repartition(1)).collect()
    other = mixing.mix_sources(rows(spark).repartition(7)).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, other))


def test_empty_tables_and_texts_without_words(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(empty).collect() == []
    bare = spark.createDataFrame([(1, "a", None), (2, None, " \t")], "doc_id long, source string, text string")
    out = mixing.mix_sources(bare.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).collect()
    assert [(r.size, r.copies, r.target) for r in out] == [(0, 0, 0.0)] * 2
