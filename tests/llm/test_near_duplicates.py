import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ledger_audit.llm import near_duplicates as nd


def runs(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def alike(a, b):
    a, b = runs(a), runs(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def classes(texts):
    """Smallest id reachable through pairs of similar or equal texts, by comparing all."""
    low = {i: i for i, _ in texts}
    pairs = [(i, j) for n, (i, a) in enumerate(texts) for j, b in texts[:n] if a and b and a.split() and alike(a, b) >= 0.8]
    for _ in texts:
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    return low


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choices(words, k=120) for _ in range(6)]
    texts = [(100, None), (101, ""), (102, " \n"), (103, "two words"), (104, "two words"), (105, "again " * 400)]
    for i in range(90):  # every text of a family changes some words of its own
        text = list(draw.choice(base[:3] if i < 75 else base))
        for _ in range(draw.randint(0, 5)):
            text[draw.randrange(len(text))] = draw.choice(words)
        texts.append((i, " ".join(text)))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, bucket string")
    expected = classes(texts)
    for size in (32, 4):  # the second size sends buckets through blocks
        monkeypatch.setattr(nd, "PAIRED_BUCKET", size)
        monkeypatch.setattr(nd, "BLOCK_TEXTS", 8)
        got = nd.near_duplicates(rows).collect()
        assert {r.doc_id: r.class_id for r in got} == expected
        assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_agreement_estimates_weighted_similarity():
    a = " ".join(f"x{i % 40}" for i in range(300))
    b = " ".join(f"x{i % 40}" for i in range(150)) + " " + " ".join(f"y{i}" for i in range(60))
    owner, keys = nd.strips(pa.array([a, b, ""]))
    signature = nd.signatures(owner, keys, 3)
    assert (signature[:2] > 0).all() and not signature[2].any()
    assert abs(np.mean(signature[0] == signature[1]) - alike(a, b)) < 0.15


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
