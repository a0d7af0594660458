import random

from pyspark.sql import functions as F

from ledger_audit.llm.periodic_runs import longest_run, periodic_runs
from ledger_audit.session import ship_package


def brute_force(words):
    """Runs by comparing every word with the one a period later."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                best.setdefault((i, end + q - i), q)
            i = end + 1
    runs = sorted((start, length, q) for (start, length), q in best.items())
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_runs_equal_a_brute_force_search(spark):
    ship_package(spark)
    draw = random.Random(3)
    texts = [None, "", " \n ", "one", "a " * 5, "a " * 6, "ab " * 70_000, "x y " * 40 + "x"]
    for _ in range(1500):
        words = draw.choices(["a", "b", "çé", "d"][: draw.randint(1, 4)], k=draw.randint(1, 40))
        texts.append("\t".join(words + words[: draw.randint(1, 9)] * draw.randint(0, 9) + draw.choices("ab", k=draw.randint(0, 9))))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = rows.select("id", "text", periodic_runs(F.col("text")).alias("f")).select("id", "text", "f.*", longest_run(F.col("f.runs")).alias("best"))
    for row in found.collect():
        words = (row.text or "").split()
        if len(words) > 10_000:
            assert [tuple(r) for r in row.runs] == [(0, len(words), 1)] and row.collapsed == "ab"
            continue
        runs, collapsed = brute_force(words)
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), runs, collapsed), row.text
        assert (row.best and tuple(row.best)) == min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
