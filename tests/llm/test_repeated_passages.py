import random

from ledger_audit.llm.repeated_passages import WINDOW, remove_repeated_passages


def brute_force(texts):
    """Compares every window with all those of earlier texts."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        windows = [tuple(words[k : k + WINDOW]) for k in range(len(words) - WINDOW + 1)]
        gone = {i for k, w in enumerate(windows) if w in seen for i in range(k, k + WINDOW)}
        seen.update(windows)
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_removed_words_equal_a_brute_force_search(spark):
    draw = random.Random(8)
    # Passages made up for the test, some of few words and some that repeat themselves.
    passages = [draw.choices([f"w{k}" for k in range(draw.choice((1, 2, 3, 50, 5000)))], k=draw.randint(40, 120)) for _ in range(60)]
    passages += [draw.choices("abc", k=draw.randint(1, 12)) * 20 for _ in range(40)]
    texts = [None, "", " \n", "one two", "é " * 49, "é " * 50, "é " * 51, "long text " * 40_000]
    for _ in range(900):
        words = []
        for _ in range(draw.randint(1, 3)):
            passage = draw.choice(passages)
            words += draw.choices("xyz", k=draw.randint(0, 5)) + passage[draw.randint(0, 8) : len(passage) - draw.randint(0, 8)]
        texts.append("\n".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    got = sorted(remove_repeated_passages(rows).collect())
    for row, expected in zip(got, brute_force(texts), strict=True):
        assert tuple(row)[1:] == expected, row.doc_id


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
