import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from ledger_audit.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
ODD = ["", None, "  ", "aaaaaaaaaaaa abababababab", "ΑΣ Σ ΟΔΟΣ", "İstanbul ß ẞ", "a<|endoftext|>b <|startoftext|>",
       "x\x1cy \x1f z\x85w", "é ́a", "don't I'LL we've '’s", "١٢٣ ²³ ½ Ⅷ", "😀😀 한국어 日本語", "long " * 50_000]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


def test_ids_and_text_equal_the_library(spark, library):
    tool = bpe.Tokenizer(spark, PATH)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string")
    ids = rows.select("id", tool.encode(F.col("text")).alias("ids"))
    both = rows.select("id", tool.round_trip(F.col("text")).alias("both")).select("id", "both.*")
    assert sorted(both.collect()) == sorted(ids.select("id", "ids", tool.decode(F.col("ids"))).collect())
    got = ids.select("id", "ids", tool.decode(F.col("ids")).alias("text")).orderBy("id").collect()
    for row, text in zip(got, ODD, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.text == library.decode(expected, skip_special_tokens=False)


def test_random_texts_equal_the_library(library):
    draw = random.Random(5)
    letters = "abthein'. " + "éßΣñ\n" + "0123"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        merges = bpe.Merges(file.read())
    for most_ids in (bpe.MOST_KEPT_IDS, 500):  # the small table forgets words between the parts
        table = bpe.WordTable(merges, most_ids)
        for part in (texts[:1000], texts[1000:], texts[500:1500]):
            got = [ids for some in table.encode(pa.array(part)) for ids in some.to_pylist()]
            assert got == [e.ids for e in library.encode_batch(part, add_special_tokens=False)]
