import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledger_audit.llm.quality import passes, quality_signals
from ledger_audit.session import ship_package

PROSE = ("The house by the river was built in the year of the flood, and it is still the home of a family that came "
         "from the north. They keep the books for a mill, as their parents did, and on most days one of them is at "
         "the desk with a pot of tea. For the rest of the town this is a place to ask for news, to leave a letter or "
         "to wait for the rain to stop, and nobody can say when it began to be so. ")
POLISH = ("Dom nad rzeką został zbudowany w roku wielkiej powodzi i do dziś mieszka w nim rodzina, która przyszła z "
          "północy. Ojciec prowadzi księgi młyna, tak jak robił to jego dziadek, a matka uczy dzieci w szkole na końcu "
          "wsi. W niedzielę wszyscy siadają do stołu i rozmawiają o tym, co się stało w ciągu tygodnia. Zimą droga na "
          "wzgórze jest zamknięta, więc ludzie zostają w domu i czekają na pierwsze ciepłe dni. Nikt nie pamięta, kiedy "
          "to się zaczęło, ale każdy wie, że w tym domu można zostawić list, zapytać o nowiny albo po prostu poczekać, "
          "aż przestanie padać deszcz. Latem przyjeżdżają goście z miasta, którzy chcą zobaczyć stary młyn i kupić mąkę "
          "od gospodarza.")
ITALIAN = ("La casa vicino al fiume fu costruita nell'anno della grande piena e ancora oggi ci vive una famiglia che "
           "venne dal nord. Il padre tiene i conti del mulino, come faceva suo nonno, mentre la madre insegna ai bambini "
           "nella scuola in fondo al paese. La domenica tutti si siedono a tavola e parlano di quello che è successo "
           "durante la settimana. D'inverno la strada per la collina è chiusa, quindi la gente resta a casa e aspetta i "
           "primi giorni caldi. Nessuno ricorda quando tutto questo sia cominciato, ma ognuno sa che in quella casa si "
           "può lasciare una lettera, chiedere notizie o semplicemente aspettare che smetta di piovere. In estate "
           "arrivano ospiti dalla città che vogliono vedere il vecchio mulino e comprare la farina.")
RUSSIAN = ("Дом у реки был построен в год большого наводнения, и до сих пор в нём живёт семья, которая пришла с севера. "
           "Отец ведёт книги мельницы, как это делал его дед, а мать учит детей в школе на краю деревни. В воскресенье "
           "все садятся за стол и говорят о том, что случилось за неделю. Зимой дорога на холм закрыта, поэтому люди "
           "остаются дома и ждут первых тёплых дней. Никто не помнит, когда это началось, но каждый знает, что в этом "
           "доме можно оставить письмо, спросить о новостях или просто подождать, пока не кончится дождь. Летом "
           "приезжают гости из города, которые хотят увидеть старую мельницу и купить муку у хозяина.")
TEXTS = [
    PROSE + "In winter the road to the hill is closed and the mill stands still.",
    PROSE.upper().replace(" ", "!! "),
    " ".join(w + "###" for w in PROSE.split()),
    "again and again " * 60,
    "one line\n\n  \none line\none line \nother\n",
    "", None, "   \t\n", "word", "a\x85b c\x1cd", "é ü 漢字 😀 é ü 漢字 é ü 漢字", PROSE + "x" * 300_000,
]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            sum(n - 1 for n in lines.values()), len(covered))


@pytest.fixture(scope="module")
def judged(spark):
    ship_package(spark)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "id int, text string, kept string")
    return rows.select("id", "kept", quality_signals(F.col("text")).alias("s")).select(
        "id", "s.*", passes(F.col("s")).alias("passed")).orderBy("id").collect()


def test_counts_equal_a_plain_count(judged):
    assert [tuple(r[1:6]) for r in judged] == [counted(t) for t in TEXTS]


def test_prose_stays_and_junk_goes(judged):
    assert [r.passed for r in judged[:5]] == [True, False, False, False, False]


def test_prose_of_languages_without_a_reference_stays(spark):
    ship_package(spark)
    draw = random.Random(5)
    noise = [" ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(3, 9))) for _ in range(300)) for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate([POLISH, ITALIAN, RUSSIAN, *noise])), "id int, text string")
    got = rows.select("id", passes(quality_signals(F.col("text"))).alias("passed")).orderBy("id").collect()
    assert [r.passed for r in got] == [True] * 3 + [False] * 5


def test_empty_table(spark):
    ship_package(spark)
    empty = spark.createDataFrame([], "text string")
    assert empty.select(quality_signals(F.col("text"))).collect() == []
