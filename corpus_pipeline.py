"""Turns raw documents into tokens of a training mix.

Each stage takes and returns a table of documents and is written before the next one
reads it, so a stage that fails is repeated from its predecessor's files.  The last
stage returns token ids.

    run(spark, "/data/corpus")

The folder holds ``documents.parquet`` with ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``.  An id stands for one document: rows that repeat it are kept, dropped and
copied together.  Further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.bpe import Tokenizer
from ledger_audit.llm.mixing import mix_sources, word_count
from ledger_audit.llm.near_duplicates import near_duplicates
from ledger_audit.llm.quality import passes, quality_signals
from ledger_audit.llm.secret_scan import find_secrets, learn_secrets
from ledger_audit.session import ship_package, work_path
from ledger_audit.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; null and empty texts are too short and go."""
    ship_package(spark)
    judged = docs.select(F.struct("*").alias("row"), quality_signals(F.col("text")).alias("signals"))
    return judged.where(passes(F.col("signals"))).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    others = near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each secret in its place; no document is dropped."""
    ship_package(spark)
    masked = docs.withColumn("text", find_secrets(F.col("text"), learn_secrets(docs), masked=True))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their targets."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mix_sources(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))).where("copies > 0")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & F.col("a.source").eqNullSafe(F.col("b.source"))
    taken = docs.alias("a").join(copies.select("doc_id", "source", "copies").alias("b"), same)
    return taken.select(F.struct("a.*").alias("row"), F.explode(F.array_repeat(F.lit(0), F.col("b.copies").cast("int")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = docs.select("doc_id", "source", "lang", Tokenizer(spark).encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
