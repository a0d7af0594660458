"""Removes passages of 50 words or more that an earlier document has too.

Recompression gives equal stretches of words equal symbols, but for a margin at their edges.
Every window of 50 words therefore picks a place by the symbols in its middle, and every equal
window picks the same one.  The words around that place make a key.  Keys are far fewer than
windows, and only those that several documents share can lie in a repeat; just the windows of
shared keys are then compared in full.

All comparing is grouping by key or window, with partial sums before each shuffle, so a
passage that a third of all documents share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.recompression import bounded_symbols, with_bounds
from ledger_audit.llm.text_arrays import TextSlice, Words, join_words, mix, slices, stretches
from ledger_audit.session import ship_package, work_path
from ledger_audit.sources.tables import read_table

WINDOW = 50
# Runs and pairs in turn, and how many words a symbol may cover after each step.
STEPS = ((True, 2), (False, 4), (True, 4), (False, 8))
LONGEST = 8
# A step of runs looks as far as its own and the former limit together, one of pairs as the former limit.
MARGIN = (2 + 1) + 2 + (4 + 4) + 4


def _windows(part: TextSlice) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice; the first word, the key and the hash of each window."""
    words = part.words()
    hashes = part.hasher()(words.starts, words.ends)
    at = np.arange(max(0, len(hashes) - WINDOW + 1))
    at = at[words.text[at] == words.text[at + WINDOW - 1]]
    if not len(at):
        return words, at, np.zeros(0, np.int64), np.zeros(0, np.int64)
    names, place = with_bounds(hashes, words.counts)
    symbols, starts = bounded_symbols(names, STEPS)
    # Symbols by place; where none starts, a value that is never the least.
    value = np.full(len(names), 2**64 - 1, np.uint64)
    value[starts] = mix(symbols) >> np.uint64(1)
    value = value[place]
    best, pick = value[at + MARGIN], at + MARGIN
    for k in range(MARGIN + 1, WINDOW - MARGIN - LONGEST + 1):
        less = value[at + k] < best
        best, pick = np.where(less, value[at + k], best), np.where(less, at + k, pick)
    keys = stretches(hashes, 2 * MARGIN)[pick - MARGIN]
    return words, at, keys.view(np.int64), stretches(hashes, WINDOW)[at].view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first = batch.column("doc_id").to_numpy(), 0
        for texts in slices(batch.column("text")):
            words, at, keys, _ = _windows(TextSlice.of(texts))
            doc = ids[first : first + len(texts)][words.text[at]]
            # Windows in a row mostly share their key.
            new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])))[: len(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(doc[new])], ["key", "doc_id"])
            first += len(texts)


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shared, first = batch.column("doc_id").to_numpy(), batch.column("keys"), 0
        for texts in slices(batch.column("text")):
            words, at, keys, hashes = _windows(TextSlice.of(texts))
            known = shared.slice(first, len(texts)).flatten().to_numpy()
            found = np.isin(keys, known)
            at, text = at[found], words.text[at[found]]
            start = at - (np.cumsum(words.counts) - words.counts)[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[found]), pa.array(ids[first : first + len(texts)][text]), pa.array(start.astype(np.int32))],
                ["window", "doc_id", "start"])
            first += len(texts)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts``: the first words of the document's windows that a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id``, unique integers, and ``text``.  Rows without an id or a text take no part.
    Documents without such windows have no row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    path = work_path(spark, "passage-keys")
    docs.mapInArrow(_keys, "key bigint, doc_id bigint").write.parquet(path)
    keys = spark.read.parquet(path)
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    per_doc = keys.join(shared.select("key"), "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    path = work_path(spark, "passage-windows")
    docs.join(per_doc, "doc_id").mapInArrow(_shared_windows, "window bigint, doc_id bigint, start int").write.parquet(path)
    windows = spark.read.parquet(path)
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    later = windows.join(firsts.select("window", "low"), "window").where("low < doc_id")
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def without_windows(text: Column, starts: Column) -> Column:
    """``n_words`` of each text, ``n_removed`` of them that the windows cover, and the ``kept`` ones joined by single blanks."""

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, windows in batches:
            out, first = [], 0
            for some in [*slices(texts)] or [texts]:
                part = TextSlice.of(some)
                words, here = part.words(), windows.slice(first, len(some))
                edges = np.concatenate(([0], np.cumsum(words.counts)))
                sizes = here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                at = here.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(edges[:-1], sizes)
                change = np.zeros(len(words.starts) + WINDOW + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
                stays = np.cumsum(change)[: len(words.starts)] == 0
                gone = np.diff(np.concatenate(([0], np.cumsum(~stays)))[edges])
                out.append(pa.StructArray.from_arrays(
                    [pa.array(words.counts.astype(np.int64)), pa.array(gone.astype(np.int64)), join_words(part, words, np.flatnonzero(stays))],
                    ["n_words", "n_removed", "kept"]))
                first += len(some)
            yield pa.concat_arrays(out)

    return cut(text, starts)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` text of every row; null and empty texts have no words."""
    starts = repeated_windows(docs)
    return docs.select("doc_id", "text").join(starts, "doc_id", "left").select(
        "doc_id", without_windows(F.col("text"), F.col("starts")).alias("c")).select("doc_id", "c.*")


def document_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a digest of the others."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
