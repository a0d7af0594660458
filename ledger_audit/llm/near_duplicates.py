"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its runs of five words, each as heavy as it is frequent.
Every unit of weight is a strip at which darts are thrown; hashes of the run and the
strip say when each dart lands and on which coordinate, so equal strips of two documents
get equal darts.  The earliest dart of each coordinate is kept.  Two signatures agree in
a coordinate with a chance equal to the weighted Jaccard similarity.  About k log k darts
fill k coordinates however long the document is: the longer, the earlier darts stop.

Signatures are cut into bands.  Documents that share a band are compared run by run, so
every link is exact.  Copies are represented by one document.  Within a band's bucket all
are first compared with one head; what is then still unconnected is compared with every
document of the other components, and nothing else is.  Large buckets do that block by
block within tasks, so that no row is made per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import TextSlice, mix, slices, windows
from ledger_audit.operators.graph import connected_components
from ledger_audit.session import checkpoint_dir, ship_package, work_path
from ledger_audit.sources.tables import read_table

RUN_WORDS = 5
BANDS, BAND_ROWS = 24, 6
COORDINATES = BANDS * BAND_ROWS
SIMILARITY = 0.8
PAIRED_BUCKET = 32
BLOCK_TEXTS = 128


def strips(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every unit of weight: a run of words and how many equal ones come before it.

    A text of fewer words is one run; a text without words has none.
    """
    part = TextSlice.of(texts)
    words = part.words()
    hashes = part.hasher()(words.starts, words.ends)
    at, keys = windows(hashes, words.text, RUN_WORDS)
    owner = words.text[at]
    short = (words.counts > 0) & (words.counts < RUN_WORDS)
    if short.any():
        ends = np.cumsum(words.counts)
        whole = np.zeros(int(short.sum()), np.uint64)
        for k in range(RUN_WORDS - 1):
            there = words.counts[short] > k
            whole[there] = mix(whole[there] * np.uint64(5) + hashes[(ends - words.counts)[short][there] + k])
        keys, owner = np.concatenate((keys, whole)), np.concatenate((owner, np.flatnonzero(short)))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    first = np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))[: len(keys)]
    starts = np.flatnonzero(first)
    nth = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return owner, mix(keys + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(owner: np.ndarray, keys: np.ndarray, count: int, reach: float = 1.0) -> np.ndarray:
    """The earliest dart's hash per coordinate (``count`` x ``COORDINATES``); zeros for sets without weight."""
    out = np.zeros((count, COORDINATES), np.uint64)
    weight = np.bincount(owner, minlength=count)
    latest = reach * COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    time, strip, nth = np.zeros(len(keys)), np.arange(len(keys)), 0
    slots, times, darts = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.uint64)]
    while len(strip):
        dart = mix(keys[strip] + np.uint64(2 * nth + 1))
        time = time - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
        landed = time <= latest[owner[strip]]
        strip, time, dart = strip[landed], time[landed], mix(dart[landed] + np.uint64(1))
        slots.append(owner[strip] * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64))
        times.append(time)
        darts.append(dart)
        nth += 1
    slot, dart = np.concatenate(slots), np.concatenate(darts)
    order = np.lexsort((np.concatenate(times), slot))
    slot, dart = slot[order], dart[order]
    first = np.concatenate(([True], slot[1:] != slot[:-1]))[: len(slot)]
    out.reshape(-1)[slot[first]] = dart[first]
    filled = np.bincount(slot[first] // COORDINATES, minlength=count)
    again = np.flatnonzero((weight > 0) & (filled < COORDINATES))
    if len(again):  # the few with an empty coordinate wait for later darts
        number = np.full(count, -1)
        number[again] = np.arange(len(again))
        some = number[owner] >= 0
        out[again] = signatures(number[owner[some]], keys[some], len(again), reach * 2)
    return out


def band_keys(text: Column) -> Column:
    """One hash per band of a text's signature; an empty list for texts without words."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [pa.array([], pa.list_(pa.int64()))]
            for part in slices(batch):
                owner, strip = strips(part)
                bands = signatures(owner, strip, len(part)).reshape(len(part), BANDS, BAND_ROWS)
                folded = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for k in range(BAND_ROWS):
                    folded = mix(folded * np.uint64(3) + bands[:, :, k])
                has = np.bincount(owner, minlength=len(part)) > 0
                edges = np.concatenate(([0], np.cumsum(has * BANDS))).astype(np.int32)
                out.append(pa.ListArray.from_arrays(edges, folded[has].reshape(-1).view(np.int64)))
            yield pa.concat_arrays(out)

    return keys(text)


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two texts' runs of five words; 0 if neither has a word."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        out, at = [np.zeros(0)], 0
        for part in slices(left):
            other = right.slice(at, len(part)).fill_null("")
            at += len(part)
            (one, x), (two, y) = strips(part), strips(other)
            keys = np.sort(np.concatenate((mix(x + one.astype(np.uint64)), mix(y + two.astype(np.uint64)))))
            # Strips are distinct within a text, so a key found twice is shared by both; count them pair by pair.
            shared = keys[1:][keys[1:] == keys[:-1]]
            both = np.bincount(one[np.isin(mix(x + one.astype(np.uint64)), shared)], minlength=len(part))
            total = np.bincount(one, minlength=len(part)) + np.bincount(two, minlength=len(part)) - both
            out.append(both / np.maximum(total, 1))
        return pa.array(np.concatenate(out))

    return jaccard(a, b)


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts are similar."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(left, "a").join(right, "b")
    return (compared.select("a", "b", similarity(F.col("text_a"), F.col("text_b")).alias("alike"))
            .where(F.col("alike") >= least).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint())


def _linked_sets(left: pa.Array, right: pa.Array, least: float) -> np.ndarray:
    """Which texts of two lists are similar, as a matrix."""
    (one, x), (two, y) = strips(left), strips(right)
    both = np.intersect1d(x, y)
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(both), 1 << 14):
        some, sides = both[start : start + (1 << 14)], []
        for owner, keys, count in ((one, x, len(left)), (two, y, len(right))):
            at = np.minimum(np.searchsorted(some, keys), len(some) - 1)
            hit = some[at] == keys
            side = np.zeros((count, len(some)), np.float32)
            side[owner[hit], at[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    total = np.bincount(one, minlength=len(left))[:, None] + np.bincount(two, minlength=len(right)) - shared
    return shared >= least * np.maximum(total, 1)


def _links_in_blocks(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """One link for each two components of a bucket of ``members(bucket, id, component, n)`` that have any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1), strict=True):
                x, y = left.values, right.values
                a, b = x.field("component").to_numpy(), y.field("component").to_numpy()
                if a.min() == a.max() == b.min() == b.max():
                    continue
                i, j = np.nonzero(_linked_sets(x.field("text"), y.field("text"), least) & (a[:, None] != b))
                first = np.unique(np.stack((a[i], b[j])), axis=1, return_index=True)[1] if len(i) else i
                yield pa.RecordBatch.from_arrays([x.field("id").take(pa.array(i[first])), y.field("id").take(pa.array(j[first]))],
                                                 ["src", "dst"])

    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_TEXTS))
    blocks = (members.join(texts, "id").groupBy("bucket", block.alias("block"))
              .agg(F.collect_list(F.struct("id", "component", "text")).alias("texts")))
    x, y = blocks.alias("x"), blocks.alias("y")
    pairs = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.block") <= F.col("y.block")))
    kind = members.schema["id"].dataType.simpleString()
    return pairs.select(F.col("x.texts").alias("x"), F.col("y.texts").alias("y")).mapInArrow(
        compare, f"src {kind}, dst {kind}").checkpoint()


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, class_id, kept)``: documents linked by similar texts share a class.

    ``class_id`` is the class's smallest ``doc_id``, whose document is kept.  Equal texts are
    always linked.  Null texts and texts without words are linked with nothing.  Rows with a
    null ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.where(F.col("doc_id").isNotNull())
    hashed = docs.select("doc_id", F.unhex(F.md5("text")).alias("copy"), band_keys(F.col("text")).alias("bands")).checkpoint()
    with_words = hashed.where(F.size("bands") > 0)
    heads = with_words.groupBy("copy").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()

    rows = heads.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n")).where(F.col("n") > 1)
    members = rows.join(shared, "bucket").select("bucket", "id", "head").checkpoint()
    table = work_path(spark, "similar-texts")
    (docs.select(F.col("doc_id").alias("id"), "text").join(members.select("id").distinct(), "id", "left_semi")
     .dropDuplicates(["id"]).write.parquet(table))
    texts = spark.read.parquet(table)

    first = members.where(F.col("id") != F.col("head")).select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = _links(first, texts, least)
    found = connected_components(heads.select("id"), links).checkpoint()
    placed = members.join(found, "id").select("bucket", "id", "component", "head")
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where(F.col("low") != F.col("high")).select("bucket", "n"))
    apart = placed.join(split, "bucket").checkpoint()
    few = apart.where(F.col("n") <= PAIRED_BUCKET)
    one, two = few.alias("x"), few.alias("y")
    rest = (one.join(two, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") < F.col("y.component")))
            .where((F.col("x.id") != F.col("x.head")) & (F.col("y.id") != F.col("x.head")))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    late = _links(rest, texts, least).unionByName(_links_in_blocks(apart.where(F.col("n") > PAIRED_BUCKET), texts, least))
    # Later links only tie components together, so the second search runs over components, not documents.
    between = (late.join(found.select(F.col("id").alias("src"), F.col("component").alias("one")), "src")
               .join(found.select(F.col("id").alias("dst"), F.col("component").alias("two")), "dst")
               .select(F.col("one").alias("src"), F.col("two").alias("dst")))
    merged = connected_components(found.select(F.col("component").alias("id")), between)
    classes = found.join(merged.select(F.col("id").alias("component"), F.col("component").alias("class_id")), "component")

    of_copies = with_words.select("doc_id", "copy").join(heads.select("copy", "id"), "copy").join(classes, "id")
    joined = of_copies.select("doc_id", "class_id").unionByName(
        hashed.where(~(F.size("bands") > 0)).select("doc_id", F.col("doc_id").alias("class_id")))
    return joined.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def document_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
