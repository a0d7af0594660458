"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times.  Two
documents with a fraction left are paired: one passes words to the other until
either has a whole number of copies, in a random direction that keeps both
expectations.  The words of the pair stay the same, so a source ends within one
document of its target.  Groups of bounded size do this on their own; what each
leaves over, one document at most, is paired again on the next level of a tree.

Random choices hang on document ids alone, so reruns agree.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_audit.session import checkpoint_dir, ship_package
from ledger_audit.sources.tables import read_table

GROUP_ROWS = 8192
LEVEL_FAN_IN = 1024
WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, weigh ``weights`` over and over and split
    ``share`` times all words.  No target exceeds ``most_copies`` times its source; what
    is above goes to the others by weight.  Sources sorted by how soon they fill up
    give the common level directly, from one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = (totals.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight))
    return levels.select("source", "source_size", F.least(
        F.col("limit"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _chance(*ids: object) -> float:
    """A number from 0 to 1 that hangs on the ids alone."""
    return zlib.crc32(repr(ids).encode()) / 2**32


def pair_off(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the fractions of ``rows(doc_id, size, part)`` until at most one is left.

    Long documents come first, so that what is left over is short.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
    parts, sizes, ids = rows["part"].tolist(), rows["size"].tolist(), rows["doc_id"].tolist()
    held = -1
    for i, part in enumerate(parts):
        if not 0 < part < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = parts[held], part
        up = min((1 - a) * sizes[held], b * sizes[i])
        down = min(a * sizes[held], (1 - b) * sizes[i])
        passed = up if _chance(ids[held], ids[i]) * (up + down) < down else -down
        for k, new in ((held, a + passed / sizes[held]), (i, b - passed / sizes[i])):
            parts[k] = round(new) if abs(new - round(new)) < 1e-9 else new
        held = next((k for k in (held, i) if 0 < parts[k] < 1), -1)
    return rows.assign(part=[float(p) for p in parts])


def round_copies(wanted: DataFrame) -> DataFrame:
    """``wanted(doc_id, source, size, copies)`` with fractional ``copies`` made whole.

    Documents without words get the whole part.  Rows with equal ids count as separate
    documents.
    """
    spark = wanted.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    whole = F.floor("copies").cast("double")
    rows = wanted.select("doc_id", "source", "size", whole.alias("whole"),
                         F.when(F.col("size") > 0, F.col("copies") - whole).otherwise(0.0).alias("part"))
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, math.ceil(largest / GROUP_ROWS))
    rows = rows.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    done = []
    while True:
        paired = rows.groupBy("source", "place").applyInPandas(pair_off, rows.schema).checkpoint()
        open_part = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(paired.where(~open_part))
        rows = paired.where(open_part)
        if groups == 1:
            break
        groups = math.ceil(groups / LEVEL_FAN_IN)
        rows = rows.withColumn("place", F.floor(F.col("place") / LEVEL_FAN_IN))
    drawn = F.crc32(F.concat(F.lit("last "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))) / 2**32
    done.append(rows.withColumn("part", F.when(drawn < F.col("part"), 1.0).otherwise(0.0)))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                most_copies: int = 2) -> DataFrame:
    """Copies that a mix takes of each of ``sized(doc_id, source, size)``, with its source's size and target."""
    checkpoint_dir(sized.sparkSession)
    sized = sized.checkpoint()
    targets = source_targets(sized, weights, share, most_copies).checkpoint()
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    rate = F.when(F.col("b.source_size") > 0, F.least(F.col("b.target") / F.col("b.source_size"), F.lit(float(most_copies))))
    wanted = sized.alias("a").join(targets.alias("b"), same).select(
        "a.doc_id", "a.source", "a.size", F.coalesce(rate, F.lit(0.0)).alias("copies"))
    copies = round_copies(wanted)
    return copies.alias("a").join(targets.alias("b"), same).select(
        "a.doc_id", "a.source", "a.size", "b.source_size", "b.target", "a.copies")


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
