"""Near-duplicate embeddings: all pairs, by tiles of int8 products with error bounds.

Vectors are scaled to length one and dealt into tiles; every pair of tiles is one task's
work.  A vector is stored as bytes with the length of what rounding lost.  The product of
two byte vectors is off by no more than those two lengths allow, so only pairs that could
reach the threshold are computed again in double precision, and none is missed.  A tile
pair returns a count and one link per linked vector, never its pairs.

The work grows with the square of the number of distinct vectors; equal ones count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.graph import connected_components
from ledger_audit.session import checkpoint_dir, ship_package
from ledger_audit.sources.tables import read_table

TILE_ROWS = 4096
BLOCK_ROWS = 256
EXACT_PAIRS = 1 << 15
SUM_LIMIT = 1 << 10  # products of this many bytes add up exactly in single precision


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, scale and rounding loss of each unit vector: ``units = scale * bytes + rest`` with ``|rest| <= loss``."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1) + 1e-9


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two sets of unit vectors whose cosine is ``least`` or more."""
    (a, a_scale, a_loss), (b, b_scale, b_loss) = quantise(left), quantise(right)
    b = b.astype(np.float32)
    for start in range(0, len(left), BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        some = a[rows].astype(np.float32)
        product = sum((some[:, k : k + SUM_LIMIT] @ b[:, k : k + SUM_LIMIT].T).astype(np.float64 if left.shape[1] > SUM_LIMIT else np.float32)
                      for k in range(0, left.shape[1], SUM_LIMIT))
        # x.y = x'.y' + x.(y - y') + (x - x').y', and |x| = 1, |y'| <= 1 + loss of y.
        slack = a_loss[rows].max() * (1 + b_loss) + b_loss + 1e-5
        x, y = np.nonzero(product >= ((least - slack) / b_scale)[None, :] / a_scale[rows, None])
        for at in range(0, len(x), EXACT_PAIRS):
            i, j = x[at : at + EXACT_PAIRS] + start, y[at : at + EXACT_PAIRS]
            close = np.einsum("nd,nd->n", left[i], right[j]) >= least
            yield i[close], j[close]


def _roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest place reachable from each place by the links ``i``-``j``."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sides = []
            for side in (("x", "y") if row["x"] != row["y"] else ("x",)):
                ids = np.frombuffer(row[f"{side}_ids"], np.int64).reshape(-1, 2)
                sides.append((ids, np.frombuffer(row[f"{side}_units"], np.float64).reshape(len(ids), -1)))
            (ids, left), (other_ids, right) = sides[0], sides[-1]
            shift = len(ids) if len(sides) == 2 else 0
            every = np.concatenate([ids for ids, _ in sides])
            linked, pairs = np.zeros(len(every), np.int64), [np.zeros((2, 0), np.int64)]
            root = np.arange(len(every))
            for i, j in close_pairs(left, right, least):
                if not shift:
                    i, j = i[i < j], j[i < j]
                np.add.at(linked, i, every[j + shift, 1])
                np.add.at(linked, j + shift, every[i, 1])
                changed = root[i] != root[j + shift]
                if changed.any():
                    pairs.append(np.stack((i[changed], j[changed] + shift)))
                    root = _roots(len(every), *np.concatenate((np.stack((np.arange(len(every)), root)), pairs[-1]), axis=1))
            some = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays([pa.array(every[some, 0]), pa.array(linked[some]), pa.array(every[root[some], 0])],
                                             ["id", "n", "root"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tile: ids with their number of copies, and unit vectors, as bytes."""
    for batch in batches:
        for tile, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows = rows.values
            vectors = np.stack([np.array(v, float) for v in rows.field("vector").to_pylist()])
            units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            ids = np.column_stack((rows.field("id").to_numpy(), rows.field("copies").to_numpy())).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([tile]), pa.array([ids.tobytes()]), pa.array([units.tobytes()])],
                                             ["tile", "ids", "units"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(vec_id, n_links, component_id, kept)``.

    Vectors are linked if their cosine is ``least`` or more; ``component_id`` is the smallest
    ``vec_id`` reachable by links.  Vectors that are null, zero or empty, or hold a null, NaN
    or infinity, have no links, nor have vectors of different lengths with each other.  An id
    that comes twice is one vector for each of its rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fine = F.coalesce(~bad & F.exists("vector", lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("copy", F.when(fine, F.sha2(F.array_join(F.transform("vector", lambda v: (v + 0.0).cast("string")), " "), 256)))
    distinct = (rows.where(F.col("copy").isNotNull()).groupBy("copy")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint())
    tiles = max(1, math.ceil(distinct.count() / TILE_ROWS))
    # Tiles of another vector length have other numbers, and only equal lengths meet.
    packed = (distinct.withColumn("tile", F.size("vector").cast("long") * tiles + F.pmod(F.xxhash64("copy"), F.lit(tiles)))
              .groupBy("tile").agg(F.collect_list(F.struct("id", "copies", "vector")))
              .mapInArrow(_pack, "tile long, ids binary, units binary").checkpoint())
    places = packed.select("tile").withColumn("length", F.floor(F.col("tile") / tiles))
    pairs = (places.select(F.col("tile").alias("x"), "length").join(places.select(F.col("tile").alias("y"), "length"), "length")
             .where(F.col("x") <= F.col("y")).select("x", "y"))
    for side in ("x", "y"):
        pairs = pairs.join(packed.select(F.col("tile").alias(side), F.col("ids").alias(f"{side}_ids"),
                                         F.col("units").alias(f"{side}_units")), side)
    found = pairs.mapInArrow(lambda batches: _compare(batches, least), "id long, n long, root long").checkpoint()

    components = connected_components(distinct.select("id"), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    of_copies = (distinct.select("copy", "id", "copies").join(counts, "id", "left").join(components, "id")
                 .select("copy", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "copy").join(of_copies, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
