"""Toxicity by compression distance.

One Zstandard dictionary is trained on ordinary text.  The other holds the same, and
the fragments that toxic texts share and ordinary ones don't have.  A window of words
that gets shorter with the second than with the first speaks for toxic text; how much
shorter a text's windows get, on average and at most, is turned into a chance by a
logistic curve fitted on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import slices
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

WINDOW_WORDS = 12
FRAGMENT = 5
LEVEL = 12
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 8_192


def windows(text: str) -> list[bytes]:
    """The text's words in lower case, ``WINDOW_WORDS`` at a time."""
    words = text.lower().encode("utf-8", "replace").split()
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def _fragments(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text, and the number of each run of ``FRAGMENT`` of them."""
    data = np.frombuffer(b"".join(windows(text)).replace(b"  ", b" "), np.uint8)
    count = max(0, len(data) - FRAGMENT + 1)
    codes = np.zeros(count, np.uint64)
    for k in range(FRAGMENT):
        codes = codes * np.uint64(256) + data[k : k + count]
    return data, codes


def toxic_fragments(toxic: list[str], ordinary: list[str], size: int = TOXIC_BYTES) -> bytes:
    """Stretches that at least a hundredth of the toxic texts have and fifty times fewer ordinary ones, commonest last."""

    def texts_with(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.unique(_fragments(t)[1], return_index=True)[0] for t in texts]), return_counts=True)

    (codes, often), (others, seldom) = texts_with(toxic), texts_with(ordinary)
    if not len(codes) or not len(others):
        return b""
    at = np.minimum(np.searchsorted(others, codes), len(others) - 1)
    elsewhere = np.where(others[at] == codes, seldom[at], 0)
    share = often / len(toxic)
    own = codes[(often >= 3) & (share >= 0.01)
                & (elsewhere <= 0.02 * share * len(ordinary))]
    stretches: Counter = Counter()
    for text in toxic:
        data, codes = _fragments(text)
        inside = np.zeros(len(data) + 2, np.int8)
        hits = np.flatnonzero(np.isin(codes, own))
        for k in range(FRAGMENT):
            inside[hits + k + 1] = 1
        edges = np.flatnonzero(np.diff(inside))
        content = data.tobytes()
        stretches.update(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    out, covered = b"", set()
    for stretch, _ in stretches.most_common():
        parts = {stretch[i : i + FRAGMENT] for i in range(len(stretch) - FRAGMENT + 1)}
        if len(out) + len(stretch) <= size and not parts <= covered:
            out, covered = stretch + out, covered | parts
    return out


@dataclass
class ToxicityModel:
    """Contents of both dictionaries, and the logistic curve over a text's gains."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.ordinary + self.toxic):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False,
                                                write_checksum=False, write_dict_id=False))
        return out

    @staticmethod
    def gains(texts: list[str], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        """Per text: how far windows gain more than two bytes, on average and in sum, and the greatest gains."""
        cut = [windows(t) for t in texts]
        flat = [w for ws in cut for w in ws]
        out = np.zeros((len(texts), 4))
        if not flat:
            return out
        lengths = [np.fromiter((len(x) for x in c.multi_compress_to_buffer(flat)), int, len(flat)) for c in compressors]
        gain, at = lengths[0] - lengths[1], 0
        for i, ws in enumerate(cut):
            if ws:
                own = np.sort(gain[at : at + len(ws)])[::-1]
                above = np.maximum(own - 2, 0)
                out[i] = np.sqrt(above.mean()), np.log1p(above.sum()), max(own[0], 0), max(own[:3].mean(), 0)
                at += len(ws)
        return out

    def score(self, text: Column) -> Column:
        """Chance of each text to be toxic; null and empty texts score like one without any gain."""

        @F.arrow_udf("double")
        def chances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = self.compressors()
            for batch in batches:
                found = [self.gains(part.to_pylist(), compressors) for part in slices(batch)]
                yield pa.array(_chance(np.concatenate([np.zeros((0, 4)), *found]), self.weights))

        return chances(text)


def _chance(gains: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(gains @ weights[1:] + weights[0], -30, 30)))


def _logistic(gains: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight pull to zero, by Newton's method; a row stands for ``counts`` texts."""
    rows = np.column_stack((np.ones(len(gains)), gains))
    weights, pull = np.zeros(rows.shape[1]), np.diag([1e-6] + [0.05] * gains.shape[1])
    for _ in range(30):
        chance = _chance(gains, weights)
        slope = rows.T @ (counts * (chance - labels)) + pull @ weights
        weights -= np.linalg.solve((rows * (counts * (chance * (1 - chance) + 1e-6))[:, None]).T @ rows + pull, slope)
    return weights


def fit_toxicity(toxic: list[str], ordinary: list[str], stand_for: tuple[float, float] = (1, 1)) -> ToxicityModel:
    """Dictionaries from two thirds of the texts, the curve from the rest.

    Each toxic and each ordinary text stands for so many labelled ones, so that chances
    follow the labels' own shares and not those of a sample.
    Without ten texts of either label every text scores the share of toxic ones.
    """
    if min(len(toxic), len(ordinary)) < 10:
        bad, good = len(toxic) * stand_for[0], len(ordinary) * stand_for[1]
        share = (bad + 1e-3) / (bad + good + 2e-3) if toxic else 0.0
        return ToxicityModel(b" " * 8, b"", np.array([np.log(share / (1 - share)) if share else -30, 0, 0, 0, 0]))
    parts = [([t for i, t in enumerate(ts) if i % 3], ts[::3]) for ts in (toxic, ordinary)]
    samples = [w for t in parts[1][0] for w in windows(t)]
    step = max(1, len(samples) // 60_000)
    try:
        content = zstandard.train_dictionary(ORDINARY_BYTES, samples[::step]).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        content = b"".join(samples)[-ORDINARY_BYTES:]
    model = ToxicityModel(content, toxic_fragments(parts[0][0], parts[1][0]), np.zeros(5))
    held = [t for _, ts in parts for t in ts]
    sizes = [len(ts) for _, ts in parts]
    model.weights = _logistic(model.gains(held, model.compressors()), np.repeat([1.0, 0.0], sizes), np.repeat(stand_for, sizes))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 2500, most_characters: int = 50_000) -> ToxicityModel:
    """Fit on at most ``most_texts`` texts of either label of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` are chosen by hash of the id, so the texts to read are known
    before the documents are; texts above ``most_characters`` aren't learned from.  A label
    with more texts counts by all of them.
    """
    counts = {r.toxic: r["count"] for r in labels.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    some, other = (labels.where(F.col("toxic") == value).select("doc_id", "toxic")
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts) for value in (0, 1))
    chosen = some.unionByName(other)
    texts = (docs.join(F.broadcast(chosen), "doc_id").where(F.length("text") <= most_characters)
             .select("toxic", "text", "doc_id").collect())
    texts.sort(key=lambda r: (r.doc_id, r.text))
    return fit_toxicity([r.text for r in texts if r.toxic == 1], [r.text for r in texts if r.toxic != 1],
                        tuple(max(1, counts.get(value, 0) / most_texts) for value in (1, 0)))


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them, by id, takes no part in learning."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
