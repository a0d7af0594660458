"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound
into one vector: the product of its letters' vectors, each rotated by its place.
A text is the sum of its runs' vectors, a language the sum over its texts, and a
text gets the language whose vector has the greatest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import mix, slices
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each code point, drawn from its number alone."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def profiles(texts: pa.Array, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The summed vector of each group of texts, and how many letters it has.

    Case is ignored; whatever lies between two words counts as one blank.
    """
    parts = [t.lower() for t in texts.to_pylist()]
    points = np.frombuffer("".join(p + " " for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    letter = _is_letter()[points]
    letters = np.bincount(group[text[letter]], minlength=groups)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the blank after a word
    points, text = np.where(letter, points, 32)[keep], text[keep]
    out = np.zeros((groups, DIMENSIONS), np.float32)
    if len(points) < 3:
        return out, letters
    known, codes = _numbered(points)
    runs = (codes[:-2] * len(known) + codes[1:-1]) * len(known) + codes[2:]
    inside = text[2:] == text[:-2]
    distinct, column = _numbered(runs[inside])
    owner = group[text[2:][inside]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    rotated = [np.roll(letter_vectors(known), turn, axis=1) for turn in (2, 1, 0)]
    width = max(64, min(4096, (1 << 22) // groups))
    for start in range(0, len(distinct), width):
        some = distinct[start : start + width]
        first, second, third = some // len(known) ** 2, some // len(known) % len(known), some % len(known)
        bound = rotated[0][first] * rotated[1][second] * rotated[2][third]
        a, b = np.searchsorted(column, (start, start + len(some)))
        counts = np.bincount(owner[a:b] * len(some) + column[a:b] - start, minlength=groups * len(some))
        out += counts.reshape(groups, -1).astype(np.float32) @ bound
    return out, letters


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    if not len(values) or values.max() >= 1 << 22:
        return np.unique(values, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(values))
    place = np.zeros(distinct[-1] + 1, np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per learned language."""

    languages: list[str]
    vectors: np.ndarray

    def closest(self, text: Column) -> Column:
        """``struct<lang, score>``: the language of greatest cosine, and that cosine, from 0 to 1.

        Texts that are null or have no letter get ``und`` and 0, as does every text if no
        language was learned.  Ties go to the first language by name.
        """
        languages, vectors = np.array([*self.languages, UNKNOWN], object), self.vectors

        @F.arrow_udf("lang string, score double")
        def closest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                best, scores = [np.zeros(0, int)], [np.zeros(0)]
                for part in slices(batch):
                    own, letters = profiles(part, np.arange(len(part)), len(part))
                    norm = np.linalg.norm(own, axis=1)
                    cosines = own @ vectors.T / np.maximum(norm, 1e-9)[:, None]
                    known = (letters > 0) & (len(vectors) > 0)
                    top = cosines.argmax(axis=1) if len(vectors) else np.zeros(len(part), int)
                    top[~known] = len(languages) - 1
                    best.append(top)
                    scores.append(np.where(known, np.clip(cosines.max(axis=1, initial=0), 0, 1), 0).astype(float))
                yield pa.StructArray.from_arrays(
                    [pa.array(languages[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores))],
                    ["lang", "score"])

        return closest(text)


def learn_languages(labelled: DataFrame) -> LanguageProfiles:
    """Profiles of every non-null ``lang`` of ``labelled(text, lang)``, from all of its texts.

    Each task sums its own texts; the driver gets one vector per language.
    """
    ship_package(labelled.sparkSession)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            names, group, at = langs.dictionary.to_pylist(), langs.indices.to_numpy(), 0
            for part in slices(batch.column(0)):
                sums, _ = profiles(part, group[at : at + len(part)], len(names))
                at += len(part)
                for name, vector in zip(names, sums, strict=True):
                    total[name] = total.get(name, 0) + vector.astype(float)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([v.tolist() for v in total.values()])],
                                             ["lang", "vector"])

    sums = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
            .mapInArrow(bundle, "lang string, vector array<double>")
            .select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value")))
    table = sums.toPandas().pivot(index="lang", columns="pos", values="value").sort_index()
    vectors = table.to_numpy(float).reshape(len(table), DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(list(table.index), (vectors / np.maximum(norms, 1e-9)).astype(np.float32))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by id, takes no part in learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = learn_languages(docs.where(~held_out)).closest(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
