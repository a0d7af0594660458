"""Which tokens of two tokenizers stand for the same text.

Every text is encoded by a byte-level tokenizer (A) and by one of pieces (B).  Places where a
token of both ends cut the text into groups, and the two tokens that end there are linked.
How often a pair of ids is linked in the whole corpus tells how well one stands for the other.

Texts are indexed in blocks.  A block keeps, for each pair of ids, compressed bitmaps of its
documents: one of those that hold the pair, and one for each binary digit of how often they
do.  Counting bits gives a pair's documents and links; the bitmaps of different blocks never
overlap, so their counts add up and no row grows with the corpus.  Scores go back to the
documents through the same bitmaps, so no text is encoded twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import slices
from ledger_audit.session import ship_package, work_path
from ledger_audit.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 8 << 20
ENCODED_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 4096
MOST_WORDS = 1 << 17

# No byte-level token reaches over the blank or line break before a word, so each word is encoded once.
_BEFORE_WORD = re.compile(r"(?=[ \n]\S)")

INDEX_TYPE = """block bigint, place bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    a int, b int, documents bigint, links bigint, planes array<binary>"""


def pack(docs: np.ndarray, size: int) -> bytes:
    """A set of document numbers below ``size``: as a list, or as plain bits where that is shorter."""
    if 4 * len(docs) < size // 8:
        return b"l" + docs.astype("<u4").tobytes()
    bits = np.zeros(size, bool)
    bits[docs] = True
    return b"b" + np.packbits(bits).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    if packed[:1] == b"l":
        return np.frombuffer(packed, "<u4", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))


class _Vocabulary:
    """The bytes of each token, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.data[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Both tokenizers of one worker, and the numbers of their ids as text."""

    def __init__(self, byte_file: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = _Vocabulary([bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names])
        pieces = range(self.b.get_piece_size())
        self.bytes_b = _Vocabulary([
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces])
        most = max(len(names), len(pieces))
        # After a token comes another of its side, the other side, the next group or the end.
        self.shown = np.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(most)], object)
        self.most = most
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """A's ids of words, each with the blank or line break before it, encoded end to end and cut where a word ends; ids as 32-bit numbers."""
        text = "".join(words)
        ids = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum([len(word.encode()) for word in words])
        cuts = np.searchsorted(np.cumsum(self.bytes_a.sizes[ids]), ends, "right")
        if self.bytes_a.spell(ids).tobytes() != text.encode():  # no place in a changed text tells where a word ends
            return self._encode_alone(words)
        packed, cuts = ids.tobytes(), (4 * cuts).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _encode_alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def byte_ids(self, texts: list[str]) -> list[np.ndarray]:
        """A's ids of each text; the first ``MOST_WORDS`` words of up to 64 characters stay known."""
        cut = [_BEFORE_WORD.split(text) for text in texts]
        # What stands before a text's first word may be more blanks, which must not meet those of another text.
        blank = list({some[0] for some in cut} - self.known.keys())
        self.known.update(zip(blank, self._encode_alone(blank), strict=True))
        new = list(set(chain.from_iterable(cut)) - self.known.keys())
        self.known.update(zip(new, self._encode_words(new), strict=True))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, some)), np.uint32).astype(np.int64) for some in cut]
        full = len(self.known) > MOST_WORDS
        for word in blank + new:
            if full or len(word) > 64:
                del self.known[word]
        return out

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Counts of A tokens, B tokens and groups of each text, its groups as text, and the links as text number, A id and B id."""
        spaced = [" " + t for t in texts]
        a = self.byte_ids(spaced)
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        counts, groups, links = np.zeros((len(texts), 3), np.int64), [], ([], [], [])
        for i, (text, ids_a, ids_b) in enumerate(zip(spaced, a, b, strict=True)):
            data = text.encode()
            if len(data) == 1 or self.bytes_a.spell(ids_a).tobytes() != data or self.bytes_b.spell(ids_b).tobytes() != data:
                groups.append("")
                continue
            ends_a, ends_b = np.cumsum(self.bytes_a.sizes[ids_a]), np.cumsum(self.bytes_b.sizes[ids_b])
            cuts, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
            counts[i] = len(ids_a), len(ids_b), len(cuts)
            for column, values in zip(links, (np.full(len(cuts), i), ids_a[at_a], ids_b[at_b]), strict=True):
                column.append(values)
            after_a, after_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
            after_a[at_a], after_b[at_b] = 1, 2
            after_b[-1] = 3
            side = np.concatenate((2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1))
            shown = np.concatenate((ids_a + after_a * self.most, ids_b + after_b * self.most))
            groups.append("".join(self.shown[shown[np.argsort(side, kind="stable")]]))
        empty = np.zeros(0, np.int64)
        return counts, groups, tuple(np.concatenate([empty, *column]) for column in links)


def _pairs(docs: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> Iterator[dict]:
    """The bitmaps of each pair of ids: its documents, then a plane per binary digit of their links."""
    # One number for pair and document: ids lie below 2**20, a block's documents below 2**23.
    found, times = np.unique((a << 43) | (b << 23) | docs, return_counts=True)
    pairs, places = found >> 23, found & (1 << 23) - 1
    cuts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1], [True]))).tolist() if len(pairs) else [0]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        where, many, pair = places[start:end], times[start:end], int(pairs[start])
        planes = [where[(many >> k) & 1 == 1] for k in range(int(many.max()).bit_length())]
        yield {"a": pair >> 20, "b": pair & (1 << 20) - 1, "documents": len(where),
               "links": sum(len(p) << k for k, p in enumerate(planes)), "planes": [pack(p, size) for p in planes]}


@lru_cache(maxsize=1)
def _index_schema() -> pa.Schema:
    long = pa.int64()
    return pa.schema([*((name, long) for name in ("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                      ("a", pa.int32()), ("b", pa.int32()), ("documents", long), ("links", long), ("planes", pa.list_(pa.binary()))])


def index_blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per block of texts a row for each document with its groups, and one for each pair of ids with its bitmaps.

    Rows of documents have a ``place``, their number in the block; rows of pairs have ``a`` and ``b``.
    Null and empty texts, and those that a tokenizer changes, have no tokens.  Blocks are named by the
    task that made them, so write the index once and read it from there.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_path, encoding="utf-8") as one, open(piece_path, "rb") as two:
        files = spark.sparkContext.broadcast((one.read(), two.read()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, name = Aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for block in slices(batch.column("text"), BLOCK_BYTES):
                links, done = [], 0
                for part in slices(block, ENCODED_AT_ONCE):
                    counts, groups, (doc, a, b) = aligner.align(part.to_pylist())
                    links.append((doc + done, a, b))
                    yield pa.RecordBatch.from_pylist([
                        {"block": name, "place": done + k, "doc_id": ids[at + done + k], "n_a": n[0], "n_b": n[1], "n_groups": n[2],
                         "n_links": n[2], "groups": g} for k, (n, g) in enumerate(zip(counts.tolist(), groups, strict=True))], _index_schema())
                    done += len(part)
                for some in batched(_pairs(*map(np.concatenate, zip(*links, strict=True)), done), PAIRS_AT_ONCE):
                    yield pa.RecordBatch.from_pylist([{"block": name, **pair} for pair in some], _index_schema())
                at, name = at + done, name + 1

    return docs.select("doc_id", "text").mapInArrow(index, INDEX_TYPE)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``documents`` and ``links`` of each pair of ids, and whether no other A id has more links with its B id (``best``)."""
    counts = blocks.where(F.col("a").isNotNull()).groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def document_scores(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``count_sum`` and ``n_best`` of each document with links, added up from its block's bitmaps."""
    pairs = blocks.where(F.col("a").isNotNull()).select("block", "a", "b", "planes")
    scored = pairs.join(counts.select("a", "b", "links", "best"), ["a", "b"]).select("block", "planes", "links", "best")

    def add_up(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in parts:
            docs, links, firsts = [], [], []
            columns = (part.column(c).to_pylist() for c in ("planes", "links", "best"))
            for planes, count, first in zip(*columns, strict=True):
                for k, packed in enumerate(planes):
                    where = unpack(packed)
                    docs.append(where)
                    links.append(np.full(len(where), count << k))
                    firsts.append(np.full(len(where), int(first) << k))
            docs = np.concatenate(docs)
            size = max(len(total), int(docs.max()) + 1)
            total, best = np.pad(total, (0, size - len(total))), np.pad(best, (0, size - len(best)))
            np.add.at(total, docs, np.concatenate(links))
            np.add.at(best, docs, np.concatenate(firsts))
        where = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(where), key[0].as_py())), pa.array(where), pa.array(best[where]), pa.array(total[where])],
            ["block", "place", "n_best", "count_sum"])

    return scored.groupBy("block").applyInArrow(add_up, "block bigint, place bigint, n_best bigint, count_sum bigint")


def document_alignment_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document, and how common its links are in the whole corpus."""
    folder, path = tokenizers or os.environ["TOKENIZER_DIR"], work_path(spark, "token-pairs")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    index_blocks(docs, os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)).write.parquet(path)
    blocks = spark.read.parquet(path)
    scores = document_scores(blocks, pair_counts(blocks))
    # Groups are longer than the texts; only their digests are shuffled.
    rows = blocks.where(F.col("place").isNotNull()).select(
        "block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    return rows.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
