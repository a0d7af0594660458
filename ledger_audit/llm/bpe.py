"""Byte-pair encoding with the merges of a tokenizer file, and decoding.

A task keeps every distinct word it has met with its token ids.  The new words of
a batch are merged together: an index maps each adjacent pair of symbols to all
places where it stands, the lowest rank that stands anywhere is applied at all of
them at once, and only the pairs beside the merged places change in the index.

Tokenizer files are those of the ``tokenizers`` library, of the kind with word
ends, lower case and dropped white space.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import TextSlice, slices
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MOST_KEPT_IDS = 1 << 21
WORDS_AT_ONCE = 1 << 16
IDS_AT_ONCE = 1 << 20
NO_RANK = np.iinfo(np.int64).max

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class Merges:
    """Vocabulary and merge ranks of a tokenizer file, as arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        end = spec["model"]["end_of_word_suffix"]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self.last = np.array([vocab[c + end] for c in _byte_characters()], np.int64)
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = left * self.size + right
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # Merges after which a pair of lower rank can stand; such a rank is applied once a word at a time.
        first_use = np.full(self.size, NO_RANK)
        np.minimum.at(first_use, np.concatenate((left, right)), np.tile(np.arange(len(merges)), 2))
        self.stepwise = first_use[self.made] < np.arange(len(merges))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NO_RANK)


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def merge_words(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words``, one after the other, and how many each has."""
    lengths = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    n, ends = len(data), np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    symbol = merges.inner[data]
    symbol[ends - 1] = merges.last[data[ends - 1]]
    # One place more than there are symbols stands for "none" on either side.
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends - 1] = n
    before[ends - lengths] = n
    rank = np.full(n + 1, NO_RANK)
    alive = np.ones(n, bool)
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def look(at: np.ndarray) -> None:
        """Rank the pairs that start at these places anew, and enter them in the index."""
        nexts = after[at]
        rank[at] = np.where(nexts < n, merges.ranks(symbol[at], symbol[np.minimum(nexts, n - 1)]), NO_RANK)
        at = at[rank[at] < NO_RANK]
        order = np.argsort(rank[at], kind="stable")
        at, found = at[order], rank[at][order]
        cuts = np.flatnonzero(np.diff(found)) + 1
        for part in np.split(at, cuts) if len(at) else []:
            r = int(rank[part[0]])
            if r not in places:
                heapq.heappush(active, r)
            places[r].append(part)

    look(np.arange(n))
    while active:
        r = heapq.heappop(active)
        at = _distinct(np.concatenate(places.pop(r)))
        at = at[rank[at] == r]
        if not len(at):
            continue
        if merges.stepwise[r]:
            first = np.concatenate(([True], np.diff(word[at]) > 0))
            at, later = at[first], at[~first]
            if len(later):
                places[r].append(later)
                heapq.heappush(active, r)
        else:
            chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
            if chained.any():  # in a run like aaaa, every other place
                starts = np.flatnonzero(~chained)
                run = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
                at = at[run % 2 == 0]
        gone = after[at]
        symbol[at], alive[gone], rank[gone] = merges.made[r], False, NO_RANK
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        look(_distinct(np.concatenate((at, left[left < n]))))
    return symbol[alive], np.bincount(word[alive], minlength=len(words))


class _Numbers(dict):
    """Numbers keys in the order in which they first appear."""

    def __missing__(self, key: int | str) -> int:
        number = self[key] = len(self)
        return number


class WordTable:
    """Token ids of the distinct words met so far, found by the word's 64-bit hash.

    The table keeps at most ``most_ids`` ids and ``most_ids`` words beyond those of the slice
    at hand.  Past that it forgets the half of its words that the fewest slices held.
    """

    def __init__(self, merges: Merges, most_ids: int = MOST_KEPT_IDS):
        self.merges, self.most_ids = merges, most_ids
        special = "|".join(map(regex.escape, merges.special))
        self._special = regex.compile(f"({special})") if special else None
        self.ids = np.zeros(0, np.int32)
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.seen = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _forget(self) -> None:
        half = len(self.seen) // 2
        keep = np.sort(np.argpartition(self.seen, half)[half:])
        self.ids = _gather(self.ids, self.starts[keep], self.counts[keep])
        self.hashes, self.counts, self.seen = self.hashes[keep], self.counts[keep], self.seen[keep] // 2
        self.starts = np.cumsum(self.counts, dtype=np.int64) - self.counts

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode new words and append their ids to the table's; how many each has."""
        parts, owner, special = words, np.arange(len(words)), {}
        if self._special and any(token in word for token in self.merges.special for word in words):
            split = [(i, part) for i, word in enumerate(words) for part in self._special.split(word)]
            owner = np.array([i for i, _ in split])
            special = {k: self.merges.special[part] for k, (_, part) in enumerate(split) if part in self.merges.special}
            parts = ["" if k in special else part for k, (_, part) in enumerate(split)]
        # Lower case letter by letter: a final sigma is an ordinary one.
        text = unicodedata.normalize("NFC", "\n".join(parts)).replace("\u03a3", "\u03c3").lower()
        numbers = _Numbers({"\n": 0})
        pieces = np.fromiter(map(numbers.__getitem__, _PIECES.findall(text)), np.int64)
        part = np.cumsum(pieces == 0)[pieces > 0]
        pieces = pieces[pieces > 0] - 1
        known = [p.encode() for p in numbers][1:]
        ids, sizes = merge_words(known, self.merges) if known else (np.zeros(0, np.int64),) * 2
        starts, counts = (np.cumsum(sizes) - sizes)[pieces], sizes[pieces]
        if special:
            part = np.concatenate((part, list(special)))
            starts = np.concatenate((starts, len(ids) + np.arange(len(special))))
            counts = np.concatenate((counts, np.ones(len(special), np.int64)))
            ids = np.concatenate((ids, list(special.values())))
            order = np.argsort(part, kind="stable")
            part, starts, counts = part[order], starts[order], counts[order]
        per_word = np.bincount(owner[part], counts, len(words)).astype(np.int64)
        self.ids = np.concatenate((self.ids, _gather(ids, starts, counts).astype(np.int32)))
        return per_word

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Ids of each text, a slice of the texts at a time."""
        for part in map(TextSlice.of, slices(texts)):
            if max(len(self.ids), len(self.hashes)) > self.most_ids:
                self._forget()
            words = part.words()
            hashes, at, which = np.unique(part.hasher()(words.starts, words.ends), return_index=True, return_inverse=True)
            place = np.searchsorted(self.hashes, hashes)
            new = np.append(self.hashes, np.uint64(0))[place] != hashes
            new |= place == len(self.hashes)
            self._add(part, hashes[new], place[new], words.starts[at[new]], words.ends[at[new]])
            place = np.searchsorted(self.hashes, hashes)
            self.seen[place] += 1
            counts = self.counts[place][which]
            edges = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(words.counts)))]
            yield pa.ListArray.from_arrays(edges.astype(np.int32), _gather(self.ids, self.starts[place][which], counts))

    def _add(self, part: TextSlice, hashes: np.ndarray, place: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Learn the words at these ranges and enter them where their hashes belong."""
        known, counts = len(self.ids), [np.zeros(0, np.int64)]
        for at in range(0, len(hashes), WORDS_AT_ONCE):
            ranges = zip(starts[at : at + WORDS_AT_ONCE].tolist(), ends[at : at + WORDS_AT_ONCE].tolist(), strict=True)
            counts.append(self._learn([part.data[s:e].tobytes().decode() for s, e in ranges]))
        sizes = np.concatenate(counts)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, known + np.cumsum(sizes) - sizes)
        self.counts = np.insert(self.counts, place, sizes)
        self.seen = np.insert(self.seen, place, 0)


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s : s + c]`` for each start and count, one after the other."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


def join_tokens(ids: pa.Array, tokens: pa.Array) -> Iterator[pa.Array]:
    """The tokens of each list of ids joined by blanks, some lists at a time."""
    ends, at = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)), 0
    while at < len(ids):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + IDS_AT_ONCE, "right")))
        edges = np.append(0, ends[at:to] - before).astype(np.int32)
        yield pc.binary_join(pa.ListArray.from_arrays(edges, tokens.take(ids.slice(at, to - at).flatten())), " ")
        at = to


class Tokenizer:
    """Encodes and decodes columns with one tokenizer file, which the driver reads and sends out once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        ship_package(spark)
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
            text = file.read()
        self._file = spark.sparkContext.broadcast(text)
        self._tokens = spark.sparkContext.broadcast(Merges(text).tokens)

    def encode(self, text: Column) -> Column:
        """Token ids of each text, without added special tokens; none for null and empty texts."""
        file = self._file

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = WordTable(Merges(file.value))
            for batch in batches:
                yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *table.encode(batch)])

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The tokens of each list of ids, joined by blanks as the file names no decoder; special tokens stay."""
        sent = self._tokens

        @F.arrow_udf("string")
        def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(sent.value)
            for batch in batches:
                yield pa.concat_arrays([pa.array([], pa.string()), *join_tokens(batch, tokens)])

        return texts(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of each text and the ``text`` decoded from them, both made by one Python worker."""
        file = self._file

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merges = Merges(file.value)
            table, tokens = WordTable(merges), pa.array(merges.tokens)
            for batch in batches:
                ids, texts = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
                for part in table.encode(batch):
                    ids.append(part)
                    texts += join_tokens(part, tokens)
                yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(texts)], ["ids", "text"])

        return both(text)


def encode_documents_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    tool = Tokenizer(spark, tokenizer)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    both = docs.select("doc_id", tool.round_trip(F.col("text")).alias("both")).select("doc_id", "both.ids", "both.text")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
