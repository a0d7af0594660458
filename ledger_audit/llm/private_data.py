"""Personal data: patterns, and a skip-chain conditional random field over the tokens beside them.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  What they
find is taken as known.  Every other token with a digit or an at-sign is a node of a
random field: its form speaks for a kind, and so do the token next to it and the
closest earlier token of the same or a similar text, however far away.  Loopy message
passing settles the kinds of a whole document together, so a number that is personal
data in one place is found again where its pattern is broken.

The field is trained piecewise: each potential is the log ratio of how often labels
occur, or occur together, in documents labelled by the patterns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.spans import Span, joined, of_kinds, span_finder
from ledger_audit.llm.text_arrays import TextSlice, slices
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *PATTERN_KINDS)
FOUND_KINDS = tuple(f"likely_{kind}" for kind in PATTERN_KINDS)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EDGES = ".,;:!?\"'()[]<>"
MESSAGES_AT_ONCE = 1 << 14


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at-sign with a local part before it and a domain after it; linear in the text."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping findings of each pattern that keep its rule."""
    out = [("email", *span) for span in _emails(text)]
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255
                                                                 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() <= 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def form(token: str) -> str:
    """A token's form: digits as 9, runs of letters as a, other characters as they are."""
    return re.sub("[^\\W0-9_]+", "a", re.sub("[0-9]", "9", token[:64]))


def keys(token: str) -> list[str]:
    """What similar tokens share: the whole text, an address's local part, the last seven digits."""
    token = token.lower()
    digits = re.sub("[^0-9]", "", token[:200])
    return [token, *([token.split("@")[0]] if "@" in token else []), *([digits[-7:]] if len(digits) >= 7 else [])]


@dataclass
class Nodes:
    """Tokens of some texts, the label that patterns give them (-1: none), and the pairs that influence each other."""

    spans: list[tuple[int, int, int]]
    tokens: list[str]
    labels: np.ndarray
    beside: np.ndarray
    alike: np.ndarray


def read_nodes(part: pa.Array, found: list[list[Span]]) -> Nodes:
    cut = TextSlice.of(part)
    words = cut.words()
    marked = np.concatenate(([0], np.cumsum(((cut.data >= 48) & (cut.data <= 57)) | (cut.data == 64))))
    some = np.flatnonzero(marked[words.ends] > marked[words.starts])
    points = np.concatenate(([0], np.cumsum((cut.data & 0xC0) != 0x80)))
    spans, tokens, labels, alike, data = [], [], [], [], cut.data.tobytes()
    seen: dict[tuple[int, str], int] = {}
    for i, (text, start, end) in enumerate(zip(words.text[some].tolist(), words.starts[some].tolist(),
                                               words.ends[some].tolist(), strict=True)):
        word = data[start:end].decode()
        token = word.strip(_EDGES)
        first = int(points[start] - points[cut.offsets[text]]) + len(word) - len(word.lstrip(_EDGES))
        last = first + len(token)
        spans.append((text, first, last))
        tokens.append(token)
        labels.append(next((LABELS.index(k) for k, a, b in found[text] if a < last and first < b), -1))
        for key in keys(token) if token else []:
            if (text, key) in seen and seen[text, key] != i:
                alike.append((seen[text, key], i))
            seen[text, key] = i
    beside = np.flatnonzero((np.diff(some) == 1) & (np.diff(words.text[some]) == 0)) if len(some) else np.zeros(0, int)
    return Nodes(spans, tokens, np.array(labels, int), np.stack((beside, beside + 1), axis=1),
                 np.array(sorted(set(alike)), int).reshape(-1, 2))


@dataclass
class RandomField:
    """Log potentials: of labels by form, and of label pairs of neighbours and of similar tokens."""

    by_form: dict[str, np.ndarray]
    beside: np.ndarray
    alike: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[tuple[str, str, int, int], int]) -> RandomField:
        forms: dict[str, np.ndarray] = {}
        pairs = {name: np.full((len(LABELS),) * 2, 0.5) for name in ("beside", "alike")}
        for (kind, key, a, b), n in counts.items():
            if kind == "form":
                forms.setdefault(key, np.full(len(LABELS), 0.05))[a] += n
            else:
                pairs[kind][a, b] += n
                pairs[kind][b, a] += n
        ratio = {k: np.log(v * v.sum() / np.outer(v.sum(axis=0), v.sum(axis=0))) for k, v in pairs.items()}
        return cls({k: np.log(v / v.sum()) for k, v in forms.items()}, ratio["beside"], ratio["alike"])

    def beliefs(self, nodes: Nodes, rounds: int = 10) -> np.ndarray:
        """Chance of each label of each node after ``rounds`` of sum-product messages along all edges."""
        unknown = np.log(np.array([0.96] + [0.01] * len(PATTERN_KINDS)))
        own = np.array([self.by_form.get(form(t), unknown) for t in nodes.tokens]).reshape(-1, len(LABELS))
        known = nodes.labels >= 0
        own[known] = np.where(np.arange(len(LABELS)) == nodes.labels[known, None], 0, -50)
        edges = np.concatenate((nodes.beside, nodes.alike))
        tables = np.stack((self.beside, self.alike))
        kind = np.tile(np.repeat([0, 1], [len(nodes.beside), len(nodes.alike)]), 2)
        source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds if len(edges) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = np.empty_like(messages)
            for at in range(0, len(source), MESSAGES_AT_ONCE):
                some = slice(at, at + MESSAGES_AT_ONCE)
                sent[some] = np.logaddexp.reduce((total[source[some]] - messages[back[some]])[:, :, None] + tables[kind[some]], axis=1)
            messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
        np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def learn_field(docs: DataFrame, most_documents: int = 20_000) -> RandomField:
    """Count labels and label pairs in about ``most_documents`` of ``docs(text)`` at most, chosen by hash of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                nodes = read_nodes(part, [pattern_spans(t) for t in part.to_pylist()])
                labels = np.maximum(nodes.labels, 0).tolist()
                total.update(("form", form(t), a, 0) for t, a in zip(nodes.tokens, labels, strict=True))
                for kind, pairs in (("beside", nodes.beside), ("alike", nodes.alike)):
                    total.update((kind, "", labels[a], labels[b]) for a, b in pairs.tolist())
        columns = list(zip(*total, strict=True)) if total else [[]] * 4
        types = (pa.string(), pa.string(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types, strict=True)),
                                          pa.array(list(total.values()), pa.int64())], ["kind", "key", "a", "b", "n"])

    share = max(1, -(-docs.count() // most_documents))
    some = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    rows = (some.mapInArrow(count, "kind string, key string, a int, b int, n long")
            .groupBy("kind", "key", "a", "b").agg(F.sum("n").alias("n")).collect())
    return RandomField.from_counts({(r.kind, r.key, r.a, r.b): r.n for r in rows})


def find_private_data(text: Column, field: RandomField) -> Column:
    """The patterns' findings, and as ``likely_...`` the tokens that the field gives one of their kinds."""

    def find(texts: list[str]) -> list[list[Span]]:
        found = [pattern_spans(text) for text in texts]
        nodes = read_nodes(pa.array(texts, pa.string()), found)
        if nodes.tokens:
            beliefs = field.beliefs(nodes)
            for i in np.flatnonzero((nodes.labels < 0) & (beliefs[:, 0] < 0.5)).tolist():
                text_at, start, end = nodes.spans[i]
                if end > start:
                    found[text_at].append((FOUND_KINDS[int(beliefs[i, 1:].argmax())], start, end))
        return found

    return span_finder(find, (*PATTERN_KINDS, *FOUND_KINDS))(text)


def document_private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", find_private_data(F.col("text"), learn_field(docs)).alias("found"))
    counts = [F.size(of_kinds(F.col("found"), [kind])).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(F.col("found"), PATTERN_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
