"""Secret scans: patterns, and a character network over every other key-like string.

The patterns find assignments to a credential's name, access keys and long hex
strings.  Every string that looks like a key at all is a candidate; a small
convolutional network reads it with the text around it, long ones in overlapping
pieces of which the likeliest counts.  It learns from the
patterns' own findings and from the other candidates.  Both can be rare, so it also
learns from places all over the texts: once with the words there joined as in a path,
once as a name in code, a record's number, a version or a file's name, and once with a
random key instead.  Half of all examples have the text before them
blanked, so that it knows a secret by its letters where no name announces it.  Its
threshold is the highest, up to 0.9, that keeps the wanted recall on examples it has
not seen.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.spans import Span, joined, of_kinds, span_finder
from ledger_audit.session import checkpoint_dir, ship_package
from ledger_audit.sources.tables import read_table

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "network")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.-]{16,}={0,2}")

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER

# Stretches from the start of any word, and of one with a digit, an at-sign or a slash.
_STRETCHES = (re.compile(r"(?<!\S)\S.{0,39}", re.S), re.compile(r"(?<!\S)(?=\S{0,39}[0-9@/]).{1,40}", re.S))
_ALPHABETS = ("0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
              string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping findings of each pattern."""
    lower, out = text.lower(), []
    if any(name in lower for name in _NAMES):
        out += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Strings of 16 or more key characters with a digit and a letter among them."""
    spans = (m.span() for m in _CANDIDATE.finditer(text))
    return [(a, b) for a, b in spans if re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]


def ordinary_stretches(text: str, parts: int = 4) -> list[tuple[int, int]]:
    """The first stretches of words and of numbers or addresses in each part of a text."""
    starts = {len(text) * k // parts for k in range(parts)}
    return sorted({m.span() for at in starts for form in _STRETCHES if (m := form.search(text, at))})


def path_of(words: list[str], draw: random.Random) -> str:
    """Words joined as in an address, a path or a name, with numbers among them."""
    joint, parts = draw.choice(("/", "-", "_", ".", "")), []
    for word in words:
        parts.append(word if joint else word.capitalize())
        if draw.random() < 0.3:
            parts.append(str(draw.randrange(10 ** draw.randint(1, 4))))
    return joint.join(parts).upper() if draw.random() < 0.2 else joint.join(parts)


def name_of(words: list[str], draw: random.Random) -> str:
    """An ordinary string that looks like a key: a name in code, a record's number, a version or a file's name."""
    words = ["".join(filter(str.isalnum, w)) or "x" for w in words]
    number = str(draw.randrange(10 ** draw.randint(1, 3)))
    form = draw.choice(("code", "constant", "record", "version", "file"))
    if form == "code":
        at = draw.randint(1, len(words))
        parts = [w.capitalize() for w in words[:at]] + [number] + [w.capitalize() for w in words[at:] if draw.random() < 0.5]
        name = "".join(parts)
        return name[0].lower() + name[1:] if draw.random() < 0.7 else name
    if form == "constant":
        return "_".join([*words, number]).upper() if draw.random() < 0.7 else "_".join([*words, number]).lower()
    groups = [str(draw.randrange(10 ** size)).zfill(size) for size in draw.choices((2, 3, 4, 6, 8), k=draw.randint(2, 4))]
    if form == "record":
        return draw.choice("-_/.").join([words[0][: draw.randint(2, 8)].upper(), *groups])
    if form == "version":
        parts = ".".join(str(draw.randrange(30)) for _ in range(draw.randint(2, 4)))
        return "-".join([*words[:2], draw.choice(("", "v")) + parts, *draw.choice(((), ("rc" + number[0],), ("build." + groups[0],)))]).lower()
    stem = draw.choice("-_").join(draw.choice((words, [words[0][:4].upper(), *groups])))
    folders = "".join(w.lower() + "/" for w in words[: draw.randint(0, 3)])
    return folders + stem + "." + draw.choice(("py", "jpg", "png", "txt", "csv", "json", "java", "html", "tar.gz", "mp4"))


def random_key(length: int, draw: random.Random) -> str:
    return "".join(draw.choices(draw.choice(_ALPHABETS), k=length))


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """A candidate in overlapping pieces that fit a window; the last one ends with it."""
    last = max(start, end - INSIDE)
    return [(a, min(end, a + INSIDE)) for a in (*range(start, last, INSIDE // 2), last)]


def window(text: str, start: int, end: int) -> str:
    """A piece between the characters before and after it, in places of fixed width."""
    return (text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0")
            + text[end : end + AFTER].ljust(AFTER, "\0"))


def _codes(windows: list[str]) -> np.ndarray:
    """ASCII codes of the windows' characters; 127 for all others."""
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, 127).reshape(len(windows), WIDTH)


@dataclass
class CharacterNetwork:
    """Letters as vectors, filters over five letters, the greatest response of each filter, one logistic unit."""

    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    threshold: float = 1.1

    REACH = 5

    @classmethod
    def fresh(cls, seed: int = 7, size: int = 8, filters: int = 24) -> CharacterNetwork:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.5, (128, size)), draw.normal(0, 0.2, (cls.REACH * size, filters)), np.zeros(filters),
                   draw.normal(0, 0.2, 3 * filters))

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        places = WIDTH - self.REACH + 1
        spread = codes[:, np.arange(places)[:, None] + np.arange(self.REACH)]
        patches = self.letters[spread].reshape(len(codes), places, -1)
        responses = np.maximum(patches @ self.filters + self.bias, 0)
        # The greatest response before, inside and after the candidate, each on its own.
        cuts = (0, BEFORE - self.REACH + 1, BEFORE + INSIDE - self.REACH + 1, places)
        tops = np.stack([responses[:, a:b].argmax(axis=1) + a for a, b in zip(cuts, cuts[1:], strict=False)], axis=1)
        pooled = np.take_along_axis(responses, tops, axis=1)
        return spread, patches, tops, pooled, pooled.reshape(len(codes), -1) @ self.weights + self.offset

    def score(self, windows: list[str]) -> np.ndarray:
        """Calibrated chance of each window to hold a secret."""
        out = [1 / (1 + np.exp(-self.slope * self._forward(_codes(windows[i : i + 512]))[-1]))
               for i in range(0, len(windows), 512)]
        return np.concatenate(out) if out else np.zeros(0)

    def fit(self, windows: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 7) -> None:
        """Gradient steps with momentum on the logistic loss."""
        codes, draw = _codes(windows), np.random.default_rng(seed)
        parts = ("letters", "filters", "bias", "weights")
        speed = {name: np.zeros_like(getattr(self, name)) for name in parts}
        for _ in range(epochs):
            for some in np.array_split(draw.permutation(len(codes)), max(1, len(codes) // 64)):
                spread, patches, tops, pooled, score = self._forward(codes[some])
                error = (1 / (1 + np.exp(-score)) - labels[some]) / len(some)
                back = (error[:, None] * self.weights).reshape(pooled.shape) * (pooled > 0)
                at = np.zeros((len(some), patches.shape[1], back.shape[2]))
                np.put_along_axis(at, tops, back, axis=1)
                by_letter = (at @ self.filters.T).reshape(spread.size, -1).T
                to_letters = np.stack([np.bincount(spread.ravel(), part, len(self.letters)) for part in by_letter], axis=1)
                steps = {"weights": error @ pooled.reshape(len(some), -1), "bias": at.sum(axis=(0, 1)), "letters": to_letters,
                         "filters": patches.reshape(-1, patches.shape[2]).T @ at.reshape(-1, at.shape[2])}
                for name in parts:
                    speed[name] = 0.9 * speed[name] - rate * steps[name]
                    setattr(self, name, getattr(self, name) + speed[name])
                self.offset -= rate * error.sum()

    def calibrate(self, windows: list[str], labels: np.ndarray, recall: float) -> None:
        """Scale scores to frequencies, then take the highest threshold from 0.5 to 0.9 that keeps ``recall``."""
        raw = np.concatenate([self._forward(_codes(windows[i : i + 512]))[-1] for i in range(0, len(windows), 512)])
        slopes = np.geomspace(0.05, 5, 40)
        loss = [np.logaddexp(0, np.where(labels > 0, -1, 1) * s * raw).mean() for s in slopes]
        self.slope = float(slopes[int(np.argmin(loss))])
        kept = np.quantile(self.score(windows)[labels > 0], 1 - recall, method="lower")
        self.threshold = float(np.clip(kept, 0.5, 0.9))


def learn_secrets(docs: DataFrame, most_examples: int = 4000, most_places: int = 2000, recall: float = 0.98) -> CharacterNetwork:
    """Train on findings and other candidates of ``docs(text)``, and on ordinary places with and without a key.

    All documents are searched for at most ``most_examples`` of either kind and
    ``most_places``; those with the lowest hashes are taken.  Only where texts have fewer
    than twenty examples in all, as a few single words do, the network finds nothing.
    """

    def examples(texts: list[str]) -> list[list[Span]]:
        out = []
        for text in texts:
            taken, keys = pattern_spans(text), candidates(text)
            out.append([])
            for start, end in keys:
                own = [(max(s, start), min(e, end)) for _, s, e in taken if s < end and start < e]
                for a, b in pieces(start, end):
                    shared = [(min(b, e) - max(a, s), e - s) for s, e in own]
                    if any(n >= min(16, size) for n, size in shared):
                        out[-1].append(("yes", a, b))
                    elif all(n <= 0 for n, _ in shared):
                        out[-1].append(("no", a, b))
            full = [(s, e) for _, s, e in taken] + keys
            out[-1] += [("place", a, b) for a, b in ordinary_stretches(text) if not any(a < e and s < b for s, e in full)]
        return out

    checkpoint_dir(docs.sparkSession)
    kinds = {"yes": most_examples, "no": most_examples, "place": most_places}
    found = (docs.select("text", F.explode(span_finder(examples, tuple(kinds))(F.col("text"))).alias("s"))
             .select(F.col("s.kind").alias("label"), *(F.substring("text", a, n).alias(name) for name, a, n in (
                 ("before", F.greatest(F.col("s.start") - BEFORE, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(BEFORE))),
                 ("inside", F.col("s.start") + 1, F.least(F.col("s.end") - F.col("s.start"), F.lit(INSIDE))),
                 ("after", F.col("s.end") + 1, F.lit(AFTER)))))
             .distinct().checkpoint())
    rows = [r for label, most in kinds.items() for r in found.where(F.col("label") == label).orderBy(
        F.xxhash64("before", "inside", "after"), "before", "inside", "after").limit(most).collect()]
    full, answers, draw = [], [], random.Random(7)
    for r in rows:
        at = len(r.before)
        if r.label != "place":
            full.append(window(r.before + r.inside + r.after, at, at + len(r.inside)))
            answers.append(r.label == "yes")
            continue
        # The same path without a key and with one at its end or before its last part, and a name.
        path, length = path_of(r.inside.split(), draw), draw.randint(16, 40)
        key, rest = random_key(length, draw), draw.choice(("", "", "/" + path[: draw.randint(4, 40)]))
        lead = draw.choice(("", path[-draw.randint(1, 40) :] + "/"))
        name = name_of(r.inside.split(), draw)
        for inside, secret in ((path[: draw.randint(16, 64)], None), (name, None), (lead + key + rest, (at + len(lead), at + len(lead) + length))):
            a, b = draw.choice([(a, b) for a, b in pieces(at, at + len(inside))
                                if not secret or min(b, secret[1]) - max(a, secret[0]) >= 16])
            full.append(window(r.before + inside + r.after, a, b))
            answers.append(secret is not None)
    labels = np.array(answers, float)
    network = CharacterNetwork.fresh()
    if min(labels.sum(), (1 - labels).sum()) < 20:
        return network
    bare = ["\0" * BEFORE + w[BEFORE:] for w in full]
    held = np.random.default_rng(7).random(len(full)) < 0.25
    both, twice = np.array(full + bare, object), np.tile(labels, 2)
    network.fit(list(both[np.tile(~held, 2)]), twice[np.tile(~held, 2)])
    network.calibrate(list(both[np.tile(held, 2)]), twice[np.tile(held, 2)], recall)
    return network


def find_secrets(text: Column, network: CharacterNetwork, masked: bool = False) -> Column:
    """The patterns' findings, and the candidates beside them that the network takes for secrets.

    With ``masked``, the texts with the kind of each finding in its place.
    """

    def find(texts: list[str]) -> list[list[Span]]:
        found, asked = [pattern_spans(text) for text in texts], []
        for i, text in enumerate(texts):
            asked += [(i, a, b) for a, b in candidates(text) if not any(a < e and s < b for _, s, e in found[i])]
        parts = [(k, i, a, b) for k, (i, start, end) in enumerate(asked) for a, b in pieces(start, end)]
        scores = np.zeros(len(asked))
        for at in range(0, len(parts), 4096):
            some = parts[at : at + 4096]
            np.maximum.at(scores, [k for k, *_ in some], network.score([window(texts[i], a, b) for _, i, a, b in some]))
        for (i, a, b), score in zip(asked, scores, strict=True):
            if score >= network.threshold:
                found[i].append(("network", a, b))
        return found

    return span_finder(find, KINDS, masked)(text)


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", find_secrets(F.col("text"), learn_secrets(docs)).alias("found"))
    counts = [F.size(of_kinds(F.col("found"), [kind])).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of_kinds(F.col("found"), PATTERN_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
