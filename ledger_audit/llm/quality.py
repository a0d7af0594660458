"""Quality rules: texts whose letters and common words are spread unlike any language's.

Two histograms of a text are compared with those of reference languages by
Jensen-Shannon distance: the shares of character classes, and the shares of the
language's commonest words.  The closest language counts.  A histogram of few
words is noise, so the common words count only from ``min_words`` on.

Prose of a language without a reference has none of the listed words.  Its own
commonest words still fall off as in any language, unlike those of random letters, so
such a text is compared by its ranks: the shares of its commonest words, whatever
they are, with those of the references.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import TextSlice, hash_words, mix, repeated, slices, windows
from ledger_audit.session import ship_package
from ledger_audit.sources.tables import read_table

# Shares of lower-case letters, capitals, digits, white space, punctuation, other
# ASCII symbols, and characters beyond ASCII in ordinary prose, in thousandths.
CHARACTER_CLASSES = {
    "en": (776, 26, 6, 168, 23, 1, 0),
    "de": (778, 52, 6, 130, 21, 1, 12),
    "fr": (745, 24, 6, 165, 30, 1, 29),
    "es": (764, 24, 6, 165, 22, 1, 18),
    "other scripts": (0, 0, 6, 165, 23, 1, 805),
}

# The commonest words of each language and how often they occur in a thousand words.
COMMON_WORDS = {
    "en": {"the": 60, "of": 29, "and": 28, "to": 26, "a": 22, "in": 20, "is": 11, "that": 11, "for": 9, "it": 9,
           "was": 9, "on": 7, "with": 7, "as": 7, "be": 6, "by": 5, "at": 5, "are": 5, "this": 5, "from": 4},
    "de": {"der": 30, "die": 30, "und": 25, "in": 18, "den": 12, "von": 11, "zu": 11, "das": 11, "mit": 9, "ist": 9,
           "sich": 8, "des": 8, "auf": 8, "für": 8, "im": 8, "dem": 8, "nicht": 8, "ein": 8, "eine": 7, "als": 6},
    "fr": {"de": 50, "la": 28, "le": 25, "et": 22, "les": 20, "des": 17, "en": 14, "un": 12, "du": 12, "une": 11,
           "que": 10, "est": 10, "pour": 9, "qui": 9, "dans": 9, "par": 8, "plus": 6, "pas": 6, "au": 6, "sur": 6},
    "es": {"de": 60, "la": 37, "que": 28, "el": 28, "en": 26, "y": 25, "a": 20, "los": 17, "se": 13, "del": 12,
           "las": 11, "un": 11, "por": 10, "con": 9, "no": 9, "una": 8, "su": 7, "para": 7, "es": 7, "al": 6},
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text beyond any of them is rejected."""

    least_words: int = 50
    most_repeated_percent: int = 50
    most_class_distance: float = 0.25
    most_word_distance: float = 0.32
    most_rank_distance: float = 0.12
    min_words: int = 100
    classes: dict = field(default_factory=lambda: CHARACTER_CLASSES)
    common_words: dict = field(default_factory=lambda: COMMON_WORDS)


_CLASS = np.full(256, 5, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[0xC0:] = 6
_CLASS[0x80:0xC0] = 7  # the further bytes of a character
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CLOSING = np.isin(np.arange(256), list(b".,;:!?"))

SIGNALS = pa.struct([(name, pa.int64()) for name in
                     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [(name, pa.float64()) for name in ("class_distance", "word_distance", "rank_distance")])
SIGNALS_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "class_distance double, word_distance double, rank_distance double")


def shannon_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of ``shares`` from ``reference``."""
    middle = (shares + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(shares) + divergence(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def _nearest(counts: dict[str, np.ndarray], references: dict[str, np.ndarray]) -> np.ndarray:
    """Distance from the closest reference; 0 for rows without counts."""
    best = None
    for lang, reference in references.items():
        rows = counts[lang]
        total = rows.sum(axis=1, keepdims=True)
        distance = np.where(total[:, 0] > 0, shannon_distance(rows / np.maximum(total, 1), reference), 0.0)
        best = distance if best is None else np.minimum(best, distance)
    return best


def _rank_counts(words: np.ndarray, text: np.ndarray, totals: np.ndarray, ranks: int) -> np.ndarray:
    """Per text how often its commonest, second commonest, ... of ``words`` occurs, and the rest of its total."""
    firsts, counts = np.unique(mix(words + text.astype(np.uint64)), return_index=True, return_counts=True)[1:]
    order = np.lexsort((-counts, text[firsts]))
    owner, counts = text[firsts][order], counts[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    out = np.zeros((len(totals), ranks + 1), np.int64)
    out[owner[rank < ranks], rank[rank < ranks]] = counts[rank < ranks]
    out[:, ranks] = totals - out.sum(axis=1)
    return out


def _signals(texts: pa.Array, rules: QualityRules) -> pa.Array:
    part = TextSlice.of(texts)
    n = len(part)
    words = part.words()
    hashes = part.hasher()
    classes = _CLASS[part.data]
    characters = part.per_text(classes != 7)
    spaces = part.per_text(classes == 3)

    at, keys = windows(hashes(words.starts, words.ends), words.text, 3)
    twice = at[repeated(mix(keys + words.text[at].astype(np.uint64)))]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[twice + k] = True

    breaks = np.flatnonzero(part.data == 10)
    line_starts = np.unique(np.concatenate((part.offsets[:-1], breaks + 1)))
    line_text = np.searchsorted(part.offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.append(breaks, len(part.data))[np.searchsorted(breaks, line_starts)],
                           part.offsets[np.minimum(line_text, n - 1) + 1])
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_text, line_starts, line_ends = line_text[has_word], line_starts[has_word], line_ends[has_word]
    lines = mix(hashes(line_starts, line_ends) + line_text.astype(np.uint64))
    firsts = np.unique(lines, return_index=True)[1]

    owner = np.repeat(np.arange(n), np.diff(part.offsets))
    by_class = np.bincount(owner * 8 + classes, minlength=n * 8).reshape(n, 8)[:, :7]
    ends = words.ends - (_CLOSING[part.data[words.ends - 1]] & (words.ends - words.starts > 1))
    plain = part.hasher(_LOWER[part.data])(words.starts, ends)
    by_word = {}
    for lang, common in rules.common_words.items():
        known = np.sort(hash_words(list(common)))
        found = np.minimum(np.searchsorted(known, plain), len(known) - 1)
        found = np.where(known[found] == plain, found, len(known))
        by_word[lang] = np.bincount(words.text * (len(known) + 1) + found,
                                    minlength=n * (len(known) + 1)).reshape(n, -1)
    references = {}
    for lang, common in rules.common_words.items():
        shares = np.array(list(common.values()), float)[np.argsort(hash_words(list(common)))] / 1000
        references[lang] = np.append(shares, 1 - shares.sum())
    falling = {lang: np.append(-np.sort(-shares[:-1]), shares[-1]) for lang, shares in references.items()}
    letters = np.append(0, np.cumsum(np.isin(classes, (0, 1, 6))))
    lettered = letters[words.ends] > letters[words.starts]
    by_length = {size: _rank_counts(plain[lettered], words.text[lettered], words.counts, size - 1)
                 for size in {len(shares) for shares in falling.values()}}
    by_rank = {lang: by_length[len(shares)] for lang, shares in falling.items()}
    class_references = {k: np.array(v, float) / sum(v) for k, v in rules.classes.items()}
    return pa.StructArray.from_arrays([
        pa.array(words.counts.astype(np.int64)),
        pa.array(characters - spaces),
        pa.array(part.per_text(_SYMBOL[part.data])),
        pa.array(np.bincount(line_text, minlength=n) - np.bincount(line_text[firsts], minlength=n)),
        pa.array(np.bincount(words.text[covered], minlength=n).astype(np.int64)),
        pa.array(_nearest(dict.fromkeys(class_references, by_class), class_references)),
        pa.array(_nearest(by_word, references)),
        pa.array(_nearest(by_rank, falling)),
    ], fields=list(SIGNALS))


def quality_signals(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Counts and distances of each text, as one struct (null texts count as empty).

    ``n_repeat_words`` counts the words in three-word windows found twice or more
    in the text; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """

    @F.arrow_udf(SIGNALS_DDL)
    def signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_signals(part, rules) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], SIGNALS)

    return signals(text)


def base_failed(signals: Column, rules: QualityRules = QualityRules()) -> Column:
    return (signals["n_words"] < rules.least_words) | (
        100 * signals["n_repeat_words"] > rules.most_repeated_percent * signals["n_words"])


def passes(signals: Column, rules: QualityRules = QualityRules()) -> Column:
    """Whether a text keeps every rule; texts under ``min_words`` aren't judged by their common words.

    Above that, either the words of a reference or, for other languages, the ranks must fit.
    """
    return (~base_failed(signals, rules) & (signals["class_distance"] <= rules.most_class_distance)
            & ((signals["n_words"] < rules.min_words) | (signals["word_distance"] <= rules.most_word_distance)
               | (signals["rank_distance"] <= rules.most_rank_distance)))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict of every document, one row each."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    judged = docs.select("doc_id", quality_signals(F.col("text")).alias("signals"))
    return judged.select("doc_id", "signals.n_words", "signals.word_chars", "signals.n_symbols", "signals.n_dup_lines",
                         "signals.n_repeat_words", base_failed(F.col("signals")).alias("base_failed"),
                         passes(F.col("signals")).alias("kept"), "signals.class_distance", "signals.word_distance",
                         "signals.rank_distance")
