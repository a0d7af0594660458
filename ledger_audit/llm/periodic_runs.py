"""Stretches of text in which the same few words come again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that
holds its period at least four times and six words at least, and that no neighbouring word
extends.  Runs are found on the words' recompression grammar, whose symbols tell how far two
places of a text agree.  A run of period ``q`` holds ``3 q`` places in a row that equal the
place ``q`` further on, so it is enough to look at every ``3 q``-th place for each ``q``: the
number of places looked at is that of the words times its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.llm.recompression import Grammar, with_bounds
from ledger_audit.llm.text_arrays import TextSlice, join_words, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
PLACES_AT_ONCE = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_TYPE = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _candidates(names: np.ndarray, at: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid of each period that equal the place one period further on, and the periods."""
    first, longest = np.cumsum(counts) - counts, int(counts.max(initial=0))
    order = np.argsort(-counts, kind="stable")
    falling = -counts[order]
    found, size = [], 0
    for period in range(1, longest // LEAST_REPEATS + 1):
        texts = order[: np.searchsorted(falling, -LEAST_REPEATS * period, "right")]
        step = (LEAST_REPEATS - 1) * period
        per_text = (counts[texts] - period - 1) // step + 1
        place = np.arange(int(per_text.sum())) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        place = at[np.repeat(first[texts], per_text) + place * step]
        place = place[names[place] == names[place + period]]
        if len(place):
            found.append((place, np.full(len(place), period)))
            size += len(place)
        if size > PLACES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def runs_of_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows ``(place of the first word, length, period)`` of all runs, by place and period.

    ``hashes`` are those of the words of all texts, one text after the other, and ``counts``
    tells how many words each text has.
    """
    names, at = with_bounds(hashes, counts)
    found, grammar = [np.zeros((0, 3), np.int64)], None
    for place, period in _candidates(names, at, counts):
        grammar = grammar or Grammar(names)
        onwards = grammar.common(place, place + period, 1)
        back = grammar.common(place, place + period, -1)
        runs = np.stack((place - back + 1, onwards + back - 1 + period, period), axis=1)
        runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
        found.append(np.unique(runs, axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period gives the same stretch again; the smallest comes first.
    again = np.all(runs[1:, :2] == runs[:-1, :2], axis=1)
    runs = runs[np.concatenate(([True], ~again))[: len(runs)]]
    runs[:, 0] = np.searchsorted(at, runs[:, 0])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slice_runs(part: TextSlice) -> pa.Array:
    words = part.words()
    runs = runs_of_words(part.hasher()(words.starts, words.ends), words.counts)
    edges = np.concatenate(([0], np.cumsum(words.counts)))
    per_text = np.searchsorted(runs[:, 0], edges).astype(np.int32)
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    start = runs[:, 0] - edges[:-1][words.text[runs[:, 0]]]
    fields = pa.StructArray.from_arrays([start, runs[:, 1], runs[:, 2]], fields=list(RUN))
    return pa.StructArray.from_arrays(
        [pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(per_text, fields), join_words(part, words, kept)],
        ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` and the ``collapsed`` text of each text.

    ``runs`` lists start (word number from 0), length and period, by start and period.  The
    collapsed text keeps the words outside runs and the first period of each run, joined by
    single blanks; a word that a run repeats goes, even if another run starts with it.  Null,
    empty and blank texts have no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(RUNS_TYPE)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_slice_runs(TextSlice.of(part)) for part in slices(batch)]
            yield pa.concat_arrays(parts or [_slice_runs(TextSlice.of(pa.array([], pa.string())))])

    return found(text)


def longest_run(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start, then the smallest period; null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    return F.when(best.isNotNull(), F.struct(
        (-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period")))
