"""Recompression: a run-length grammar over the words of many texts.

Levels alternate.  One replaces every run of an equal symbol by one symbol, the next
splits all symbols into left and right ones and replaces each pair of a left and a right
symbol by one symbol, until every text is a single symbol.  A new symbol is named by a hash
of what it stands for, so equal word sequences get equal names in every text, task and job.
Only the symbols at the edges of a sequence depend on what stands beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledger_audit.llm.text_arrays import mix

_EVEN = np.uint64(2**64 - 2)
_STEP = 0x9E3779B97F4A7C15


def with_bounds(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the words of some texts, with a bound before the first text and after each,
    and where each word stands among them.  Bounds are odd and all different; words are even."""
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts) + 1
    names = np.full(len(hashes) + len(counts) + 1, 1, np.uint64)
    names[at] = hashes & _EVEN
    bounds = np.concatenate(([0], np.cumsum(counts + 1)))
    names[bounds] = np.arange(len(bounds), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return names, at


def name_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per run of equal ones, and where each starts."""
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    sizes = np.diff(np.append(first, len(names)))
    out = names[first]
    many = sizes > 1
    out[many] = mix(out[many] * np.uint64(3) + sizes[many].astype(np.uint64)) & _EVEN
    return out, first


def left_symbols(names: np.ndarray, level: int) -> np.ndarray:
    """Which symbols open pairs at this level; the other words and their like close them, bounds do neither."""
    return (mix(names + np.uint64((level + 1) * _STEP % 2**64)) >> np.uint64(63)).astype(bool) & (names & np.uint64(1) == 0)


def name_pairs(names: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per pair of a left and a right symbol and per symbol outside pairs, and where each starts."""
    opens = np.append(left[:-1] & ~left[1:] & (names[1:] & np.uint64(1) == 0), False)
    first = np.flatnonzero(~np.concatenate(([False], opens[:-1])))
    out, pair = names[first], opens[first]
    out[pair] = mix(mix(out[pair]) + names[first[pair] + 1]) & _EVEN
    return out, first


def bounded_symbols(names: np.ndarray, steps: tuple[tuple[bool, int], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after some steps, each of runs (true) or pairs that cover at most so many words, and where each starts.

    As no symbol is longer, whether one starts at a place depends on a few words around it only:
    equal stretches of words have equal symbols but for a margin of known width.
    """
    starts = np.arange(len(names))
    for level, (runs, most) in enumerate(steps):
        made, first = name_runs(names) if runs else name_pairs(names, left_symbols(names, level))
        long = np.diff(np.append(starts[first], len(starts) and starts[-1] + 1)) > most
        # What would grow too long stays as it was.
        group = np.zeros(len(names), np.int64)
        group[first[1:]] = 1
        group = np.cumsum(group)
        opens = np.zeros(len(names), bool)
        opens[first] = True
        keep = opens | long[group]
        names, starts = np.where(long[group], names, made[group])[keep], starts[keep]
    return names, starts


@dataclass
class _Level:
    """Symbols of one level, and how those of the level above lie over them."""

    names: np.ndarray
    runs: bool
    first: np.ndarray
    above: np.ndarray


class Grammar:
    """All levels over ``names`` as :func:`with_bounds` gives them."""

    def __init__(self, names: np.ndarray):
        self.levels: list[_Level] = []
        bounds = int(np.count_nonzero(names & np.uint64(1)))
        texts = int(np.count_nonzero(np.diff(np.flatnonzero(names & np.uint64(1))) > 1))
        tries = 0  # a split under which no pair stands is drawn anew
        while len(names) > bounds + texts:
            tries += 1
            for runs in (True, False):
                made, first = name_runs(names) if runs else name_pairs(names, left_symbols(names, tries))
                if len(made) < len(names):
                    above = np.zeros(len(names), np.int64)
                    above[first[1:]] = 1
                    self.levels.append(_Level(names, runs, np.append(first, len(names)), np.cumsum(above)))
                    names = made
        self.top = names

    def common(self, one: np.ndarray, two: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from ``one`` and ``two`` on, which differ: onwards (``step`` 1) or backwards (-1).

        The search climbs while the symbols agree and then goes down to the first that differ; on
        each level it passes at most one run or pair.
        """
        at, live, waiting = np.stack((one, two)), np.arange(len(one)), []
        for level in self.levels:
            a, b = at[:, live]
            above_a, above_b = level.above[a], level.above[b]
            same = level.names[a] == level.names[b]
            if step > 0:
                inside = (level.first[above_a] != a) | (level.first[above_b] != b)
                left_a, left_b = level.first[above_a + 1] - a, level.first[above_b + 1] - b
            else:
                inside = (level.first[above_a + 1] != a + 1) | (level.first[above_b + 1] != b + 1)
                left_a, left_b = a - level.first[above_a] + 1, b - level.first[above_b] + 1
            at[:, live] += step * np.where(same & inside, np.minimum(left_a, left_b), 0)
            goes_on = same & ~(inside & (left_a != left_b))
            waiting.append(live[~goes_on])
            live = live[goes_on]
            at[:, live] = level.above[at[:, live]]
        for level, more in zip(reversed(self.levels), reversed(waiting), strict=True):
            a, b = at[:, live]
            down = np.stack((level.first[a], level.first[b])) if step > 0 else np.stack((level.first[a + 1], level.first[b + 1])) - 1
            passed = (level.names[down[0]] == level.names[down[1]]).astype(np.int64)
            if level.runs:
                passed *= np.minimum(level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b])
            at[:, live] = down + step * passed
            live = np.concatenate((live, more))
        return np.abs(at[0] - one)
