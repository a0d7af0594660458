"""Findings in texts: arrays of ``struct<kind, start, end>`` in code points, ordered by start and kind."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.llm.text_arrays import slices

SPANS = "array<struct<kind: string, start: int, end: int>>"
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def span_finder(find: Callable[[list[str]], list[list[Span]]], kinds: Sequence[str], masked: bool = False) -> Callable[[Column], Column]:
    """A column function that lists what ``find`` returns for a batch of texts; none for null.

    With ``masked`` it gives the texts as :func:`mask` does with these spans.  One Python worker
    then finds and masks; two columns would keep two workers per task.
    """
    order = {kind: i for i, kind in enumerate(kinds)}

    def ordered(texts: pa.Array) -> Iterator[list[Span]]:
        for part in slices(texts):
            for of_text in find(part.to_pylist()):
                yield sorted(of_text, key=lambda s: (s[1], order[s[0]], s[2]))

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in found] for found in ordered(batch)], _TYPE)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(_masked, (text.as_py() for text in batch), ordered(batch)), pa.string())

    return texts if masked else spans


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: str | None, spans: Sequence[Span]) -> str | None:
    if text is None or not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask(text: Column, spans: Column) -> Column:
    """Texts with each span replaced by its kind in brackets; overlapping spans go as one."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = ([(s["kind"], s["start"], s["end"]) for s in some or ()] for some in spans.to_pylist())
        return pa.array(map(_masked, texts.to_pylist(), found), pa.string())

    return masked(text, spans)
