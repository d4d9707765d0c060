"""Text spans: finding them batch by batch, and their compact written form."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "doc_id long, spans array<struct<kind:string,start:int,end:int,by_rule:boolean>>"
SPANS_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        (
            "spans",
            pa.list_(
                pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]
                )
            ),
        ),
    ]
)


class Span(NamedTuple):
    """Code points ``start`` to ``end`` of a text, found by a fixed rule or by a model."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


def overlaps(span: Span, others: Sequence[Span]) -> bool:
    """Whether ``span`` shares a character with any of ``others``."""
    return any(span.start < o.end and o.start < span.end for o in others)


def clear_of(known: Sequence[Span], spans: Iterable[Span]) -> list[Span]:
    """Those of ``spans`` that share no character with any of ``known``, however many there are."""
    known = sorted(known, key=lambda s: s.start)
    starts, reached = [s.start for s in known], list(accumulate((s.end for s in known), max, initial=0))
    return [s for s in spans if reached[bisect_left(starts, s.end)] <= s.start]


def find_spans(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]], kinds: Sequence[str]) -> DataFrame:
    """Apply a finder to every whole text of ``docs`` (``doc_id``, ``text``); null counts as empty.

    ``finder`` is called once in each task and returns the function that finds a text's spans.
    Spans are sorted by start, then by the order of ``kinds``.
    """
    order = {kind: i for i, kind in enumerate(kinds)}

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for table in tables:
            found = [
                [s._asdict() for s in sorted(find(text or ""), key=lambda s: (s.start, order[s.kind]))]
                for text in table.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [table.column(0), pa.array(found, SPANS_ARROW.field(1).type)], schema=SPANS_ARROW
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, SPANS_TYPE)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def span_report(found: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Per document: the number of rule-found spans of each kind, their digest, and all spans."""
    by_rule = F.filter("spans", lambda s: s.by_rule)

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in rule_kinds]
    return found.select(
        "doc_id", *counts, F.sha2(written(by_rule), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
