"""Removing long strings that occur more than once in a corpus.

Every string of ``length`` bytes has a landmark: of the hashes of its 32-byte parts the smallest.
Equal strings have equal landmarks, so it is enough to compare strings that share one. Neighbouring
strings with the same landmark travel together as a snippet. All snippets of a landmark meet in one
task, which indexes their run-compressed Burrows-Wheeler transform and reads from its matching
statistics which strings occur twice.

Only what can repeat travels: documents with the same text are represented by one, snippets only
leave a document when their landmark occurs elsewhere, and equal snippets are merged before they do.
A landmark with too many different snippets for one task has its strings counted by their digest
instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.llm.run_index import eight_bytes, repeated_starts
from marquee.llm.tables import for_each_row, read_documents

PART = 32
INDEX_BYTES = 2_000_000
CROWD = 20_000
SNIPPETS = "landmark long, snippet binary, docs array<long>, starts array<int>"
SPANS = "doc_id long, start int, end int"


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def landmark_runs(data: bytes, length: int) -> np.ndarray:
    """Runs of strings of ``length`` bytes with the same landmark.

    One row each: first position, position after the last, landmark, and how often the landmark's
    part occurs in the text, once or more.
    """
    if len(data) < length:
        return np.empty((0, 4), dtype=np.int64)
    words, n = eight_bytes(data), len(data) - PART + 1
    parts = np.zeros(n, dtype=np.uint64)
    for offset in range(0, PART, 8):
        parts = mixed(parts + words[offset : offset + n])
    least, width, reach = parts, 1, length - PART + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    marks, ordered = least[starts], np.sort(parts)
    after = np.searchsorted(ordered, marks) + 1
    again = (after < n) & (ordered[np.minimum(after, n - 1)] == marks)
    return np.stack([starts, np.append(starts[1:], len(least)), marks.view(np.int64), 1 + again], axis=1)


RUN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("landmark", pa.int64()), ("uses", pa.int32())])


def outlines(docs: DataFrame, length: int) -> DataFrame:
    """Per document: ``n_bytes``, the text's digest, and the ``runs`` of its landmarks."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            texts = [(text or "").encode() for text in table.column(1).to_pylist()]
            found = [landmark_runs(text, length) for text in texts]
            flat = np.concatenate([*found, np.empty((0, 4), dtype=np.int64)])
            fields = [pa.array(column).cast(field.type) for column, field in zip(flat.T, RUN, strict=True)]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            columns = [
                table.column(0),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(RUN))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "sha256", "runs"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    run = "struct<start:int,end:int,landmark:long,uses:int>"
    return cut.mapInArrow(batches, f"doc_id long, n_bytes long, sha256 string, runs array<{run}>")


def cut_snippets(texts: DataFrame, length: int) -> DataFrame:
    """The snippets of ``texts`` (``text``, ``runs`` of first position, end and landmark).

    Equal snippets of a batch of documents become one row that lists where they occur.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found: dict[tuple[int, bytes], tuple[list[int], list[int]]] = {}
            for doc_id, text, runs in zip(*(c.to_pylist() for c in table.columns), strict=True):
                data = text.encode()
                for run in runs:
                    snippet = data[run["start"] : run["end"] + length - 1]
                    docs, starts = found.setdefault((run["landmark"], snippet), ([], []))
                    docs.append(doc_id)
                    starts.append(run["start"])
            rows = [(*key, *places) for key, places in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())))],
                ["landmark", "snippet", "docs", "starts"],
            )

    return texts.select("doc_id", "text", "runs").mapInArrow(batches, SNIPPETS)


def repeated_spans(snippets: DataFrame, length: int) -> DataFrame:
    """Byte ranges of documents covered by strings that several snippets of a landmark hold."""

    def spans_of(group: list[tuple[bytes, list[int], list[int]]]) -> pa.RecordBatch:
        columns: tuple[list, list, list] = ([], [], [])
        for (snippet, docs, starts), found in zip(group, repeated_starts([g[0] for g in group], length), strict=True):
            if len(docs) > 1:
                ranges = [(0, len(snippet))]
            elif len(found):
                breaks = np.flatnonzero(np.diff(found) > 1)
                firsts, lasts = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
                ranges = list(zip(firsts.tolist(), (lasts + length).tolist(), strict=True))
            else:
                continue
            for doc_id, at in zip(docs, starts, strict=True):
                for first, end in ranges:
                    for column, value in zip(columns, (doc_id, at + first, at + end), strict=True):
                        column.append(value)
        types = (pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "start", "end"])

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, last = [], 0, None
        for table in tables:
            for landmark, snippet, docs, starts in zip(*(c.to_pylist() for c in table.columns), strict=True):
                if landmark != last and size > INDEX_BYTES:
                    yield spans_of(group)
                    group, size = [], 0
                if landmark == last and group and group[-1][0] == snippet:
                    group[-1][1].extend(docs)
                    group[-1][2].extend(starts)
                else:
                    group.append((snippet, docs, starts))
                    size += len(snippet)
                last = landmark
        if group:
            yield spans_of(group)

    ordered = snippets.repartition("landmark").sortWithinPartitions("landmark", "snippet")
    return ordered.mapInArrow(batches, SPANS)


def counted_spans(snippets: DataFrame, length: int) -> DataFrame:
    """The same ranges as ``repeated_spans``, found by counting the digest of every single string."""

    def digests(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for snippet, docs, starts in zip(*(c.to_pylist() for c in table.select([1, 2, 3]).columns), strict=True):
                strings = range(len(snippet) - length + 1)
                found = [xxhash.xxh3_128_digest(snippet[i : i + length]) for i in strings]
                for doc_id, start in zip(docs, starts, strict=True):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.binary()), pa.array([doc_id] * len(found), pa.int64()), pa.array([start + i for i in strings], pa.int32())],
                        ["digest", "doc_id", "start"],
                    )

    strings = snippets.mapInArrow(digests, "digest binary, doc_id long, start int")
    repeated = strings.groupBy("digest").count().where("count > 1").select("digest")
    return strings.join(repeated, "digest").select("doc_id", "start", (F.col("start") + length).alias("end"))


def without_spans(marked: DataFrame) -> DataFrame:
    """``marked`` texts without their ``spans``: bytes and runs removed, and the digest of the rest."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in table.columns), strict=True):
                data, kept, end, n_removed, n_spans = text.encode(), hashlib.sha256(), -1, 0, 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    if span["start"] > end:
                        kept.update(data[max(end, 0) : span["start"]])
                        n_spans += 1
                        end = span["start"]
                    n_removed += max(0, span["end"] - end)
                    end = max(end, span["end"])
                kept.update(data[max(end, 0) :])
                rows.append({"doc_id": doc_id, "n_removed": n_removed, "n_spans": n_spans, "kept_sha256": kept.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, schema=REMOVED)

    return marked.select("doc_id", "text", "spans").mapInArrow(batches, "doc_id long, n_removed long, n_spans long, kept_sha256 string")


REMOVED = pa.schema([("doc_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Remove from each text of ``docs`` (``doc_id``, ``text``) what occurs more than once.

    A byte goes when it lies in a string of ``length`` bytes that also starts anywhere else, in the
    same document or another. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256``, the digest of the remaining bytes. Null counts as empty, and texts
    below ``length`` bytes stay whole; an empty table gives an empty result; other columns are
    ignored. Rows that share an id, or have none, are documents of their own. Landmarks with more than
    ``crowd`` different snippets are counted string by string.
    """
    return for_each_row(docs, lambda rows: without_repeats(rows, length, crowd))


def without_repeats(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """``remove_repeats`` for documents with distinct ids."""
    outlined = stored(outlines(docs, length), "outlines")
    classes = outlined.groupBy("sha256").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    runs = outlined.join(classes.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.inline("runs"))
    shared = runs.groupBy("landmark").agg(F.sum("uses").alias("uses")).where("uses > 1").select("landmark")
    of_document = runs.join(shared, "landmark").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "landmark")).alias("runs"))
    texts = stored(docs.select("doc_id", "text").join(of_document, "doc_id"), "texts")

    snippets = cut_snippets(texts, length)
    crowded = stored(snippets.groupBy("landmark").count().where(F.col("count") > crowd).select("landmark"), "crowded")
    if crowded.isEmpty():
        spans = repeated_spans(snippets, length)
    else:
        spans = repeated_spans(snippets.join(crowded, "landmark", "left_anti"), length).union(
            counted_spans(snippets.join(crowded, "landmark", "left_semi"), length)
        )
    marked = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).join(texts, "doc_id")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    removed = without_spans(marked)
    return (
        outlined.select("doc_id", "n_bytes", "sha256")
        .join(classes.select("sha256", "copies"), "sha256")
        .join(removed, "doc_id", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        )
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of all stored documents without strings of 200 bytes that repeat."""
    return remove_repeats(read_documents(spark, base_dir))
