"""Which tokens of one vocabulary stand for which tokens of another.

Both vocabularies spell the same bytes. Each one's tokens are the rows of a sparse 0/1 matrix with a
column for every byte, A and B. A row of the product A·Bᵀ lists the B tokens that a token of A shares
bytes with. Where tokens of both end at the same byte, the text is cut into groups, and the product of
the two token-by-group matrices links all tokens that share a group.

Corpus-wide, a link between two ids counts once for each document that holds it. How often its best
link occurs tells what an id means in the other vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.components import stored
from marquee.llm.tables import read_documents, text_slices

SPACE_MARK = "▁"
# How a byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{5000}")
# Products are built in blocks of about this many links, and link counts are sent out in parts of this size.
BLOCK_LINKS, PART_LINKS = 1_000_000, 2_000_000


class Rows(NamedTuple):
    """A sparse 0/1 matrix by rows: row ``i`` has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def spans(sizes: np.ndarray) -> Rows:
    """Rows that follow one another: row ``i`` has ones in the next ``sizes[i]`` columns."""
    starts = np.append(0, np.cumsum(sizes))
    return Rows(starts, np.arange(starts[-1]))


def one_each(columns: np.ndarray) -> Rows:
    """Rows with a single one, at ``columns``."""
    return Rows(np.arange(len(columns) + 1), columns)


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of ``left`` times ``right``: their rows, columns and values, in blocks of whole rows.

    Each row is the sum of the rows of ``right`` that the row of ``left`` names (Gustavson's method).
    """
    sizes = np.diff(right.starts)[left.columns]
    upto = np.append(0, np.cumsum(sizes))[left.starts]
    first, n_rows = 0, len(left.starts) - 1
    while first < n_rows:
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + BLOCK_LINKS, side="right")) - 1)
        part = slice(left.starts[first], left.starts[last])
        named, size = left.columns[part], sizes[part]
        rows = np.repeat(np.arange(first, last), upto[first + 1 : last + 1] - upto[first:last])
        at = np.arange(len(rows)) + np.repeat(right.starts[named] - np.cumsum(size) + size, size)
        columns = right.columns[at]
        # Columns rise within a row, so equal cells are neighbours; their number is the entry's value.
        new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
        yield rows[new], columns[new], np.diff(new, append=len(rows))
        first = last


class ByteTokenizer:
    """A byte-level BPE file, which takes special tokens inside texts for text.

    ``tiktoken`` gives the ids of the file's own library in a fifth of the time, but its pattern fails
    on very long runs of white space; texts with such runs go to the other.
    """

    def __init__(self, path: str) -> None:
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        # Byte-level files write printable bytes as themselves, and the others as the letters from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        with open(path, encoding="utf-8") as file:
            ids = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in ids.items()}
        added = self.exact.get_added_tokens_decoder()
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        ranks = {token: i for token, i in ranks.items() if i not in added}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece model file."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(pieces)
        ]


class Pair:
    """Two vocabularies, A and B: the bytes of each id, their number, and how ids are written in group listings."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in side.tokens]) for side in (self.a, self.b))
        # Id i of A is written by entry 2 * i inside a list and by the next at its end; those of B follow.
        ends = [(self.a, b",", b"|"), (self.b, b",", b";")]
        self.written = [b"%d%b" % (i, end) for side, *both in ends for i in range(len(side.tokens)) for end in both]

    def encode(self, texts: Sequence[str]) -> tuple[list[Sequence[int]], list[Sequence[int]]]:
        """The ids of each text in both vocabularies, none where they don't spell the text as it is."""
        a, b = [self.a.encode(" " + text) for text in texts], self.b.model.encode(list(texts), num_threads=1)
        for i, text in enumerate(texts):
            plain = b" " + text.encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, ids[i])) != plain for side, ids in ((self.a, a), (self.b, b))):
                a[i] = b[i] = ()
        return a, b


@lru_cache(maxsize=2)
def vocabularies(byte_file: str, piece_file: str) -> Pair:
    """Two vocabulary files, loaded once per Python process."""
    return Pair(byte_file, piece_file)


def flat(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents behind one another, and where each document ends."""
    ends = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, ends[-1]), ends


def summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and the sum of the values of each."""
    if not keys:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    found, places = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(places, weights=np.concatenate(values), minlength=len(found)).astype(np.int64)


def group_lists(pair: Pair, a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """How each token is written, in the order of the listing: each group's A tokens, then its B tokens."""
    n_groups = int(of_a[-1]) + 1 if len(of_a) else 0
    last_a, last_b = (np.diff(group, append=n_groups) != 0 for group in (of_a, of_b))
    listing = np.empty(len(a) + len(b), dtype=np.int64)
    listing[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = 2 * a + last_a
    listing[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = 2 * (len(pair.a.tokens) + b) + last_b
    return listing


FIELDS = "n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, links array<long>, uses array<long>"
NAMES = [field.split()[0] for field in FIELDS.split(", ")]


def align(texts: Sequence[str], pair: Pair) -> list[pa.Array]:
    """The columns ``FIELDS`` of each of ``texts``. No token reaches over the end of a text, so all are aligned at once."""
    (a, docs_a), (b, docs_b) = map(flat, pair.encode(texts))
    bytes_a, bytes_b = spans(pair.sizes_a[a]), spans(pair.sizes_b[b])
    cuts = np.intersect1d(bytes_a.starts[1:], bytes_b.starts[1:], assume_unique=True)
    of_a, of_b = (np.searchsorted(cuts, side.starts[1:]) for side in (bytes_a, bytes_b))

    byte_rows = one_each(np.repeat(np.arange(len(b)), np.diff(bytes_b.starts)))
    overlaps = sum((np.bincount(rows, minlength=len(a)) for rows, _, _ in product(bytes_a, byte_rows)), np.zeros(len(a), dtype=np.int64))

    doc_of, n_links, keys, uses = np.repeat(np.arange(len(texts)), np.diff(docs_a)), np.zeros(len(texts), dtype=np.int64), [], []
    for rows, columns, _ in product(one_each(of_a), spans(np.bincount(of_b, minlength=len(cuts)))):
        n_links += np.bincount(doc_of[rows], minlength=len(texts))
        link = (doc_of[rows] * len(pair.a.tokens) + a[rows]) * len(pair.b.tokens) + b[columns]
        found, times = np.unique(link, return_counts=True)
        keys.append(found)
        uses.append(times)
    keys, uses = summed(keys, uses) if len(keys) > 1 else (*keys, *uses) if keys else summed([], [])
    of_doc, links = np.divmod(keys, len(pair.a.tokens) * len(pair.b.tokens))
    ends = np.searchsorted(of_doc, np.arange(len(texts) + 1))

    listing = group_lists(pair, a, b, of_a, of_b).tolist()
    lists = [b"".join(map(pair.written.__getitem__, listing[i:j]))[:-1] for i, j in zip((docs_a + docs_b)[:-1], (docs_a + docs_b)[1:], strict=True)]
    groups = np.diff(np.searchsorted(cuts, bytes_a.starts[docs_a], side="right"))
    offsets, total = pa.array(ends, pa.int32()), np.append(0, np.cumsum(overlaps))
    return [
        pa.array(np.diff(docs_a)),
        pa.array(np.diff(docs_b)),
        pa.array(groups),
        pa.array(np.diff(total[docs_a])),
        pa.array(n_links),
        pa.array([hashlib.sha256(listed).hexdigest() if listed else "" for listed in lists], pa.string()),
        pa.ListArray.from_arrays(offsets, pa.array(links)),
        pa.ListArray.from_arrays(offsets, pa.array(uses)),
    ]


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Both tokenisations of every whole text of ``docs`` (``doc_id``, ``text``), aligned.

    ``links`` holds the distinct linked id pairs, as id of A times the size of B plus id of B, and
    ``uses`` how often each is linked. See :func:`link_documents` for the rest.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = vocabularies(byte_file, piece_file)
        for table in text_slices(tables, 1, 1_000_000):
            columns = align(pc.fill_null(table.column(1), "").to_pylist(), pair)
            yield pa.RecordBatch.from_arrays([table.column(0), *columns], ["doc_id", *NAMES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, f"doc_id long, {FIELDS}")


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """In how many documents each ``link`` occurs, ``n``, and whether no link of its A id has more, ``best``."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    of_id = Window.partitionBy(F.floor(F.col("link") / size_b))
    return counts.withColumn("best", F.col("n") == F.max("n").over(of_id))


def link_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document of ``docs`` (``doc_id``, ``text``).

    A is the vocabulary of ``byte_file``, B that of ``piece_file``; every executor can open both.
    Returns ``doc_id``, the number of tokens ``n_a`` and ``n_b``, of groups, of token pairs that share
    bytes (``n_overlaps``) or a group (``n_links``), the digest of all groups, ``n_best``, how many
    links are the most common one of their A id in all documents, and ``count_sum``, the sum of all
    links' document counts.

    Null and empty texts, and texts that one of the vocabularies doesn't spell byte by byte, have no
    tokens: all numbers are 0 and the digest is empty. Repeated rows count as documents of their own.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    aligned = aligned_documents(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "aligned")
    counts = stored(link_counts(aligned, len(PieceTokenizer(piece_file).tokens)), "links")
    n_parts = max(1, math.ceil(counts.count() / PART_LINKS))
    kept = ["row", "doc_id", *NAMES[:-2]]

    def looked_up(part: int) -> DataFrame:
        """What each document's links add up to, counting only those in one part of the link table."""
        chosen = counts.where(F.pmod(F.xxhash64("link"), F.lit(n_parts)) == part).toArrow().sort_by("link")
        known = spark.sparkContext.broadcast([chosen.column(i).to_numpy() for i in range(3)])

        def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, n, best = known.value
            for table in tables:
                links, uses = (table.column(name) for name in ("links", "uses"))
                wanted, times = links.flatten().to_numpy(), uses.flatten().to_numpy()
                at = np.minimum(np.searchsorted(ids, wanted), max(0, len(ids) - 1))
                times = np.where(ids[at] == wanted, times, 0) if len(ids) else np.zeros_like(times)
                ends = np.cumsum(np.append(0, pc.list_value_length(links).to_numpy()))
                sums = [np.append(0, np.cumsum(value))[ends] for value in (times * best[at], times * n[at])]
                columns = [*(table.column(name) for name in kept), *(pa.array(np.diff(s)) for s in sums)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "n_best", "count_sum"])

        schema = f"row long, doc_id long, {FIELDS.split(', links')[0]}, n_best long, count_sum long"
        return aligned.mapInArrow(batches, schema)

    found = looked_up(0)
    for part in range(1, n_parts):
        found = found.union(looked_up(part))
    if n_parts > 1:
        found = found.groupBy(*kept).agg(*(F.sum(name).alias(name) for name in ("n_best", "count_sum")))
    return found.drop("row")


def document_token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token links of all stored documents, between two vocabularies in the folder ``TOKENIZER_DIR``."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_documents(read_documents(spark, base_dir), byte_file, piece_file)
