"""Encoding text as the ids of a SentencePiece vocabulary, and decoding it exactly.

The encoder is a streaming Viterbi search for the pieces with the highest total score. It keeps only
the positions that a piece could still start from, and commits ids as soon as the backpointer paths
of all these positions meet in one boundary, so a text of any length needs a bounded window.

Characters outside the vocabulary are spelled in bytes. So is the character that SentencePiece
itself uses for a space, which is why decoding restores every text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_documents, text_slices

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Ways to cut a text into chunks, the finest first; each boundary depends on two characters alone.
CHUNKS = [
    re.compile(r" *[^\W\d_¹²³]+| *(?:(?![ \n])[\W\d_¹²³])+| +|\n"),
    re.compile(r" *[^ \n]+| +|\n"),
    re.compile(r".+", re.DOTALL),
]


class Vocabulary(dict):
    """The pieces of a model file by their text, with id and score.

    As a mapping it gives the ids of a chunk of text, and remembers up to ``most_chunks`` of them.
    """

    def __init__(self, model_file: str, most_chunks: int = 300_000) -> None:
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no piece for every byte")
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.pieces = {model.id_to_piece(i).replace(SPACE_MARK, " "): (i, model.get_score(i)) for i in ids if i not in special}
        self.longest = max(map(len, self.pieces))
        self.worst = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.spelled = {i: text.encode() for text, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.most_chunks = most_chunks
        # Every beginning of a piece, with the piece's score if it is one: where no piece goes on, the
        # search stops extending.
        self.beginnings = dict.fromkeys((t[:n] for t in self.pieces for n in range(1, len(t))), float("-inf"))
        self.beginnings |= {text: score for text, (_, score) in self.pieces.items()}
        # All paths meet wherever no piece can cross; such chunks are searched once and remembered.
        self.chunks = next(c for c in CHUNKS if all(c.fullmatch(text) for text in self.pieces))

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = tuple(encode_stream(chunk, self))
        if len(chunk) <= 64:
            if len(self) >= self.most_chunks:
                self.clear()
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once per Python process."""
    return Vocabulary(model_file)


def encode_stream(text: str, vocab: Vocabulary) -> Iterator[int]:
    """Ids of the best pieces of ``text``, in order, while reading it once.

    ``scores[i]`` is the best score up to ``base + i`` and ``backs[i]`` the length of the piece that
    ends there. Of equal scores the longer piece wins.
    """
    pieces, score_of, longest, worst, size = vocab.pieces, vocab.beginnings.get, vocab.longest, vocab.worst, len(text)
    far, room = 4 * longest, [float("-inf")] * longest
    base, scores = 0, [0.0, *[float("-inf")] * (min(size, far) + longest)]
    backs = [1] * len(scores)
    for start in range(size):
        at = start - base
        here = scores[at]
        if text[start] not in pieces and here + worst > scores[at + 1]:
            scores[at + 1] = here + worst
            backs[at + 1] = 1
        stop = start + longest
        for end in range(start + 1, (stop if stop < size else size) + 1):
            score = score_of(text[start:end])
            if score is None:
                break
            if here + score > scores[end - base]:
                scores[end - base] = here + score
                backs[end - base] = end - start
        if at >= far:
            # Positions up to the next one are final; a later piece starts from it or beyond.
            meeting = common_boundary(backs, at + 1, longest)
            yield from path_ids(text, base, meeting, backs, vocab)
            base, scores, backs = base + meeting, scores[meeting:], backs[meeting:]
            while len(scores) <= far + longest + 1 or len(scores) <= start + 1 - base + longest:
                scores += room
                backs += [1] * longest
    yield from path_ids(text, base, size - base, backs, vocab)


def common_boundary(backs: list[int], final: int, longest: int) -> int:
    """The last boundary on the surviving paths: those to ``final`` and to all positions beyond it
    that a piece from before ``final`` has reached."""
    ends = {final, *(end for end in range(final + 1, final + longest) if end - backs[end] < final)}
    while len(ends) > 1:
        last = max(ends)
        ends.remove(last)
        ends.add(last - backs[last])
    return ends.pop()


def path_ids(text: str, base: int, end: int, backs: list[int], vocab: Vocabulary) -> list[int]:
    """Ids of the pieces on the path to position ``end``."""
    ids = []
    while end:
        start = end - backs[end]
        piece = vocab.pieces.get(text[base + start : base + end])
        if piece:
            ids.append(piece[0])
        else:
            ids += [vocab.bytes[b] for b in reversed(text[base + start : base + end].encode())]
        end = start
    return ids[::-1]


def encode(text: str, vocab: Vocabulary) -> list[int]:
    """The ids of a text, which is read as if a space came before it; an empty text has none."""
    if not text:
        return []
    return list(chain.from_iterable(map(vocab.__getitem__, vocab.chunks.findall(" " + text))))


def decode(ids: list[int], vocab: Vocabulary) -> str:
    """The text that ``encode`` was given."""
    return b"".join(map(vocab.spelled.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text of ``docs``.

    ``model_file`` is a SentencePiece model that every executor can open. Null and empty texts have no
    ids; repeated rows are encoded alike; other columns are ignored.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for table in text_slices(tables, 1):
            ids = [encode(text or "", vocab) for text in table.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` documents (``doc_id``, ``ids``) with their ``text``; null ids count as none."""

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for table in tables:
            texts = pa.array([decode(ids or [], vocab) for ids in table.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*table.columns, texts], ["doc_id", "ids", "text"])

    cut = encoded.select(F.col("doc_id").cast("long"), "ids")
    return cut.mapInArrow(batches, "doc_id long, ids array<int>, text string")


def token_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Every document's ``n_tokens`` and ``ids``, with the digest of the text decoded from them.

    The same as encoding and then decoding all documents, in one pass.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for table in text_slices(tables, 1):
            ids = [encode(text or "", vocab) for text in table.column(1).to_pylist()]
            columns = [
                table.column(0),
                pa.array(map(len, ids), pa.int64()),
                pa.array(ids, pa.list_(pa.int32())),
                pa.array([hashlib.sha256(decode(i, vocab).encode()).hexdigest() for i in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "text_sha256"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    return cut.mapInArrow(batches, "doc_id long, n_tokens long, ids array<int>, text_sha256 string")


def default_model() -> str:
    """The model file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of all stored documents."""
    return token_report(read_documents(spark, base_dir), default_model())
