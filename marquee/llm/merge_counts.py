"""Counting the tokens of a byte-pair vocabulary without building them.

Words of a batch lie behind one another in flat arrays. In each round, every word that can still be
merged applies its own lowest-ranked pair, wherever it occurs in the word, all words at the same time.
A word is done when no neighbours form a pair of the vocabulary; the symbols left are its tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.tables import read_documents, text_slices

NO_RANK = np.iinfo(np.int64).max


class Merges:
    """The merges of a vocabulary file, and the symbol of each character inside and at the end of a word."""

    def __init__(self, vocabulary_file: str) -> None:
        with open(vocabulary_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = [token for token in ids if len(token) == 1]
        self.inside, self.final = (np.full(max(map(ord, letters)) + 1, -1, dtype=np.int64) for _ in range(2))
        for letter in letters:
            self.inside[ord(letter)], self.final[ord(letter)] = ids[letter], ids[letter + suffix]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], dtype=np.int64)
        self.merged = np.array([ids[left + right] for left, right in pairs], dtype=np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, ``NO_RANK`` where they don't merge."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)


def every_other(places: np.ndarray) -> np.ndarray:
    """``places`` without those that overlap the one before: of neighbours in a row, each second one."""
    order = np.arange(len(places))
    first = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) != 1, order, 0))
    return places[(order - first) % 2 == 0]


def count_symbols(words: Sequence[str], merges: Merges) -> np.ndarray:
    """The number of tokens of each of ``words``, none of which is empty."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum(counts) - 1
    symbols, owners = merges.inside[letters], np.repeat(np.arange(len(words)), counts)
    symbols[ends] = merges.final[letters[ends]]
    ranks = np.append(merges.rank(symbols[:-1], symbols[1:]), NO_RANK)[: len(symbols)]
    ranks[ends] = NO_RANK
    while len(symbols):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sizes = np.diff(starts, append=len(owners))
        lowest = np.minimum.reduceat(ranks, starts)
        counts[owners[starts]] = sizes
        going = lowest != NO_RANK
        if not going.all():
            kept = np.repeat(going, sizes)
            symbols, owners, ranks = symbols[kept], owners[kept], ranks[kept]
            lowest, sizes = lowest[going], sizes[going]
        found = every_other(np.flatnonzero(ranks == np.repeat(lowest, sizes)))
        symbols[found] = merges.merged[ranks[found]]
        kept = np.ones(len(symbols), dtype=bool)
        kept[found + 1] = False
        symbols, owners, ranks = symbols[kept], owners[kept], ranks[kept]
        # Only pairs with a new symbol have a new rank.
        found -= np.arange(len(found))
        changed = np.concatenate([found, found[found > 0] - 1])
        after = np.minimum(changed + 1, len(symbols) - 1)
        inside = (after > changed) & (owners[after] == owners[changed])
        ranks[changed] = np.where(inside, merges.rank(symbols[changed], symbols[after]), NO_RANK)
    return counts


class TokenCounts(dict):
    """The number of tokens of each chunk of text between spaces; up to ``most_chunks`` are remembered.

    No token of the vocabulary reaches over a space. Special tokens inside texts count as one each.
    """

    longest = 64

    def __init__(self, vocabulary_file: str, most_chunks: int = 200_000) -> None:
        super().__init__()
        self.tokenizer, self.merges = Tokenizer.from_file(vocabulary_file), Merges(vocabulary_file)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special, self.most_chunks = re.compile("|".join(special) or r"(?!)"), most_chunks

    def words(self, chunk: str) -> Iterator[str]:
        """The chunk's words as the vocabulary spells them, without special tokens."""
        for part in self.special.split(chunk):
            normal = self.tokenizer.normalizer.normalize_str(part)
            yield from (word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def count(self, chunks: Collection[str]) -> dict[str, int]:
        """The number of tokens of each of ``chunks``."""
        words = [list(self.words(chunk)) for chunk in chunks]
        sizes = np.concatenate([[0], np.cumsum(count_symbols([w for of_chunk in words for w in of_chunk], self.merges))])
        ends = np.cumsum([0, *map(len, words)])
        tokens = sizes[ends[1:]] - sizes[ends[:-1]]
        return {chunk: int(n) + len(self.special.findall(chunk)) for chunk, n in zip(chunks, tokens, strict=True)}

    def of_texts(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens of each of ``texts``."""
        chunks = [text.split(" ") for text in texts]
        found = self.count(set().union(*chunks) - self.keys())
        known = {**self, **found}
        if len(known) > self.most_chunks:
            self.clear()
        self.update((chunk, n) for chunk, n in found.items() if len(chunk) <= self.longest)
        return [sum(map(known.__getitem__, of_text)) for of_text in chunks]


@lru_cache(maxsize=2)
def token_counts(vocabulary_file: str) -> TokenCounts:
    """The counts of a vocabulary file, set up once per Python process."""
    return TokenCounts(vocabulary_file)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """Size of every whole text of ``docs`` (``doc_id``, ``text``) in bytes and in tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``, whether there are more than
    ``limit`` tokens. ``vocabulary_file`` is a byte-level BPE file that every executor can open and
    whose words end at spaces. Null and empty texts have none; repeated rows are counted alike; an
    empty table gives an empty result; other columns are ignored.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = token_counts(vocabulary_file)
        for table in text_slices(tables, 1):
            texts = pc.fill_null(table.column(1), "")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            n_tokens = pa.array(counts.of_texts(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([table.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    counted = cut.mapInArrow(batches, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all stored documents, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
