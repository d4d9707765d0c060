"""Scoring documents by how well a bidirectional network predicts each of their words.

The network sees the words on both sides of a masked position and predicts the word between them.
Its log-probabilities, summed over all positions, are the document's pseudo-log-likelihood: fluent
text scores high, shuffled or garbled text low.

All documents take part twice before any is scored. Their word counts choose the vocabulary, and
every training task trains a copy of the network on its documents, from the same start; the copies,
weighted by their words, are averaged.

Words used often enough to learn from have a code of their own, and their number grows with the
corpus. Rarer words share codes; the probability of such a word is that of its code times the word's
share in the uses of the code, so the words that may stand at a place never add up to more than one.

Codes have three digits, and the network predicts one digit after the other, which takes far less
work than a softmax over the whole vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.llm.tables import read_documents, text_slices

LEVELS = 3
SIZE = 16
SIDE = 2
OFFSETS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
# How many copies of the network each core trains, and how many weights travel together.
COPIES_PER_CORE, PART = 4, 1 << 14


def rare_codes(n_frequent: int) -> int:
    """How many codes the rare words share beside ``n_frequent`` words with their own."""
    return 128 + n_frequent // 8


def digits_for(n_frequent: int) -> int:
    """The smallest base in which ``LEVELS`` digits can write all codes."""
    digits = 2
    while digits**LEVELS < rare_codes(n_frequent) + n_frequent:
        digits += 1
    return digits


def shapes(digits: int) -> dict[str, tuple[int, ...]]:
    """The network's tables. The last row of ``words`` stands for a position outside the document."""
    found = {"words": (digits**LEVELS + 1, SIZE), "places": (len(OFFSETS), SIZE)}
    for level in range(LEVELS):
        found |= {f"out{level}": (SIZE, digits), f"scale{level}": (digits**level, SIZE), f"bias{level}": (digits**level, digits)}
    return found


class Codes(dict):
    """The code of each word: frequent words have their own, rare ones share one by hash, and "" is an edge."""

    def __init__(self, frequent: Sequence[str], most_words: int = 200_000) -> None:
        super().__init__()
        self.rare, self.digits = rare_codes(len(frequent)), digits_for(len(frequent))
        self.edge = self.digits**LEVELS
        self.frequent, self.most_words = {w: self.rare + i for i, w in enumerate(frequent)}, most_words
        self.frequent[""] = self.edge

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most_words:
            self.clear()
        code = self[word] = self.frequent.get(word, zlib.crc32(word.encode()) % self.rare)
        return code


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text; null has none."""
    return (text or "").lower().split()


def initial_weights(digits: int) -> dict[str, np.ndarray]:
    """The start that all copies of the network share."""
    random = np.random.default_rng(7)
    weights = {name: random.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes(digits).items()}
    weights["places"] += 1
    return weights


def packed(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([table.ravel() for table in weights.values()])


def unpacked(values: np.ndarray, digits: int) -> dict[str, np.ndarray]:
    tables = shapes(digits)
    ends = np.cumsum([np.prod(shape) for shape in tables.values()])[:-1]
    parts = np.split(np.asarray(values, dtype=np.float32), ends)
    return {name: part.reshape(shape) for (name, shape), part in zip(tables.items(), parts, strict=True)}


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row, in place. The bound keeps single precision from overflowing."""
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    logits /= (logits @ np.ones(logits.shape[1], dtype=logits.dtype))[:, None]
    return logits


@dataclass
class Level:
    """One digit of each word of a line: what it follows, its value and its distribution."""

    prefix: np.ndarray
    digit: np.ndarray
    scale: np.ndarray
    mixed: np.ndarray
    likely: np.ndarray


@dataclass
class Pass:
    """What the network computes for each word of a line, given the words around it."""

    inside: np.ndarray
    seen: np.ndarray
    hidden: np.ndarray
    levels: list[Level]


def forward(weights: dict[str, np.ndarray], line: np.ndarray) -> Pass:
    """Distributions of all digits of each word, each given the true digits before it.

    ``line`` has ``SIDE`` more codes at both ends, which are only seen.
    """
    n, seen, digits = len(line) - 2 * SIDE, weights["words"][line], weights["out0"].shape[1]
    around = seen[:n] * weights["places"][0]
    for place, offset in enumerate(OFFSETS[1:], 1):
        around += seen[SIDE + offset : SIDE + offset + n] * weights["places"][place]
    hidden = np.tanh(around, out=around)
    codes = line[SIDE:-SIDE]
    inside = codes != digits**LEVELS
    codes, levels = np.where(inside, codes, 0), []
    for level in range(LEVELS):
        upto = codes // digits ** (LEVELS - 1 - level)
        prefix = upto // digits
        scale = 1 + weights[f"scale{level}"][prefix]
        mixed = hidden * scale
        likely = softmax(mixed @ weights[f"out{level}"] + weights[f"bias{level}"][prefix])
        levels.append(Level(prefix, upto - prefix * digits, scale, mixed, likely))
    return Pass(inside, seen, hidden, levels)


def row_sums(rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``rows`` of a table, and the sum of each of ``values`` over the places of a row."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], [np.add.reduceat(value[order], starts, axis=0) for value in values]


def gradients(weights: dict[str, np.ndarray], line: np.ndarray, run: Pass) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Mean gradient of the log-likelihood: the rows of each table that have one, and its values there.

    Overwrites the distributions in ``run``.
    """
    n, places, every = len(run.inside), np.arange(len(run.inside)), slice(None)
    found, to_around = {}, np.zeros_like(run.hidden)
    for k, level in enumerate(run.levels):
        miss = np.negative(level.likely, out=level.likely)
        miss[places, level.digit] += 1
        miss *= run.inside[:, None]
        to_mixed = miss @ weights[f"out{k}"].T
        to_around += to_mixed * level.scale
        rows, (to_scale, to_bias) = row_sums(level.prefix, to_mixed * run.hidden, miss)
        found |= {f"out{k}": (every, level.mixed.T @ miss), f"scale{k}": (rows, to_scale), f"bias{k}": (rows, to_bias)}
    to_around *= 1 - run.hidden**2
    to_seen, to_places = np.zeros_like(run.seen), np.empty_like(weights["places"])
    for place, offset in enumerate(OFFSETS):
        part = slice(SIDE + offset, SIDE + offset + n)
        to_seen[part] += to_around * weights["places"][place]
        to_places[place] = np.einsum("nd,nd->d", to_around, run.seen[part])
    rows, (to_words,) = row_sums(line, to_seen)
    found |= {"words": (rows, to_words), "places": (every, to_places)}
    return {name: (rows, value / np.float32(n)) for name, (rows, value) in found.items()}


def lined_up(texts: Sequence[str | None], codes: Codes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words in one line with edges around each text, their codes, and the texts' lengths."""
    edge = [""] * SIDE
    words, sizes = [*edge], []
    for text in texts:
        found = words_of(text)
        words += found
        words += edge
        sizes.append(len(found))
    return words, np.fromiter(map(codes.__getitem__, words), np.int64, len(words)), np.array(sizes, dtype=np.int64)


def runs_of(line: np.ndarray, step: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where each run of ``step`` words starts, and the run with its surroundings."""
    for start in range(0, len(line) - 2 * SIDE, step):
        yield start, line[start : start + step + 2 * SIDE]


def train_copy(batches: Iterator[Sequence[str | None]], codes: Codes, rate: float = 0.05, step: int = 4096) -> tuple[np.ndarray, int]:
    """Train a copy of the network on every word of ``batches``, and count them."""
    weights, total = initial_weights(codes.digits), 0
    seen = {name: np.full(table.shape, 1e-6, dtype=np.float32) for name, table in weights.items()}
    for texts in batches:
        _, line, sizes = lined_up(texts, codes)
        for _, run in runs_of(line, step):
            for name, (rows, gradient) in gradients(weights, run, forward(weights, run)).items():
                seen[name][rows] += gradient**2
                weights[name][rows] += rate * gradient / np.sqrt(seen[name][rows])
        total += int(sizes.sum())
    return packed(weights), total


def log_likelihoods(weights: dict[str, np.ndarray], line: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Summed log-probability of the codes of each text in ``line``."""
    sums = np.zeros(len(line) + 1)
    for start, part in runs_of(line, 2048):
        run, places = forward(weights, part), np.arange(len(part) - 2 * SIDE)
        likely = np.prod([level.likely[places, level.digit] for level in run.levels], axis=0)
        sums[start + 1 : start + 1 + len(places)] = np.where(run.inside, np.log(likely + 1e-30), 0)
    sums = np.cumsum(sums)
    ends = np.cumsum(sizes + SIDE) - SIDE
    return sums[ends] - sums[ends - sizes]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all documents, ``n``."""

    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            counts: Counter[str] = Counter()
            for part in text_slices([table], 0):
                for text in part.column(0).to_pylist():
                    counts.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def least_uses(n_words: int) -> float:
    """How often a word must occur among ``n_words`` for a code of its own.

    The bound grows with the square root of the corpus, and so does the number of words above it: each
    has more to learn from in a larger corpus, and the network still fits into one task.
    """
    return math.sqrt(n_words) / 32


def rare_shares(rare: DataFrame, n_codes: int) -> DataFrame:
    """The logarithm of each rare word's share in the uses of its code, ``log_share``."""
    coded = rare.withColumn("code", F.crc32(F.col("word").cast("binary")) % n_codes)
    totals = coded.groupBy("code").agg(F.sum("n").alias("of_code"))
    return coded.join(F.broadcast(totals), "code").select("word", F.log(F.col("n") / F.col("of_code")).alias("log_share"))


def train_network(docs: DataFrame, frequent: Sequence[str]) -> dict[str, np.ndarray]:
    """Average of the copies that the tasks train, weighted by their words.

    The number of copies follows the cluster, not the corpus, so each learns from a fair share of it.
    They travel in parts, and every part is added up in one place.
    """

    def train(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, n = train_copy((t.column(0).to_pylist() for t in text_slices(tables, 0)), Codes(frequent))
        if n:
            yield in_parts({at // PART: n * values[at : at + PART].astype(np.float64) for at in range(0, len(values), PART)}, n)

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        total: Counter[int] = Counter()
        for table in tables:
            for at in range(table.num_rows):
                part, n, values = (table.column(i)[at] for i in range(3))
                values = values.values.to_numpy()
                sums[part.as_py()] = sums.get(part.as_py(), 0) + values
                total[part.as_py()] += n.as_py()
        if sums:
            yield in_parts({part: values / total[part] for part, values in sums.items()}, 1)

    schema = "part int, n long, sums array<double>"
    copies = docs.select("text").coalesce(COPIES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    found = copies.mapInArrow(train, schema).repartition("part").mapInArrow(add, schema).toArrow().sort_by("part")
    digits = digits_for(len(frequent))
    if not found.num_rows:
        return initial_weights(digits)
    return unpacked(found.column("sums").combine_chunks().flatten().to_numpy(), digits)


def in_parts(parts: dict[int, np.ndarray], n: int) -> pa.RecordBatch:
    """Parts of a network's weights as rows, with the number of words behind them."""
    ends = pa.array(np.cumsum([0, *map(len, parts.values())]), pa.int32())
    sums = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(list(parts.values()))))
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([n] * len(parts), pa.int64()), sums], ["part", "n", "sums"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Pseudo-log-likelihood of every document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and ``per_word``.
    Null and empty texts have no words, a sum of 0 and no mean; repeated rows score alike; an empty
    table gives an empty result; other columns are ignored.
    """
    counts = stored(word_counts(docs), "words")
    least = least_uses(counts.agg(F.sum("n")).first()[0] or 0)
    top = counts.where(F.col("n") >= least).toArrow().to_pylist()
    frequent = [row["word"] for row in sorted(top, key=lambda row: (-row["n"], row["word"]))]
    weights = train_network(docs, frequent)

    def score(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(frequent)
        for table in text_slices(tables, 1):
            words, line, sizes = lined_up(table.column(1).to_pylist(), codes)
            places = np.flatnonzero(line < codes.rare)
            ends = np.searchsorted(places, np.cumsum(np.append(SIDE, sizes + SIDE)))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([words[i] for i in places.tolist()], pa.string()))
            sums = pa.array(log_likelihoods(weights, line, sizes))
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(sizes), sums, rare], ["doc_id", "n_words", "of_codes", "rare"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    scored = cut.mapInArrow(score, "doc_id long, n_words long, of_codes double, rare array<string>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    shares = rare_shares(counts.where(F.col("n") < least), rare_codes(len(frequent)))
    within = scored.select("row", F.explode("rare").alias("word")).join(shares, "word").groupBy("row").agg(F.sum("log_share").alias("within"))
    total = F.col("of_codes") + F.coalesce("within", F.lit(0.0))
    return scored.join(within, "row", "left").select(
        "doc_id",
        "n_words",
        total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"),
    )


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of all stored documents."""
    return score_documents(read_documents(spark, base_dir))
