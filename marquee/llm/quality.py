"""A quality classifier trained on weak labels.

Several heuristic labellers each vote that a document is good, bad, or abstain. They overlap and
err, so expectation-maximisation estimates, from their agreement alone, how often each is right, and
with that the probability that each document is bad. These posterior labels train a linear scorer
over hashed words and text statistics, which then judges every document.

This is done for two faults: poor text and toxic text. A labelled sample gives the toxicity labellers
their lexicon (words and word beginnings that occur almost only in documents labelled toxic) and sets
the threshold of each fault.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_documents, text_slices
from marquee.session import table_path

GOOD, BAD, ABSTAIN = 0, 1, -1
WORD = re.compile(r"[^\W\d_]+")
N_STATISTICS = 14
PREFIXES = (4, 5, 6)


def statistics(text: str, words: Sequence[str]) -> list[float]:
    """Shares that tell prose from shouting, lists, repetition and noise, all between 0 and 1."""
    size, n = max(1, len(text)), max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    tokens = text.split()
    counts = Counter(tokens)
    letters = sum(map(len, words))
    digits = sum(map(text.count, "0123456789"))
    upper = sum(map(str.isupper, words))
    return [
        min(1.0, letters / max(1, size - 2 * digits)),  # numbers are no fault of the prose around them
        upper / n,
        1 - len(set(lines)) / max(1, len(lines)),
        1 - len(counts) / max(1, len(tokens)),
        sum(map(eq, tokens, tokens[1:])) / max(1, len(tokens)),
        counts.most_common(1)[0][1] / len(tokens) if tokens else 1.0,
        min(1.0, 20 * text.count("|") / size),
        min(1.0, 20 * text.count("!") / size),
        min(1.0, 10 * sum(map(text.count, "#$%&*<>{}[]\\~^")) / size),
        min(1.0, digits / size),
        min(1.0, 20 * (text.count(".") + text.count("。")) / size),
        min(1.0, n / 100),
    ]


def entries_of(words: Sequence[str]) -> set[str]:
    """A document's distinct words and word beginnings, lower-cased."""
    words = {w.lower() for w in words}
    return words | {f"{w[:n]}-" for w in words for n in PREFIXES if len(w) > n}


def poor_votes(stats: Sequence[float]) -> list[int]:
    """What each heuristic labeller says about one document's text."""
    letters, upper, lines, repeats, doubled, top, bars, shouts, symbols, digits, stops, length = stats[:12]
    faults = [
        letters < 0.7,
        letters < 0.76,
        upper > 0.2,
        doubled > 0.05,
        doubled > 0.02 and repeats > 0.3,
        top > 0.15 and length > 0.2,
        repeats > 0.55 and length < 1,
        lines > 0.3,
        bars > 0.2,
        shouts > 0.3,
        symbols > 0.05,
        stops < 0.02,
        digits > 0.5,
    ]
    return [BAD if fault else ABSTAIN for fault in faults]


def toxic_votes(entries: set[str], lexicon: frozenset[str]) -> list[int]:
    """What the lexicon labellers say: by word, by word beginning, and by how much they find."""
    found = entries & lexicon
    words = sum(not e.endswith("-") for e in found)
    return [
        BAD if words else ABSTAIN if found else GOOD,
        BAD if len(found) > words else ABSTAIN if found else GOOD,
        BAD if len(found) > 1 else ABSTAIN if found else GOOD,
    ]


def estimate_accuracies(ballots: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over votes (documents x labellers).

    Returns each document's probability of being bad, and for each labeller and true class how
    likely each of its votes (good, bad, abstain) is. Votes are taken as independent given the
    class; the start is the majority, where a vote against a document outweighs one for it.
    """
    cast = np.stack([ballots == GOOD, ballots == BAD, ballots == ABSTAIN], axis=2).astype(float)
    bad = np.where((ballots == BAD).any(axis=1), 0.9, 0.05)
    table = np.zeros((2, ballots.shape[1], 3))
    for _ in range(rounds):
        for k, share in enumerate((1 - bad, bad)):
            table[k] = np.einsum("d,dlv->lv", share, cast) + 0.5
            table[k] /= table[k].sum(axis=1, keepdims=True)
        prior = np.clip(bad.mean(), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + np.einsum("dlv,lv->d", cast, np.log(table[1] / table[0]))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad, table


class WordTable(dict):
    """What the scorer needs of each lower-cased word: its weight, and its entries in the lexicon.

    Words are looked up once and kept, up to ``most_words`` of them.
    """

    def __init__(self, lexicon: frozenset[str], hashed: int, most_words: int = 200_000) -> None:
        super().__init__()
        self.lexicon, self.hashed, self.most_words = lexicon, hashed, most_words

    def __missing__(self, word: str) -> tuple[int, frozenset[str]]:
        if len(self) >= self.most_words:
            self.clear()
        slot = N_STATISTICS + 1 + zlib.crc32(word.encode()) % self.hashed
        self[word] = slot, self.lexicon.intersection(entries_of([word]))
        return self[word]


def features_of(text: str, table: WordTable) -> tuple[list[float], list[int]]:
    """Statistics of a text with how much of the lexicon it uses, and the weights of its words."""
    words = WORD.findall(text)
    known = [table[word] for word in set(map(str.lower, words))]
    found = frozenset().union(*(entries for _, entries in known if entries))
    return [*statistics(text, words), float(bool(found)), min(1.0, len(found) / 4)], [slot for slot, _ in known]


@dataclass(frozen=True)
class Scorer:
    """A linear model over text statistics and hashed words, with one column for each fault."""

    table: WordTable
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    thresholds: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        """Log-odds that the document is poor, and that it is toxic."""
        stats, slots = features_of(text, self.table)
        known = (np.array(stats) - self.center) / self.scale
        return known @ self.weights[:N_STATISTICS] + self.weights[N_STATISTICS] + self.weights[slots].sum(axis=0)

    def margin(self, text: str | None) -> float:
        """How far the worse of both scores lies above its threshold; infinite without a word."""
        if not WORD.search(text or ""):
            return float("inf")
        return float((self.scores(text) - self.thresholds).max())


def toxic_lexicon(rows: Sequence[tuple[str, int | None]], least_documents: int = 6) -> frozenset[str]:
    """Words and word beginnings that toxic documents use and others hardly ever do."""
    inside, outside = Counter(), Counter()
    n = sum(bool(toxic) for _, toxic in rows)
    for text, toxic in rows:
        (inside if toxic else outside).update(entries_of(WORD.findall(text)))
    least, rest = max(least_documents, 0.02 * n), max(1, len(rows) - n)
    return frozenset(w for w, k in inside.items() if k >= least and outside[w] / rest < 0.01 * k / max(1, n))


def train(rows: Sequence[tuple[str, int | None, int | None]], hashed: int = 1 << 16, epochs: int = 3) -> Scorer:
    """Fit the scorer on ``rows`` of text, quality (1 good, 0 poor) and toxicity; labels may be null.

    The posterior weak labels are the targets; the given labels choose the lexicon, and for each fault
    the threshold that separates them best.
    """
    texts = [text or "" for text, _, _ in rows]
    lexicon = toxic_lexicon([(text or "", toxic) for text, _, toxic in rows if toxic is not None])
    table = WordTable(lexicon, hashed)
    weights = np.zeros((N_STATISTICS + 1 + hashed, 2))
    if not texts:
        return Scorer(table, weights, np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(2))
    features = [features_of(text, table) for text in texts]
    stats, slots = np.array([f[0] for f in features]), [np.array(f[1], dtype=int) for f in features]
    poor, _ = estimate_accuracies(np.array([poor_votes(s) for s in stats]))
    toxic, _ = estimate_accuracies(np.array([toxic_votes(entries_of(WORD.findall(t)), lexicon) for t in texts]))
    targets = np.stack([poor, toxic], axis=1)

    center, scale = stats.mean(axis=0), stats.std(axis=0) + 0.01
    inputs, seen = (stats - center) / scale, np.full(weights.shape, 1e-8)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(texts)):
            score = inputs[k] @ weights[:N_STATISTICS] + weights[N_STATISTICS] + weights[slots[k]].sum(axis=0)
            error = targets[k] - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            word_step = np.broadcast_to(error / (len(slots[k]) + 1), (len(slots[k]), 2))
            for at, step in (
                (slice(0, N_STATISTICS), np.outer(inputs[k], error)),
                (N_STATISTICS, error),
                (slots[k], word_step),
            ):
                seen[at] += np.square(step)
                weights[at] += 0.1 * step / np.sqrt(seen[at] + 0.01)
    scorer = Scorer(table, weights, center, scale, np.zeros(2))

    scores = [scorer.scores(text) for text in texts]
    known = [
        [(s[0], q == 0) for s, (_, q, _) in zip(scores, rows, strict=True) if q is not None],
        [(s[1], t == 1) for s, (_, _, t) in zip(scores, rows, strict=True) if t is not None],
    ]
    return Scorer(WordTable(lexicon, hashed), weights, center, scale, np.array([best_threshold(k) for k in known]))


def best_threshold(known: Sequence[tuple[float, bool]]) -> float:
    """The score that separates labelled bad documents from good ones with the fewest errors."""
    if len({bad for _, bad in known}) < 2:
        return 0.0
    known = sorted(known)
    scores = np.array([s for s, _ in known])
    bad = np.array([b for _, b in known], dtype=int)
    errors = np.concatenate([[0], np.cumsum(bad)]) + np.concatenate([np.cumsum((1 - bad)[::-1])[::-1], [0]])
    cut = np.flatnonzero(errors == errors.min())
    cut = int(cut[len(cut) // 2])
    return float((scores[max(0, cut - 1)] + scores[min(cut, len(scores) - 1)]) / 2)


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int) -> list[tuple[str, int | None, int | None]]:
    """At most ``most_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = [(row.text, row.quality, row.toxic) for row in rows.select("text", "quality", "toxic").collect()]
    return sorted(found, key=lambda row: row[0] or "")


def judge_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``score``, ``rejected``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) covers some of the documents; the classifier is
    fitted on the driver on at most ``most_rows`` of them. ``score`` is positive for rejected
    documents. Null texts count as empty, and texts without a word are rejected. Without labelled
    documents nothing can be learned, and only those are. Repeated rows are judged alike.
    """
    scorer = train(training_rows(docs, labels, most_rows))

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_slices(tables, 1):
            scores = [scorer.margin(text) for text in table.column(1).to_pylist()]
            rejected = pa.array([s > 0 for s in scores], pa.bool_())
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(scores, pa.float64()), rejected], ["doc_id", "score", "rejected"])

    cut = docs.select(F.col("doc_id").cast("long"), "text")
    return cut.mapInArrow(batches, "doc_id long, score double, rejected boolean")


def keep_good(docs: DataFrame, labels: DataFrame, most_rows: int = 3000) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` does not reject, with all their columns."""
    scorer = train(training_rows(docs, labels, most_rows))

    # Only texts go to Python; the other columns wait in Spark.
    @F.arrow_udf("boolean")
    def good(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0)
            yield pa.array([scorer.margin(text) <= 0 for part in slices for text in part.column(0).to_pylist()], pa.bool_())

    return docs.where(good("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality judgement of all stored documents."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return judge_quality(read_documents(spark, base_dir), labels)
