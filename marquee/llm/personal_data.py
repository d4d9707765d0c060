"""Personal data in documents: fixed formats, and variants found by a segment model.

Fixed rules find e-mail addresses, IP addresses, card and phone numbers. A semi-Markov conditional
random field, trained on what the rules find and on the same phone numbers written without their
country prefix, then reads every stretch of text that could hold such data and chooses boundaries
and types together. Its spans are added where no rule has found one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.segment_crf import Lattice, best_segments, fit
from marquee.llm.spans import Span, clear_of, find_spans, overlaps, span_report
from marquee.llm.tables import read_documents

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first digit follows no digit: a match never starts inside a run of digits.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches that can hold personal data: digits with their punctuation, or what surrounds an at sign.
NUMBERS = re.compile(r"[+(]?(?<![0-9])[0-9](?:[\x20+().-]{0,2}[0-9]){5,60}")
AROUND_AT = re.compile(r"[^\s@]{1,80}@[^\s@]{1,120}")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
MOST_TOKENS = 16
N_FEATURES = 22


def digits_of(text: str) -> str:
    """The ASCII digits of ``text``."""
    return "".join(c for c in text if "0" <= c <= "9")


def is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def email_spans(text: str) -> Iterable[Span]:
    """Addresses, found from their at signs, so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and (c := text[begin - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield Span("email", begin, done := domain.end())
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def rule_spans(text: str) -> list[Span]:
    """Spans in the fixed formats; a match that fails its check is dropped."""
    spans = list(email_spans(text))
    spans += [Span("ip", *m.span()) for m in IP.finditer(text) if all(map(is_octet, m[0].split(".")))]
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    return spans + [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]


def stretches(text: str) -> Iterable[re.Match]:
    """The parts of ``text`` that the segment model reads."""
    yield from NUMBERS.finditer(text)
    done, at = 0, text.find("@")
    while at >= 0:
        start = max(done, at - 80)
        while (match := AROUND_AT.match(text, start, at + 121)) is None and start < at:
            start += 1
        done = match.end() if match else at + 1
        if match:
            yield match
        at = text.find("@", done)


def segment_features(text: str, start: int, end: int) -> list[float]:
    """What a whole candidate segment looks like, and what stands beside it."""
    part, digits = text[start:end], digits_of(text[start:end])
    n, numbers = len(digits), part.split(".")
    local, at, domain = part.partition("@")
    return [
        1.0,
        bool(at),
        bool(local and at and "." in domain.strip(".") and part[-1].isalnum()),
        any(c.isalpha() for c in part),
        part[0] == "+",
        part[0] in "+(",
        part[0].isalnum(),
        part[-1].isalnum(),
        n == 0,
        0 < n < 7,
        7 <= n < 12,
        12 <= n < 16,
        16 <= n < 20,
        n >= 20,
        n >= 12 and passes_luhn(digits),
        n == len(part),
        len(numbers) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in numbers),
        any(c in " -()" for c in part),
        start > 0 and text[start - 1].isalnum(),
        start > 0 and text[start - 1] in "+(.@",
        end < len(text) and text[end].isalnum(),
        end + 1 < len(text) and text[end] in " .-)" and text[end + 1].isdecimal(),
    ]


def lattice_of(text: str) -> tuple[Lattice, list[tuple[int, int]]]:
    """All segments of a stretch of text, and where its tokens lie."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    pairs = [(i, j) for j in range(1, len(tokens) + 1) for i in range(max(0, j - MOST_TOKENS), j)]
    features = [segment_features(text, tokens[i][0], tokens[j - 1][1]) for i, j in pairs]
    bounds = np.array(pairs, dtype=int).reshape(-1, 2)
    matrix = np.array(features, dtype=float).reshape(-1, N_FEATURES)
    return Lattice(len(tokens), bounds[:, 0], bounds[:, 1], matrix), tokens


def example(text: str) -> tuple[Lattice, dict[tuple[int, int], int]]:
    """A training example: a stretch with the segments that the rules find in it."""
    lattice, tokens = lattice_of(text)
    starts, ends = {s: i for i, (s, _) in enumerate(tokens)}, {e: i + 1 for i, (_, e) in enumerate(tokens)}
    entities: dict[tuple[int, int], int] = {}
    taken: list[Span] = []
    for span in rule_spans(text):
        if span.start in starts and span.end in ends and not overlaps(span, taken):
            first, last = starts[span.start], ends[span.end]
            if last - first <= MOST_TOKENS:
                entities[first, last] = KINDS.index(span.kind) + 1
                taken.append(span)
    return lattice, entities


def train(texts: Iterable[str], most_examples: int = 250) -> np.ndarray:
    """Fit the segment model on the differently shaped stretches of ``texts``.

    For each phone number in a stretch of its own, the same number without its plus sign is learned
    as a phone number too.
    """
    shapes: dict[str, str] = {}
    for text in texts:
        for match in stretches(text):
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", match[0]))
            shapes.setdefault(shape, match[0])
            if len(shapes) >= most_examples:
                break
    examples = [example(text) for text in shapes.values()]
    for text in shapes.values():
        spans = rule_spans(text)
        if len(spans) == 1 and spans[0] == Span("phone", 0, len(text)) and re.search(r"[ ()-]", text):
            lattice, tokens = lattice_of(text[1:])
            if len(tokens) <= MOST_TOKENS:
                examples.append((lattice, {(0, len(tokens)): KINDS.index("phone") + 1}))
    return fit(examples, len(KINDS) + 1, N_FEATURES)


def model_spans(text: str, weights: np.ndarray) -> Iterable[Span]:
    """Spans that the segment model finds."""
    for match in stretches(text):
        lattice, tokens = lattice_of(match[0])
        for first, last, kind in best_segments(lattice, weights):
            start, end = tokens[first][0], tokens[last - 1][1]
            yield Span(KINDS[kind - 1], match.start() + start, match.start() + end, by_rule=False)


def find_personal_data(docs: DataFrame, training_rows: int = 2000) -> DataFrame:
    """The personal data of every document of ``docs`` (``doc_id``, ``text``) as an array of spans.

    The segment model is fitted on the driver on at most ``training_rows`` documents with an at sign
    or a long number, chosen by a hash of their id; every document is then searched whole. Spans
    found by a fixed rule always stay. Null and empty texts have no spans; repeated rows each keep
    their own; without any training text the rules alone decide; other columns are ignored.
    """
    useful = docs.select("doc_id", "text").where(F.col("text").rlike(r"@|[0-9][0-9 .()-]{7}"))
    sample = useful.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("text")
    weights = train(row.text for row in sample.toLocalIterator())

    def finder():
        def find(text: str) -> list[Span]:
            known = rule_spans(text)
            return known + clear_of(known, model_spans(text, weights))

        return find

    return find_spans(docs, finder, KINDS)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all stored documents."""
    return span_report(find_personal_data(read_documents(spark, base_dir)), KINDS)
