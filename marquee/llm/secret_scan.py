"""Secrets in documents: known key formats, and strings that a tokenizer finds hard to spell.

A vocabulary learned from text covers words, names and identifiers with few long tokens. A random
string breaks into many short ones, so few characters per token expose it. Digests and identifiers,
which look as random but hide nothing, are left out first.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.spans import Span, clear_of, find_spans, span_report
from marquee.llm.tables import read_documents

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Strings long enough to hide something.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
IDENTIFIER = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # UUID
    r"|[0-9/_=+-]+",  # numbers, dates, rules
    re.IGNORECASE,
)
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def rule_spans(text: str) -> list[Span]:
    """Assigned secrets, access key ids and long hexadecimal strings."""
    spans = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def random_spans(text: str, tokenizer: tiktoken.Encoding, most_chars_per_token: float) -> list[Span]:
    """Strings that take more tokens than text of their length would."""
    return [
        Span("random", *m.span(), by_rule=False)
        for m in CANDIDATE.finditer(text)
        if not DIGEST.fullmatch(m[0])
        and not IDENTIFIER.fullmatch(m[0])
        and len(m[0]) < most_chars_per_token * len(tokenizer.encode_ordinary(m[0]))
    ]


def find_secrets(docs: DataFrame, rank_file: str, most_chars_per_token: float = 2.0) -> DataFrame:
    """The secrets of every document of ``docs`` (``doc_id``, ``text``) as an array of spans.

    ``rank_file`` is a tokenizer's rank file that every executor can open. Spans found by a fixed
    rule always stay; random strings are added where they touch none of them. Null and empty texts
    have no spans; repeated rows each keep their own; other columns are ignored.
    """

    def finder():
        tokenizer = encoding(rank_file)

        def find(text: str) -> list[Span]:
            known = rule_spans(text)
            return known + clear_of(known, random_spans(text, tokenizer, most_chars_per_token))

        return find

    return find_spans(docs, finder, KINDS)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all stored documents, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return span_report(find_secrets(read_documents(spark, base_dir), rank_file), RULE_KINDS)
