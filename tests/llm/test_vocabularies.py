"""Token counts and links between vocabularies, against the vocabularies' own libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import merge_counts, token_links
from marquee.llm.tables import text_slices

SCHEMA = "text string, doc_id long, n_tokens string, links string, row string"
# Made up for the tests: strings that vocabularies treat in their own ways.
PART = st.sampled_from(["<|endoftext|>", "<|", " ", "  ", "\n", "\x85", "'ll", "Σ", "é", "é", "aaaa", "9", "▁", "中文", "🙂", "the "])
MIXED = st.lists(PART | st.text(max_size=6)).map("".join)


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def counts(folder):
    return merge_counts.TokenCounts(f"{folder}/word_bpe_49k.json", most_chunks=500)


@pytest.fixture(scope="module")
def pair(folder):
    return token_links.Pair(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def few(spark):
    """Made-up documents: null, empty, blank, very long and repeated ones, beside columns named like results."""
    texts = [None, "", "   ", "The cat isn't here.", "The cat isn't here.", "the cats <|endoftext|>", "x" * 20_000, " " * 20_000, "▁ x"]
    return spark.createDataFrame([(text, min(i, 4), "n", "l", "r") for i, text in enumerate(texts)], SCHEMA)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(MIXED, max_size=5))
def test_counts_equal_those_of_the_library(counts, texts):
    found = counts.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert counts.of_texts(texts) == [len(encoding.ids) for encoding in found]


def test_counts_of_stored_and_odd_documents(spark, odd, few, folder, counts):
    stored = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    for docs in (stored, few):
        want = Counter()
        for row in docs.select("doc_id", "text").collect():
            n = len(counts.tokenizer.encode(row.text or "", add_special_tokens=False).ids)
            want[row.doc_id, len((row.text or "").encode()), n, n > 2048] += 1
        assert Counter(map(tuple, merge_counts.count_tokens(docs, f"{folder}/word_bpe_49k.json").collect())) == want
    assert merge_counts.count_tokens(few.limit(0), f"{folder}/word_bpe_49k.json").collect() == []


def groups_of(text: str, pair) -> list[tuple[list[int], list[int]]]:
    """The groups of a text, by walking over both token lists."""
    sides = []
    for ids, tokens in ((pair.a.exact.encode(" " + text, add_special_tokens=False).ids, pair.a.tokens), (pair.b.model.encode(text), pair.b.tokens)):
        if not text or b"".join(tokens[i] for i in ids) != (" " + text).encode():
            return []
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(tokens[i]))
        sides.append(list(zip(ids, ends[1:], strict=True)))
    cuts = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]})
    return [tuple([i for i, end in side if low < end <= high] for side in sides) for low, high in zip([0, *cuts], cuts)]


def expected_links(texts: list[str], pair) -> list[tuple]:
    """The results for all of ``texts``, by plain loops over their groups."""
    groups = [groups_of(text, pair) for text in texts]
    links = [[(a, b) for of_a, of_b in found for a in of_a for b in of_b] for found in groups]
    documents = Counter(link for found in links for link in set(found))
    highest = {}
    for (a, _), n in documents.items():
        highest[a] = max(n, highest.get(a, 0))
    return [
        (
            sum(len(a) for a, _ in found),
            sum(len(b) for _, b in found),
            len(found),
            len(linked),
            hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found).encode()).hexdigest() if found else "",
            sum(documents[link] == highest[link[0]] for link in linked),
            sum(documents[link] for link in linked),
        )
        for found, linked in zip(groups, links, strict=True)
    ]


@pytest.mark.parametrize("part_links", [2_000_000, 40])
def test_links_equal_plain_loops(spark, few, folder, pair, monkeypatch, part_links):
    monkeypatch.setattr(token_links, "PART_LINKS", part_links)
    texts = [row.text or "" for row in few.collect()]
    ids = [row.doc_id for row in few.collect()]
    found = token_links.link_documents(few, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    want = [(i, *row) for i, row in zip(ids, expected_links(texts, pair), strict=True)]
    assert Counter(map(tuple, found.select(*columns).collect())) == Counter(want)


def test_links_of_an_empty_table(few, folder):
    assert token_links.link_documents(few.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect() == []


@settings(max_examples=200, deadline=None)
@given(text=MIXED, block=st.sampled_from([3, 1_000_000]))
def test_overlaps_are_token_pairs_that_share_bytes(pair, text, block):
    before, token_links.BLOCK_LINKS = token_links.BLOCK_LINKS, block
    try:
        n_overlaps, n_links = (column.to_pylist()[0] for column in token_links.align([text], pair)[3:5])
    finally:
        token_links.BLOCK_LINKS = before
    a, b = pair.encode([text])
    places = [[i for i, token in enumerate(ids[0]) for _ in side.tokens[token]] for side, ids in ((pair.a, a), (pair.b, b))]
    assert n_overlaps == len(set(zip(*places, strict=True)))
    assert n_links == sum(len(of_a) * len(of_b) for of_a, of_b in groups_of(text, pair))


@given(st.lists(st.none() | st.text(max_size=9)), st.integers(1, 20))
def test_slices_keep_rows_in_order_and_bounded(texts, most):
    table = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    slices = [piece.column(0).to_pylist() for piece in text_slices([table, table], 0, most)]
    assert [text for piece in slices for text in piece] == texts * 2
    assert all(len(piece) == 1 or sum(len((text or "").encode()) for text in piece) <= most for piece in slices)
