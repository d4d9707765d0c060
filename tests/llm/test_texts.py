"""Operators on single texts: round trips, fixed rules against plain patterns, held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import chat_format, personal_data, pieces, pseudo_likelihood, quality, run_index, secret_scan
from marquee.llm.segment_crf import Lattice, best_segments, marginals
from marquee.llm.spans import Span, clear_of, overlaps

SCHEMA = "doc_id long, text string, spans string, ids string"
# Made up for the tests: control strings that texts may contain.
CONTROL = st.sampled_from(["<|im_end|>\n", "<|im_start|>", "<|", "<\\|", "\\", "<", "|", "\n", "é▁ 🙂", " ", "a"])
MIXED = st.lists(CONTROL | st.text(max_size=5)).map("".join)


@pytest.fixture(scope="module")
def texts(odd) -> list[str]:
    found = [t for (t,) in duckdb.sql(f"SELECT coalesce(text, '') FROM '{odd}/documents.parquet' ORDER BY doc_id").fetchall()]
    return [*found, "", "y" * 30_000, "1" * 5000 + ".2.3.4", "a@" * 500]


@pytest.fixture(scope="module")
def few(spark):
    """Made-up documents: null, empty and ordinary, one of them twice."""
    rows = [(1, None), (2, ""), (3, "Mail jo@mail.example.com now"), (3, "Mail jo@mail.example.com now"), (4, "fine words")]
    return spark.createDataFrame([(k, t, "s", "i") for k, t in rows], SCHEMA)


@given(MIXED, MIXED)
def test_formatted_messages_read_back_exactly(role, text):
    parts = [{"type": "text", "text": text[:2]}, {"type": "text", "text": text[2:]}]
    message = chat_format.format_message(role, parts, chat_format.TokenCosts())
    reader = chat_format.TurnReader()
    pieces_of = [message["formatted"][:7], message["formatted"][7:] + message["formatted"]]
    assert [turn for piece in pieces_of for turn in reader.feed(piece)] == [(role, text)] * 2
    assert reader.rest == ""


def test_attachments_leave_placeholders_in_order(spark):
    parts = [
        {"type": "text", "text": "see <|image|>"},
        {"type": "image", "ref": "a.png", "width": 56, "height": 29},
        {"type": "audio", "ref": "b.wav", "seconds": 2.0},
        {"type": "document", "ref": "c.pdf", "pages": 2},
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", None), (2, None, None, [{"type": None, "text": None}])]
    schema = f"conv_id long, turn long, role string, content array<{chat_format.PART_TYPE}>"
    found = {(r.conv_id, r.turn): r for r in chat_format.format_chat(spark.createDataFrame(rows, schema)).collect()}
    first = found[1, 0]
    assert first.formatted == "<|im_start|>user\nsee <\\|image|><|image|><|audio|><|document|><|im_end|>\n"
    assert [(a.slot, a.ref, a.tokens) for a in first.attachments] == [(0, "a.png", 4), (1, "b.wav", 50), (2, "c.pdf", 1200)]
    assert first.expanded_tokens == 1254
    assert found[2, None].formatted == "<|im_start|>\n<|im_end|>\n"
    digests = chat_format.conversation_digests(chat_format.format_chat(spark.createDataFrame(rows[1:], schema)))
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in digests.collect()} == {(1, 1, 0), (2, 1, 0)}


def test_messages_without_conversation_form_one_and_large_ids_stay_exact(spark):
    large = 2**62 + 1
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc"), (large, 0, "assistant", "d"), (large, 0, "assistant", "d")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    digests = chat_format.conversation_digests(chat_format.format_chat(chat_format.text_parts(messages)))
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in digests.collect()} == {(None, 2, 2), (large, 2, 2)}


@pytest.fixture(scope="module")
def vocab() -> pieces.Vocabulary:
    return pieces.Vocabulary(pieces.default_model())


def best_score(text: str, vocab: pieces.Vocabulary) -> float:
    """Score of the best pieces, from one table over the whole text."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        if text[end - 1] not in vocab.pieces:
            best[end] = best[end - 1] + vocab.worst
        for n in range(1, min(vocab.longest, end) + 1):
            if piece := vocab.pieces.get(text[end - n : end]):
                best[end] = max(best[end], best[end - n] + piece[1])
    return best[-1]


def score_of(ids: list[int], vocab: pieces.Vocabulary) -> float:
    scores, spelled = {i: score for i, score in vocab.pieces.values()}, b"".join(vocab.spelled[i] for i in ids if i in vocab.bytes.values())
    return sum(scores[i] for i in ids if i in scores) + vocab.worst * len(spelled.decode())


def test_streamed_pieces_are_as_good_as_a_whole_search(vocab, texts):
    for text in [*texts[:60], "the cat" * 300, "abcthe" * 400, "\x00 ▁\n  é🙂" * 40, "é🙂" * 200]:
        assert score_of(list(pieces.encode_stream(text, vocab)), vocab) == pytest.approx(best_score(text, vocab), abs=1e-3)


def test_pieces_restore_every_text(vocab, texts, few):
    assert all(pieces.decode(pieces.encode(text, vocab), vocab) == text for text in texts)
    model = pieces.default_model()
    decoded = pieces.decode_documents(pieces.encode_documents(few, model), model).collect()
    assert sorted((r.doc_id, r.text) for r in decoded) == sorted((r.doc_id, r.text or "") for r in few.collect())


@settings(deadline=None)
@given(MIXED)
def test_pieces_restore_any_text(vocab_text):
    vocab = pieces.vocabulary(pieces.default_model())
    assert pieces.decode(pieces.encode(vocab_text, vocab), vocab) == vocab_text


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_rules_equal_the_plain_patterns(texts):
    for text in [*(t for t in texts if len(t) < 20_000), "a@b.c@d.e x..@y.z @@a@b.co", "1.2.3.4.5.6.7.8", "a@b-.c.-d@e.f"]:
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for match in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if len(text) < 5000 else ():
            if all(int(part) <= 255 for part in match[0].split(".")):
                expected.append(("ip", *match.span()))
        for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
            for match in re.finditer(pattern, text):
                digits = re.sub(r"[^0-9]", "", match[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    expected.append((kind, *match.span()))
        found = [s[:3] for s in personal_data.rule_spans(text)]
        assert found == expected if len(text) < 5000 else set(expected) <= set(found)


def test_octets_may_have_any_number_of_leading_zeros():
    address = "0" * 5000 + "7.0.0.255"
    assert personal_data.rule_spans(address)[0][:3] == ("ip", 0, len(address))
    assert not [s for s in personal_data.rule_spans("1" * 5000 + ".0.0.1") if s.kind == "ip"]


@given(*[st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8)] * 2)
def test_clear_spans_touch_no_known_span(known, others):
    known, others = ([Span("x", start, start + size) for start, size in spans] for spans in (known, others))
    assert clear_of(known, others) == [s for s in others if not overlaps(s, known)]


def test_segment_model_finds_what_the_rules_miss(texts):
    weights = personal_data.train([*texts, "+1 (807) 555-5623", "+44 (020) 555-0100"])
    held_out = "call (338) 555-7198 or write"  # made up
    assert personal_data.rule_spans(held_out) == []
    assert [held_out[s.start : s.end] for s in personal_data.model_spans(held_out, weights)] == ["(338) 555-7198"]


def test_segment_marginals_and_best_labelling_match_enumeration():
    random_numbers = np.random.default_rng(3)
    bounds = [(i, j) for j in range(1, 5) for i in range(j)]
    lattice = Lattice(4, *np.array(bounds).T, random_numbers.normal(size=(len(bounds), 3)))
    weights = random_numbers.normal(size=(3, 3))

    def labellings(start: int):
        if start == 4:
            yield 0.0, []
        for k, (i, j) in enumerate(bounds):
            for kind in range(3) if i == start else ():
                if kind or j - i == 1:
                    own = float(lattice.features[k] @ weights[kind])
                    yield from ((own + score, [(k, kind), *rest]) for score, rest in labellings(j))

    every = list(labellings(0))
    total = sum(np.exp(score) for score, _ in every)
    expected = np.zeros((len(bounds), 3))
    for score, parts in every:
        for part in parts:
            expected[part] += np.exp(score) / total
    assert marginals(lattice, weights) == pytest.approx(expected)
    best = [(*bounds[k], kind) for k, kind in max(every)[1] if kind]
    assert best_segments(lattice, weights) == best


def test_secret_rules_equal_the_plain_patterns(texts):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in texts:
        expected = [("assign", *m.span()) for m in re.finditer(pattern, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [s[:3] for s in secret_scan.rule_spans(text)] == expected


def test_random_strings_take_many_tokens():
    tokenizer = secret_scan.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    chance = random.Random(5)
    # Made up for the test: random keys, which belong to nothing.
    keys = ["".join(chance.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=40)) for _ in range(50)]
    found = [bool(secret_scan.random_spans(f"use {key} here", tokenizer, 2.0)) for key in keys]
    assert sum(found) >= 45
    letters = ["".join(chance.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(50)]
    numbered = [key[:22] + "42" for key in letters]
    for keys in (letters, numbered):
        assert sum(bool(secret_scan.random_spans(f"use {key} here", tokenizer, 2.0)) for key in keys) >= 45
    for known in ("3f" * 20, "123e4567-e89b-12d3-a456-426614174000", "2024-01-01_2025-01-01", "customer_table_backup_2024", "international-conference", "responsibilities", "Geschwindigkeitsbegrenzung", "getElementsByClassName"):
        assert secret_scan.random_spans(known, tokenizer, 2.0) == []


def test_span_finders_take_null_empty_and_repeated_rows(few):
    found = [(r.doc_id, r.n_email, r.spans) for r in personal_data.span_report(personal_data.find_personal_data(few), personal_data.KINDS).collect()]
    assert sorted(found) == [(1, 0, ""), (2, 0, ""), (3, 1, "email:5:24"), (3, 1, "email:5:24"), (4, 0, "")]


def test_quality_classifier_is_right_on_held_out_documents(spark, sf01):
    rows = duckdb.sql(
        f"SELECT text, quality, toxic FROM '{sf01}/documents.parquet' JOIN '{sf01}/labels.parquet' USING (doc_id) ORDER BY hash(doc_id)"
    ).fetchall()
    scorer = quality.train(rows[:250])
    right = [(scorer.margin(text) > 0) == (good == 0 or toxic == 1) for text, good, toxic in rows[250:]]
    assert sum(right) >= 0.9 * len(right)


def test_expectation_maximisation_finds_each_labellers_accuracy():
    chance = np.random.default_rng(1)
    bad = chance.random(4000) < 0.3
    accuracy = np.array([0.95, 0.8, 0.7, 0.9])
    right = chance.random((4000, 4)) < accuracy
    posterior, table = quality.estimate_accuracies(np.where(right, bad[:, None], ~bad[:, None]).astype(int))
    assert ((posterior > 0.5) == bad).mean() > 0.93
    assert table[1, :, quality.BAD] == pytest.approx(accuracy, abs=0.06)


def test_quality_without_labels_or_words(few, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = sorted((r.doc_id, r.rejected) for r in quality.judge_quality(few, labels).collect())
    assert found == [(1, True), (2, True), (3, False), (3, False), (4, False)]


def test_likelihood_prefers_word_order_it_has_seen(spark):
    words = [f"w{i}" for i in range(40)]
    chance = random.Random(2)
    ordered = [" ".join(words[(start + i) % 40] for i in range(60)) for start in range(40) for _ in range(12)]
    shuffled = [" ".join(chance.sample(text.split(), 60)) for text in ordered[:40]]
    rows = [*enumerate(ordered), *((1000 + i, text) for i, text in enumerate(shuffled)), (2000, None), (2001, "")]
    scores = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(scores) == len(rows)
    assert np.mean([scores[i].per_word for i in range(40)]) > np.mean([scores[1000 + i].per_word for i in range(40)]) + 0.2
    assert (scores[2000].n_words, scores[2000].log_likelihood, scores[2000].per_word) == (0, 0.0, None)


def test_edges_keep_their_code_when_remembered_words_are_dropped():
    codes = pseudo_likelihood.Codes(["a"], most_words=2)
    words, line, sizes = pseudo_likelihood.lined_up(["a b c d", None, "e f a"], codes)
    assert [code == codes.edge for code in line] == [word == "" for word in words]
    assert sizes.tolist() == [4, 0, 3]


def test_rare_words_divide_the_probability_of_their_code_by_their_uses(spark):
    known, once = [f"known{i}" for i in range(1500)], [f"once{i}" for i in range(1500)]
    rows = [*enumerate(known * 4 + once), *((None, "the " * 300) for _ in range(110)), (None, "the")]
    scores = pseudo_likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(scores) == len(rows)
    likely = {rows[r.doc_id][1]: np.exp(r.log_likelihood) for r in scores if r.doc_id is not None}
    likely["the"] = next(np.exp(r.log_likelihood) for r in scores if r.n_words == 1 and r.doc_id is None)
    assert len(likely) == 3001
    assert sum(likely.values()) < 1.001
    per_use = {}
    for uses, words in ((4, known), (1, once)):
        for word in words:
            per_use.setdefault(zlib.crc32(word.encode()) % pseudo_likelihood.rare_codes(1), []).append(likely[word] / uses)
    assert all(max(shares) == pytest.approx(min(shares), rel=1e-3) for shares in per_use.values())


@given(st.lists(st.text("ab", max_size=25), min_size=1, max_size=5), st.integers(1, 7))
def test_run_index_finds_repeated_strings(texts, length):
    data = [text.encode() for text in texts]
    starts = [[t[i : i + length] for i in range(len(t) - length + 1)] for t in data]
    every = [s for own in starts for s in own]
    expected = [[i for i, s in enumerate(own) if every.count(s) > 1] for own in starts]
    assert [found.tolist() for found in run_index.repeated_starts(data, length)] == expected
