"""Operators on documents, compared with brute force over small made-up and stored texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from marquee.llm import jaccard_join
from marquee.llm.content_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from marquee.llm.decontaminate import contamination
from marquee.llm.jaccard_join import similar_documents
from marquee.llm.repeated_bytes import remove_repeats

SCHEMA = "doc_id long, text string, content string, n long"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(odd) -> dict[int, str | None]:
    """Stored documents with nulls, and made-up ones: empty, blank, short, long and repetitive."""
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{odd}/documents.parquet' WHERE doc_id < 400").fetchall()
    made_up = ["", None, " \n\t", "one", "One", "a b c d e f g h i j", "A b c  d e f g h i j", "ab" * 300]
    made_up += [" ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i}" for i in range(1, 3000)), "x" * 250]
    return dict(rows) | {10_000 + i: text for i, text in enumerate(made_up)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table whose other columns have the names that operators use inside."""
    return spark.createDataFrame([(k, t, "c", 1) for k, t in texts.items()], SCHEMA)


def results(df) -> dict[int, tuple]:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """The smallest id that each document's links reach, from all pairs that share an element."""
    root = {k: k for k in sets}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    holders = defaultdict(list)
    for k, own in sets.items():
        for other, common in Counter(o for e in own for o in holders[e]).items():
            if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                a, b = find(k), find(other)
                root[max(a, b)] = min(a, b)
        for element in own:
            holders[element].append(k)
    return {k: find(k) for k in sets}


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_form_the_components_of_all_links(docs, texts, length, percent):
    sets = {}
    for k, text in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0d]+", lower(text or "")) if w]
        sets[k] = frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()
    roots = components(sets, percent)
    assert results(similar_documents(docs, length, percent)) == {k: (len(sets[k]), roots[k]) for k in texts}
    assert len(set(roots.values())) < len(texts)


def test_only_texts_that_may_be_similar_are_shuffled(spark, docs, monkeypatch):
    plans, stored = {}, jaccard_join.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = results(similar_documents(docs))
        assert "Exchange hashpartitioning" not in plans["texts"]
        monkeypatch.setattr(jaccard_join, "MOST_SENT_IDS", 0)
        assert results(similar_documents(docs)) == found
        assert "Exchange hashpartitioning" in plans["texts"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_exact_duplicates_keep_the_longest_then_the_first(docs, texts):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), k))
    expected = {
        k: (min(group)[1], len(group), k == min(group)[1], sha(content)) for content, group in groups.items() for _, k in group
    }
    assert results(exact_duplicates(docs, salts=3)) == expected


def test_exact_duplicates_of_rows_without_an_id_or_with_one_id(spark):
    rows = [(None, "a b"), (7, "a b"), (9, "ab "), (None, "c"), (None, " c"), (3, "d"), (3, "d"), (3, "e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert found == Counter(
        [(None, 7, 3, False), (7, 7, 3, True), (9, 7, 3, False), *[(None, None, 2, True)] * 2, *[(3, 3, 2, True)] * 2, (3, 3, 1, True), (None, None, 1, True)]
    )
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_exact_duplicates_equal_the_sql_statement(spark, sf001):
    documents = f"{sf001}/documents.parquet"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{documents}'")
        expected = {row[0]: row[1:] for row in db.execute(EXACT_DUPLICATES_SQL).fetchall()}
    assert results(exact_duplicates(spark.read.parquet(documents))) == expected


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_removed_bytes_lie_in_strings_that_repeat(docs, texts, crowd):
    data = {k: (text or "").encode() for k, text in texts.items()}
    uses = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    expected = {}
    for k, d in data.items():
        gone = set()
        for i in range(len(d) - 199):
            if uses[d[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        runs = sum(i - 1 not in gone for i in gone)
        expected[k] = (len(d), len(gone), runs, sha(bytes(b for i, b in enumerate(d) if i not in gone)))
    assert results(remove_repeats(docs, crowd=crowd)) == expected
    assert any(removed for _, removed, _, _ in expected.values())


@pytest.mark.parametrize("block", [200_000, 100])
def test_contamination_marks_every_word_inside_a_window(spark, docs, texts, odd, block):
    def words(text: str | None) -> list[str]:
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))

    items = duckdb.sql(f"SELECT item_id, text FROM '{odd}/benchmark.parquet'").fetchall()
    items += [(900, "One"), (901, "g H"), (902, ""), (903, None), (904, "w5 w6 w7 w8 w9"), (None, "c d e f"), (900, "One")]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i : i + 13])].add(item)
    expected = {}
    for k, text in texts.items():
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if window := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= window - {None}
        listed = sha(",".join(sorted(map(str, found))))
        expected[k] = (len(own), len(hit), len(found), listed, bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert results(contamination(docs, benchmark, block_windows=block)) == expected


def test_rows_that_share_an_id_or_have_none_are_documents_of_their_own(spark):
    passage = " ".join(f"p{i}" for i in range(80))
    rows = [(5, passage + " end"), (None, "start " + passage), (None, "alone"), (7, "x" * 250), (7, "x" * 250), (7, "y z"), (8, None)]
    docs = spark.createDataFrame([(*row, "c", i) for i, row in enumerate(rows)], "doc_id long, text string, row string, start long")
    n_passage = len(passage)
    removed = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    assert removed == Counter(
        # The spaces around the passage differ, so it goes alone.
        [(5, n_passage + 4, n_passage), (None, n_passage + 6, n_passage), (None, 5, 0), *[(7, 250, 250)] * 2, (7, 3, 0), (8, 0, 0)]
    )
    benchmark = spark.createDataFrame([(1, passage), (2, "y z")], "item_id long, text string")
    hit = Counter((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in contamination(docs, benchmark).collect())
    assert hit == Counter([(5, 81, 80, 1), (None, 81, 80, 1), (None, 1, 0, 0), *[(7, 1, 0, 0)] * 2, (7, 2, 2, 1), (8, 0, 0, 0)])
    linked = Counter((r.doc_id, r.component_id) for r in similar_documents(docs.where("doc_id = 7")).collect())
    assert linked == Counter({(7, 7): 3})


@pytest.mark.parametrize("operator", [similar_documents, exact_duplicates, remove_repeats])
def test_no_documents_give_no_rows(docs, operator):
    assert operator(docs.where("false")).collect() == []


def test_an_empty_benchmark_contaminates_nothing(spark, docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert not any(row.contaminated for row in contamination(docs, benchmark).collect())
    assert contamination(docs.where("false"), benchmark).collect() == []
