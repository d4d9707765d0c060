"""Blocked top-k and similarity against brute force on small vectors with many ties."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators import scoring
from marquee.operators.recommend import approx_similar_items, similar_items
from marquee.operators.scoring import top_k_by_dot


def brute_top_k(q_ids, q, c_ids, c, k, exclude_self=False):
    out = {}
    for i, qid in enumerate(q_ids):
        scores = c @ q[i]
        cands = [(-scores[j], c_ids[j]) for j in range(len(c_ids)) if not (exclude_self and c_ids[j] == qid)]
        cands.sort()
        out[qid] = [(cid, -s) for s, cid in cands[:k]]
    return out


def frame(spark, ids, vectors):
    return spark.createDataFrame(
        [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)], "id bigint, features array<double>"
    )


@pytest.mark.parametrize("merged", [False, True], ids=["spread", "merged"])
@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_top_k_matches_brute_force_with_ties(spark, block_rows, merged):
    rng = np.random.default_rng(7)
    # Coarse values (multiples of 1/4) so many scores tie exactly.
    q = rng.integers(-2, 3, size=(23, 3)) / 4.0
    c = rng.integers(-2, 3, size=(31, 3)) / 4.0
    q_ids, c_ids = np.arange(100, 123), rng.permutation(np.arange(500, 531))
    # min_query_blocks=1 always takes the merged path; a huge value never does.
    got = top_k_by_dot(
        frame(spark, q_ids, q).repartition(3),
        frame(spark, c_ids, c),
        5,
        block_rows=block_rows,
        min_query_blocks=1 if merged else 10**9,
    ).collect()
    want = brute_top_k(q_ids, q, c_ids, c, 5)
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append((r.rank, r.cand_id, r.score))
    assert set(by_query) == set(int(x) for x in q_ids)
    for qid, rows in by_query.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert [(cid, s) for _, cid, s in rows] == [(int(a), float(b)) for a, b in want[qid]]


@pytest.mark.parametrize("exclude_self", [False, True])
def test_streamed_top_k_has_one_task_for_each_query_group(spark, exclude_self):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, size=(200, 3)) / 4.0
    ids = rng.permutation(200)
    items = frame(spark, ids, vectors)
    cores = spark.sparkContext.defaultParallelism
    got = top_k_by_dot(items, items, 4, exclude_self, block_rows=9, broadcast_limit_bytes=0, group_rows=200 // (2 * cores))
    assert got.rdd.getNumPartitions() <= 2 * cores + cores
    found = {}
    for row in sorted(got.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(row.query_id, []).append((row.cand_id, row.score))
    assert found == brute_top_k(ids, vectors, ids, vectors, 4, exclude_self)


def test_top_k_scores_only_a_small_part_of_all_pairs(monkeypatch):
    rng = np.random.default_rng(17)
    queries, candidates = rng.normal(size=(3000, 4)), rng.normal(size=(40_000, 4))
    best = scoring._BestSoFar(np.arange(3000), queries, 5, (np.array([7]), np.array([11])))
    scored, meet = [], best._meet

    def counted(rows, ids, *rest):
        scored.append(len(rows) * len(ids))
        meet(rows, ids, *rest)

    monkeypatch.setattr(best, "_meet", counted)
    for start in (0, 20_000):
        best.search(np.arange(start, start + 20_000), candidates[start : start + 20_000], 64)
    assert sum(scored) < 0.1 * 3000 * 40_000
    scores = queries[best.ids] @ candidates.T
    scores[best.ids == 7, 11] = -np.inf
    assert (best.found == np.argsort(-scores, axis=1)[:, :5]).all()


def test_top_k_with_fewer_candidates_than_k(spark):
    q = frame(spark, [1, 2], [[1.0, 0.0], [0.0, 1.0]])
    c = frame(spark, [7, 8, 9], [[1.0, 1.0], [2.0, 0.0], [0.0, 0.0]])
    got = top_k_by_dot(q, c, 10, block_rows=2).collect()
    assert sorted((r.query_id, r.rank, r.cand_id) for r in got) == [
        (1, 1, 8), (1, 2, 7), (1, 3, 9), (2, 1, 7), (2, 2, 8), (2, 3, 9)
    ]


def test_similar_items_excludes_self_and_zero_vectors(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(40, 4))
    vecs[5] = 0.0
    items = frame(spark, np.arange(40), vecs)
    got = similar_items(items, 4).collect()
    assert all(r.item_id != r.similar_item_id for r in got)
    assert all(5 not in (r.item_id, r.similar_item_id) for r in got)
    unit = vecs / np.maximum(np.linalg.norm(vecs, axis=1, keepdims=True), 1e-300)
    ids = [i for i in range(40) if i != 5]
    want = brute_top_k(ids, unit[ids], np.array(ids), unit[ids], 4, exclude_self=True)
    for r in got:
        cid, s = want[r.item_id][r.rank - 1]
        assert r.similar_item_id == cid and abs(r.similarity - s) < 1e-9
        assert -1.0 <= r.similarity <= 1.0


def test_approximate_neighbours_are_real_and_mostly_right(spark):
    rng = np.random.default_rng(11)
    centers = rng.normal(size=(8, 4))
    vecs = np.repeat(centers, 25, axis=0) + rng.normal(scale=0.05, size=(200, 4))
    items = frame(spark, np.arange(200), vecs)
    got = approx_similar_items(items, 5).collect()
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    hits = 0
    for r in got:
        assert r.item_id != r.similar_item_id
        assert abs(r.similarity - float(unit[r.item_id] @ unit[r.similar_item_id])) < 1e-9
        hits += r.item_id // 25 == r.similar_item_id // 25
    assert len(got) >= 0.9 * 200 * 5
    assert hits >= 0.9 * len(got)


@pytest.mark.parametrize("sizes", [[1, 1, 1, 40], [5, 0, 7, 3, 25], [40]])
def test_sorted_neighbours_across_batches(sizes):
    import pandas as pd

    from marquee.operators.recommend import _sorted_neighbours

    rng = np.random.default_rng(3)
    n = sum(sizes)
    t = np.sort(rng.integers(0, 3, n))
    ids = rng.permutation(1000)[:n]
    batches, at = [], 0
    for size in sizes:
        batches.append(pd.DataFrame({"t": t[at : at + size], "id": ids[at : at + size]}))
        at += size
    got = pd.concat(list(_sorted_neighbours(4)(iter(batches))), ignore_index=True)
    want = {
        (int(ids[i]), int(ids[j]))
        for i in range(n)
        for j in range(n)
        if i != j and abs(i - j) <= 4 and t[i] == t[j]
    }
    pairs = list(zip(got["id"].astype(int), got["cand"].astype(int)))
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want


def test_approximate_neighbours_with_one_crowded_signature(spark):
    rng = np.random.default_rng(13)
    # A third of the items share one vector, so they share one signature in every table.
    same = np.tile([1.0, 2.0, 3.0, 4.0], (100, 1))
    other = rng.normal(size=(200, 4))
    items = frame(spark, np.arange(300), np.vstack([same, other]))
    got = approx_similar_items(items, 5, rows_per_task=200).collect()
    crowded = [r for r in got if r.item_id < 100]
    assert {r.item_id for r in crowded} == set(range(100))
    assert all(r.similar_item_id < 100 and abs(r.similarity - 1.0) < 1e-9 for r in crowded)
