"""Scoring with factor tables: pair predictions, error metrics and exact top-k by dot product.

Factor tables have the shape ``(id bigint, features array<float|double>)``. A score is the dot
product of a user vector and an item vector, computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K_SCHEMA = "query_id bigint, rank int, cand_id bigint, score double"


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long numeric arrays, in double precision, inside the JVM."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Add ``prediction`` to every (user_id, item_id) row whose user and item both have factors.

    Rows without factors drop out; repeated rows stay repeated. Factor tables are one row per
    id, so the joins never fan out, and each side is small enough for a broadcast once the
    optimizer has measured it.
    """
    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("if_"))
    return (
        pairs.join(users, "user_id", "inner")
        .join(items, "item_id", "inner")
        .select(*pairs.columns, dot("uf", "if_").alias("prediction"))
    )


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: ``rmse`` (null when there are no rows) and ``n_scored``, each row counted once."""
    err = F.col(prediction).cast("double") - F.col(label)
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    )


def preview(scored: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scored rows ordered by user, item and rating (a distributed top-n)."""
    return scored.orderBy("user_id", "item_id", "rating").limit(n)


# Candidates searched at once, and near queries that go through them together.
CHUNK_ROWS = 262_144
NEAR_QUERIES = 2048


def _near_blocks(vectors: np.ndarray, block_rows: int) -> list[np.ndarray]:
    """Row numbers of ``vectors`` in blocks of at most ``block_rows`` rows that lie close together."""
    blocks, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= block_rows:
            blocks.append(rows)
            continue
        part = vectors[rows]
        widest = part[:, np.argmax(part.max(axis=0) - part.min(axis=0))]
        halves = np.argpartition(widest, len(rows) // 2)
        open_ += [rows[halves[: len(rows) // 2]], rows[halves[len(rows) // 2 :]]]
    return blocks


def _rounding(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """More than two ways of adding up a query's score can differ."""
    return 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All scores as one matrix product.

    The last odd rows of a product may be added up in another way than the rest. Both sides are filled
    up with zeros, so that equal vectors tie exactly wherever they stand.
    """
    full = [np.pad(side, ((0, -len(side) % 16), (0, 0))) for side in (queries, vectors)]
    return (full[0] @ full[1].T)[: len(queries), : len(vectors)]


class _BestSoFar:
    """The ``k`` best candidates of each query among all that were searched; ties go to the smaller id.

    ``hidden`` names candidates that a query must not get: an array of query positions and one of ids.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, hidden: tuple[np.ndarray, np.ndarray]):
        length = np.linalg.norm(vectors, axis=1)
        length[length == 0] = 1
        groups = _near_blocks(vectors / length[:, None], NEAR_QUERIES)
        order = np.concatenate(groups)
        self.starts = np.cumsum([0] + [len(rows) for rows in groups])
        self.ids, self.vectors, self.length, self.k = ids[order], vectors[order], length[order], k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        by_id = np.argsort(hidden[1], kind="stable")
        self.hidden_rows, self.hidden_ids = np.argsort(order)[hidden[0][by_id]], hidden[1][by_id]

    def search(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        """Take in more candidates.

        They are cut into blocks of near vectors. A block's corners bound the scores in it. Queries of like
        direction go through the blocks together, the most promising first, and stop where no block that
        is left can hold one of their ``k`` best.
        """
        blocks = _near_blocks(vectors, block_rows)
        starts = np.cumsum([0] + [len(rows) for rows in blocks])
        order = np.concatenate(blocks)
        ids, vectors = ids[order], vectors[order]
        low, high = np.minimum.reduceat(vectors, starts[:-1]), np.maximum.reduceat(vectors, starts[:-1])
        first, last = np.searchsorted(self.hidden_ids, ids, "left"), np.searchsorted(self.hidden_ids, ids, "right")
        n = last - first
        at = np.repeat(np.arange(len(ids)), n)
        rows = self.hidden_rows[np.arange(len(at)) + np.repeat(first - np.cumsum(n) + n, n)]
        cuts = np.searchsorted(at, starts)

        for start, end in zip(self.starts, self.starts[1:]):
            part, length = self.vectors[start:end], self.length[start:end]
            worst = self.scores[start:end, -1]  # a view: it rises as candidates are found
            unit, rounding = part / length[:, None], _rounding(part, vectors)
            corners = [side * edge for side in (unit.min(axis=0), unit.max(axis=0)) for edge in (low, high)]
            promise = np.maximum.reduce(corners).sum(axis=1) + (rounding / length).max()
            up, down = np.maximum(part, 0), np.minimum(part, 0)
            for block in np.argsort(-promise):
                if promise[block] < (worst / length).min():
                    break
                queries = np.flatnonzero(up @ high[block] + down @ low[block] + rounding >= worst)
                if len(queries):
                    span, pairs = slice(starts[block], starts[block + 1]), slice(cuts[block], cuts[block + 1])
                    self._meet(start + queries, ids[span], vectors[span], rows[pairs], at[pairs] - starts[block])

    def _meet(self, queries, ids, vectors, hidden_rows, hidden_at) -> None:
        """Score one block for ``queries``, ascending positions, and keep what is better than before."""
        mine = self.vectors[queries]
        scores = _products(mine, vectors)
        if len(hidden_rows):
            place = np.minimum(np.searchsorted(queries, hidden_rows), len(queries) - 1)
            known = queries[place] == hidden_rows
            scores[place[known], hidden_at[known]] = -np.inf
        worst, last = self.scores[queries, -1], self.found[queries, -1]
        least = worst.copy()
        new = np.flatnonzero(worst == -np.inf)
        if len(new) and len(ids) > self.k:
            least[new] = np.partition(scores[new], -self.k, axis=1)[:, -self.k]
        least -= _rounding(mine, vectors)
        row, column = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
        allowed = scores[row, column] > -np.inf
        row, column = row[allowed], column[allowed]
        exact = scores[row, column]
        better = (exact > worst[row]) | ((exact == worst[row]) & (ids[column] < last[row]))
        row, column, exact = row[better], column[better], exact[better]
        if not len(row):
            return
        changed, row_of = np.unique(row, return_inverse=True)
        rows = np.concatenate([np.repeat(np.arange(len(changed)), self.k), row_of])
        all_scores = np.concatenate([self.scores[queries[changed]].ravel(), exact])
        all_ids = np.concatenate([self.found[queries[changed]].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, rows))
        starts = np.searchsorted(rows[order], np.arange(len(changed)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[queries[changed]], self.found[queries[changed]] = all_scores[best], all_ids[best]

    def result(self) -> Iterator[pa.RecordBatch]:
        for start, end in zip(self.starts, self.starts[1:]):
            scores = self.scores[start:end]
            row, place = np.nonzero(scores > -np.inf)
            columns = [self.ids[start + row], (place + 1).astype(np.int32), self.found[start + row, place], scores[row, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "cand_id", "score"])


def _streamed_top_k(k: int, exclude_self: bool, block_rows: int):
    """Per task: each query's ``k`` best candidates, for rows sorted so that a cell's queries come
    before its candidates. Queries are held; candidates pass by, a chunk at a time."""

    def vectors(rows: pa.RecordBatch) -> np.ndarray:
        return rows["features"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)

    def begin(parts: list[pa.RecordBatch]) -> _BestSoFar:
        ids = np.concatenate([rows["id"].to_numpy() for rows in parts])
        at, hidden = [np.arange(len(ids) if exclude_self else 0)], [ids if exclude_self else ids[:0]]
        if "hidden" in parts[0].schema.names:
            at.append(np.repeat(np.arange(len(ids)), np.concatenate([rows["hidden"].value_lengths().to_numpy() for rows in parts])))
            hidden += [rows["hidden"].flatten().to_numpy() for rows in parts]
        return _BestSoFar(ids, np.concatenate([vectors(rows) for rows in parts]), k, (np.concatenate(at), np.concatenate(hidden)))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            cell, side = batch["cell"].to_numpy(), batch["is_candidate"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(cell) != 0) | (side[1:] != side[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(cell)]):
                if end > start:
                    yield cell[start], side[start], batch.slice(start, end - start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, of_cell in groupby(runs(batches), key=lambda part: part[0]):
            queries, best, chunk = [], None, []

            def search() -> None:
                if chunk:
                    ids = np.concatenate([rows["id"].to_numpy() for rows in chunk])
                    best.search(ids, np.concatenate([vectors(rows) for rows in chunk]), block_rows)
                    chunk.clear()

            for _, is_candidate, rows in of_cell:
                if not is_candidate:
                    queries.append(rows)
                elif queries or best:
                    if best is None:
                        best, queries = begin(queries), []
                    chunk.append(rows)
                    if sum(part.num_rows for part in chunk) >= CHUNK_ROWS:
                        search()
            search()
            if best is not None:
                yield from best.result()

    return run


def _cells(queries: DataFrame, candidates: DataFrame, n_groups: int, n_runs: int) -> DataFrame:
    """Every query group beside every run of candidates, one partition per such cell."""

    def side(df: DataFrame, cells, is_candidate: bool) -> DataFrame:
        hidden = [F.lit(None).cast("array<bigint>").alias("hidden") if is_candidate else F.col("hidden")]
        hidden = hidden if "hidden" in queries.columns else []
        return df.select(F.explode(cells).alias("cell"), F.lit(is_candidate).alias("is_candidate"), "id", "features", *hidden)

    group, run = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (n_groups, n_runs))
    of_group = F.transform(F.sequence(F.lit(0), F.lit(n_runs - 1)), lambda r: group * n_runs + r)
    of_run = F.transform(F.sequence(F.lit(0), F.lit(n_groups - 1)), lambda g: g * n_runs + run)
    rows = side(queries, of_group, False).union(side(candidates, of_run, True))
    placed = rows.repartitionById(n_groups * n_runs, F.col("cell").cast("int"))
    return placed.sortWithinPartitions("cell", "is_candidate")


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 256,
    broadcast_limit_bytes: int = 128 * 1024 * 1024,
    min_query_blocks: int | None = None,
    group_rows: int = 262_144,
) -> DataFrame:
    """Exact top-``k`` candidates per query vector by dot product, ties by smaller candidate id.

    Both inputs are ``(id, features)`` tables. Returns ``(query_id, rank, cand_id, score)`` with
    ``min(k, candidates)`` rows per query (one fewer candidate with ``exclude_self``). Queries may have
    a column ``hidden``, an array of the candidate ids that each must not get.

    Each task holds a group of up to ``group_rows`` queries while candidates stream past, and keeps a
    running best ``k``. Candidates are searched in blocks of ``block_rows`` near vectors; a query is
    scored only against blocks that can hold one of its best, so the work grows far slower than the
    product of both sides. The number of tasks follows the queries alone.

    Candidates of up to ``broadcast_limit_bytes`` are sent to as many groups as the cluster has cores,
    if there are at least ``min_query_blocks`` blocks of queries (default: the session's parallelism).
    Otherwise, when there are fewer groups than cores, the candidates are cut into runs, one per task,
    and the best ``k`` of each run merged per query.
    """
    n_cand = candidates.count()
    n_query = queries.count()
    spark = queries.sparkSession
    if n_cand == 0 or n_query == 0 or k <= 0:
        return spark.createDataFrame([], TOP_K_SCHEMA)
    dim = candidates.select(F.size("features")).first()[0]
    cores = spark.sparkContext.defaultParallelism
    n_qb = math.ceil(n_query / block_rows)
    n_groups, n_runs = math.ceil(n_query / group_rows), 1
    if n_cand * (dim * 8 + 16) <= broadcast_limit_bytes and n_qb >= (min_query_blocks or cores):
        n_groups = max(n_groups, min(n_qb, cores))
    else:
        n_runs = min(math.ceil(n_cand / block_rows), math.ceil(cores / n_groups))
    scored = _cells(queries, candidates, n_groups, n_runs).mapInArrow(
        _streamed_top_k(min(k, n_cand), exclude_self, block_rows), TOP_K_SCHEMA
    )
    if n_runs == 1:
        return scored
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("cand_id"))
    return (
        scored.withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "cand_id", "score")
    )


def normalized(factors: DataFrame) -> DataFrame:
    """Unit-length copies of non-zero factor vectors (zero vectors are dropped)."""
    f = F.col("features").cast("array<double>")
    norm = F.sqrt(F.aggregate(F.transform(f, lambda x: x * x), F.lit(0.0), lambda a, x: a + x))
    return (
        factors.select("id", f.alias("features"), norm.alias("norm"))
        .where(F.col("norm") > 0)
        .select("id", F.transform("features", lambda x: x / F.col("norm")).alias("features"))
    )
