"""Whitening vectors along the directions in which they vary most.

The covariance matrix is never built. Its leading eigenvectors are found by subspace iteration: passes
over the stored vectors X multiply a block of directions Q by it, as XᵀXQ of the centred vectors. A
Chebyshev polynomial in these passes damps all directions outside the wanted end of the spectrum, then
the block is made orthonormal again and rotated to the best directions it holds (QR, Rayleigh-Ritz). The
iteration ends when the residual of each wanted pair certifies its direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import stored
from marquee.session import table_path

# Directions are certified to this error, or to what double precision allows.
TOLERANCE = 1e-10
MOST_DEGREE, MOST_SWEEPS = 12, 200


@dataclass
class Whitening:
    """The number, sums and total variance of the fitted vectors, and their leading eigenpairs.

    ``axes`` has a column for each of ``variances``, in falling order. ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    total: float
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def added_up(vectors: DataFrame, part, width: int) -> np.ndarray:
    """The sum over all tasks of ``part(rows)``, a matrix with a row per dimension and ``width`` columns.

    Each task adds up its own rows first; Spark then adds the tasks' matrices, a row in one place.
    """

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(table.column(0))) for table in tables if table.num_rows)
        if isinstance(total, np.ndarray):
            columns = [pa.array(np.arange(len(total))), *map(pa.array, np.ascontiguousarray(total.T))]
            yield pa.RecordBatch.from_arrays(columns, ["dimension", *names])

    names = [f"v{i}" for i in range(width)]
    parts = vectors.select("vector").mapInArrow(batches, ", ".join(["dimension long", *(f"{name} double" for name in names)]))
    found = parts.groupBy("dimension").agg(*(F.sum(name).alias(name) for name in names)).toArrow().sort_by("dimension")
    return np.column_stack([found.column(name).to_numpy() for name in names])


def filtered(multiply, block: np.ndarray, first: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, times ``block``.

    It stays small for eigenvalues between ``low`` and ``high`` and grows fast above. ``first`` is the
    covariance times ``block``.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    before, now = block, (first - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - middle * now) / half - before
    return now


def leading_pairs(multiply, dimensions: int, k: int, total: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, their vectors, and the covariance times these vectors.

    ``multiply`` gives the covariance times a block. Directions without variance are left out.
    """
    width = min(dimensions, max(6 * k, k + 16))
    block = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, width)))[0]
    low = math.inf
    for _ in range(MOST_SWEEPS):
        product = multiply(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        kept = int(np.sum(values[:k] > 1e-13 * total))
        # A direction's error is at most its residual over the distance to the next eigenvalue.
        residuals = np.linalg.norm(product - block * values, axis=0)[:kept]
        gaps = np.abs(np.diff(values[: kept + 1], prepend=math.inf))
        gaps = np.minimum(gaps[:kept], np.append(gaps[1:], math.inf)[:kept])
        if width == dimensions or np.all(residuals <= np.maximum(TOLERANCE * gaps, 1e-14 * values[0])):
            return values[:kept], block[:, :kept], product[:, :kept]
        # The unwanted part of the spectrum reaches from the least value seen into the spare directions.
        low, high = min(low, values[-1]), values[(k + width) // 2]
        if high - low <= 1e-12 * values[0]:
            low = high - max(high, values[0]) * 1e-3
        growth = math.acosh(max(1 + 1e-9, (2 * values[0] - high - low) / (high - low)))
        # Beyond a ratio of 1e12 between directions, rounding would drown the smaller ones.
        degree = int(min(MOST_DEGREE, max(2, math.log(1e12) / growth)))
        block = np.linalg.qr(filtered(multiply, block, product, low, high, degree))[0]
    raise ArithmeticError(f"the leading directions were not certified after {MOST_SWEEPS} sweeps")


def fit_whitening(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """Fit up to ``k`` directions to all rows of ``vectors``, whose column ``vector`` holds arrays of one length.

    Returns None where there are no rows. Every pass reads ``vectors`` anew, so it should be stored.
    """
    sizes = vectors.select(F.size("vector").alias("size")).groupBy("size").count().limit(2).collect()
    if not sizes:
        return None
    if len(sizes) > 1:
        raise ValueError("vectors differ in length")
    dimensions, n = sizes[0]
    sums = added_up(vectors, lambda rows: rows.sum(axis=0)[:, None], 1)[:, 0]
    mean = sums / n
    squares = added_up(vectors, lambda rows: ((rows - mean) ** 2).sum(axis=0)[:, None], 1)
    total = float(squares.sum()) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            rows = rows - mean
            return rows.T @ (rows @ block)

        return added_up(vectors, part, block.shape[1]) / n

    variances, axes, product = leading_pairs(multiply, dimensions, k, total)
    scale = np.sqrt(variances)
    covariance = (axes.T @ product) / scale / scale[:, None]
    error = float(np.abs(covariance - np.eye(len(scale))).max(initial=0))
    return Whitening(n, sums, total, variances, axes, error)


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """The coordinates of every row of ``vectors`` (``vec_id``, ``vector``) along the fitted directions.

    Returns a row for each ``component``, from 1: ``vec_id``, ``component``, ``deviation`` (the sum over
    all dimensions of (n * value - sum)², exact for whole values, null beyond the range of a long) and
    ``whitened``.
    """
    n, k, mean, whole = fit.n, len(fit.variances), fit.sums / fit.n, np.rint(fit.sums).astype(np.int64)
    onto = fit.axes / np.sqrt(fit.variances)

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = matrix(table.column(1))
            far = (n * rows - fit.sums) ** 2
            # Whole numbers wrap around silently, so their size is checked on the rounded ones.
            exact = ((n * np.rint(rows).astype(np.int64) - whole) ** 2).sum(axis=1)
            deviation = pa.array(exact, mask=far.sum(axis=1) >= 2.0**63)
            which = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [
                table.column(0).take(which),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                deviation.take(which),
                pa.array(((rows - mean) @ onto).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    cut = vectors.select(F.col("vec_id").cast("long"), "vector")
    return cut.mapInArrow(batches, "vec_id long, component int, deviation long, whitened double")


def whitened_vectors(embeddings: DataFrame, k: int = 8) -> DataFrame:
    """Whiten all vectors of ``embeddings`` (``vec_id``, ``embedding``), on a grid of 1/1024.

    Entries become floor(1024 * entry) + 100000, as whole numbers. Rows whose vector is null or empty or
    holds a null, infinite or undefined entry are left out; the others must have one length. Returns a
    row for each remaining row and component up to ``k``: ``vec_id``, ``component``, ``n`` (remaining
    rows), ``deviation``, ``whitened``, ``explained`` (the component's share of the total variance) and
    ``identity_error``.

    Components without variance are left out, so equal vectors give no rows. Equal variances leave the
    choice of their directions open. Repeated rows count and return as often as they occur; an empty
    table gives an empty result; other columns are ignored.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)))
    grid = F.transform(entries, lambda c: F.floor(c * 1024).cast("double") + 100_000)
    vectors = embeddings.where((F.size("embedding") > 0) & usable).select("vec_id", grid.alias("vector"))
    vectors = stored(vectors, "vectors")
    fit = fit_whitening(vectors, k)
    if fit is None or not len(fit.variances):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances))
    return whitened(vectors, fit).select(
        "vec_id",
        "component",
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored embeddings along their eight leading components."""
    return whitened_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
