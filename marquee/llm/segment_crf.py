"""A semi-Markov conditional random field over short token sequences.

A labelling cuts the sequence into segments. An entity segment has up to ``most_tokens`` tokens and
a type, all other tokens stand alone. A segment's score is linear in features of the whole segment,
so dynamic programming over segment ends finds the best labelling, and with sums in place of maxima
the gradient of the labelling's conditional likelihood.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE = 0


@dataclass
class Lattice:
    """The candidate segments of one sequence: ends and features, sorted by end."""

    length: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def scores_of(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Score of each segment with each type; only single tokens can stay outside."""
    scores = lattice.features @ weights.T
    scores[lattice.ends - lattice.starts > 1, OUTSIDE] = -np.inf
    return scores


def best_segments(lattice: Lattice, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The entity segments ``(start, end, type)`` of the best labelling."""
    scores = scores_of(lattice, weights)
    types, tops = scores.argmax(axis=1), scores.max(axis=1)
    best, back = np.full(lattice.length + 1, -np.inf), [0] * (lattice.length + 1)
    best[0] = 0.0
    for k in range(len(tops)):
        start, end = lattice.starts[k], lattice.ends[k]
        if best[start] + tops[k] > best[end]:
            best[end], back[end] = best[start] + tops[k], k
    found, end = [], lattice.length
    while end:
        k = back[end]
        if types[k] != OUTSIDE:
            found.append((int(lattice.starts[k]), int(end), int(types[k])))
        end = lattice.starts[k]
    return found[::-1]


def marginals(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Probability of each segment with each type, over all labellings."""
    scores = scores_of(lattice, weights)
    whole = np.logaddexp.reduce(scores, axis=1)
    before = np.full(lattice.length + 1, -np.inf)
    after = before.copy()
    before[0] = after[-1] = 0.0
    for k in range(len(whole)):
        start, end = lattice.starts[k], lattice.ends[k]
        before[end] = np.logaddexp(before[end], before[start] + whole[k])
    for k in np.argsort(-lattice.starts, kind="stable"):
        start, end = lattice.starts[k], lattice.ends[k]
        after[start] = np.logaddexp(after[start], whole[k] + after[end])
    return np.exp(before[lattice.starts][:, None] + scores + after[lattice.ends][:, None] - before[-1])


def fit(
    examples: Sequence[tuple[Lattice, dict[tuple[int, int], int]]],
    n_types: int,
    n_features: int,
    steps: int = 60,
    rate: float = 0.3,
    decay: float = 1e-3,
) -> np.ndarray:
    """Weights that maximise the likelihood of each lattice's entity segments ``{(start, end): type}``."""
    observed = np.zeros((n_types, n_features))
    for lattice, entities in examples:
        inside = {i for start, end in entities for i in range(start, end)}
        for start, end, features in zip(lattice.starts, lattice.ends, lattice.features, strict=True):
            if (start, end) in entities:
                observed[entities[start, end]] += features
            elif end - start == 1 and start not in inside:
                observed[OUTSIDE] += features
    weights, first, second = (np.zeros((n_types, n_features)) for _ in range(3))
    for step in range(1, steps + 1):
        expected = sum((marginals(lattice, weights).T @ lattice.features for lattice, _ in examples), np.zeros_like(weights))
        gradient = (observed - expected) / max(1, len(examples)) - decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights
