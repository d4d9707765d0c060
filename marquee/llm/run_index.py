"""A run-compressed Burrows-Wheeler transform, and matching statistics streamed from it.

The transform lists, in the order of the sorted suffixes, the character before each suffix. In a
repetitive text it consists of few long runs. Inside a run, the match between neighbouring suffixes
is one shorter than the match of the suffixes one character earlier, so match lengths are compared
and kept only at run ends, and all others follow while reading the text once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEPARATOR = 0xFF  # occurs in no UTF-8 text


def eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from each position as one number; zeros follow the end."""
    padded = data + bytes(8)
    return np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by doubling the length that is compared."""
    n, length = len(words), 8
    order = np.argsort(words)
    ranks = np.empty(n, dtype=np.int64)
    ordered = words[order]
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) + 1
    while ranks[order[-1]] < n:
        keys = ranks * (n + 1)
        keys[: max(0, n - length)] += ranks[length:]
        order = np.argsort(keys)
        ordered = keys[order]
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) + 1
        length *= 2
    return order


def match_lengths(words: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``first`` and ``second`` have in common."""
    n, lengths = len(words), np.zeros(len(first), dtype=np.int64)
    live, done = np.arange(len(first)), 0
    while len(live):
        a, b = first[live] + done, second[live] + done
        inside = np.maximum(a, b) < n
        live, a, b = live[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = sum((differ >> np.uint64(shift)) == 0 for shift in range(0, 64, 8)) if len(live) else 0
        lengths[live] += np.minimum(same, n - np.maximum(a, b))
        live, done = live[differ == 0], done + 8
    return lengths


@dataclass(frozen=True)
class RunIndex:
    """Characters and lengths of the runs, and at both run ends the sampled positions and matches."""

    size: int
    characters: np.ndarray
    run_lengths: np.ndarray
    samples: tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, text: bytes) -> RunIndex:
        words = eight_bytes(text)
        order = suffix_order(words)
        before = np.frombuffer(text, dtype=np.uint8).astype(np.int16)[order - 1]
        before[order == 0] = -1
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        tails = np.concatenate([heads[1:], [len(order)]]) - 1
        samples = []
        for rows, step in ((heads, -1), (tails, 1)):
            near = rows + step
            real = (near >= 0) & (near < len(order))
            matches = np.zeros(len(rows), dtype=np.int64)
            matches[real] = match_lengths(words, order[rows[real]], order[near[real]])
            by_place = np.argsort(order[rows])
            samples.append((order[rows][by_place], matches[by_place]))
        return cls(len(text), before[heads], tails - heads + 1, (samples[0], samples[1]))

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest match that starts there and also somewhere else."""
        best = np.zeros(self.size, dtype=np.int64)
        for places, matches in self.samples:
            # Each sample holds up to the next one, one byte less at each step.
            ends = np.append(places[1:], self.size)
            best = np.maximum(best, np.repeat(places + matches, ends - places) - np.arange(self.size))
        return best


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of ``length`` bytes start that occur more than once in all."""
    whole = bytes([SEPARATOR]).join(texts)
    if not whole:
        return [np.empty(0, dtype=np.int64) for _ in texts]
    long_enough = RunIndex.build(whole).matching_statistics() >= length
    found, start = [], 0
    for text in texts:
        found.append(np.flatnonzero(long_enough[start : start + max(0, len(text) - length + 1)]))
        start += len(text) + 1
    return found
