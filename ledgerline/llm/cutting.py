"""Cutting-stock patterns by column generation.

A pattern says how many pieces of each length one sequence holds.  A linear
program over patterns finds how often to use each so that all pieces are placed
in as few sequences as possible; a knapsack over its prices finds the next
pattern worth adding.
"""

from __future__ import annotations

import numpy as np

#: Rounds of knapsack pricing, at most; more of them save a little padding.
ROUNDS = 6


def best_fill(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``room``: the highest price of pieces that fit, and the piece to put in last (-1: none)."""
    value, piece = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes.min()), room + 1):
        fits = np.searchsorted(sizes, r, "right")
        gain = prices[:fits] + value[r - sizes[:fits]]
        k = int(gain.argmax())
        if gain[k] > value[r - 1] + 1e-12:
            value[r], piece[r] = gain[k], k
        else:
            value[r] = value[r - 1]
    return value, piece


def pattern_of(sizes: np.ndarray, value: np.ndarray, piece: np.ndarray, room: int) -> np.ndarray:
    """The pieces behind ``value[room]``, as a count for each size."""
    counts = np.zeros(len(sizes))
    while room > 0:
        if piece[room] < 0:
            room -= 1
            continue
        counts[piece[room]] += 1
        room -= sizes[piece[room]]
    return counts


def first_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """A pattern for each size, and how often to use it, that meet the demand exactly.

    Each pattern takes the largest pieces that fit and are left, and is used until one size runs out; that size is in no later pattern, so the patterns are independent."""
    left, m = demand.astype(float), len(sizes)
    columns, amount = np.diag((room // sizes).astype(float)), np.zeros(m)
    open_ = np.ones(m, bool)
    while open_.any():
        counts, free = np.zeros(m), room
        while True:
            fit = np.flatnonzero(open_[: np.searchsorted(sizes, free, "right")] & (counts[: np.searchsorted(sizes, free, "right")] == 0))
            if not len(fit):
                break
            k = fit[-1]
            counts[k] = min(free // sizes[k], max(1, left[k] // 1))
            free -= int(counts[k]) * int(sizes[k])
        some = counts > 0
        times = np.where(some, left / np.where(some, counts, 1), np.inf)
        k = int(times.argmin())
        columns[:, k], amount[k] = counts, times[k]
        left = np.maximum(left - times[k] * counts, 0)
        open_[k] = False
    return columns, amount


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, rounds: int = ROUNDS) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, rounded down; ``sizes`` ascend, and each is in demand.

    What rounding leaves over fits into one sequence per size, however large the demand."""
    if not len(sizes):
        return []
    columns, amount = first_patterns(sizes, demand, room)
    inverse = np.linalg.inv(columns)
    for _ in range(rounds):
        prices = np.maximum(inverse.sum(axis=0), 0)
        value, piece = best_fill(sizes, prices, room)
        if value[room] <= 1 + 1e-4:
            break
        # the best pattern with each size in it; those still worth their sequence enter one after the other
        with_size = prices + value[room - sizes]
        for k in np.argsort(-with_size):
            if with_size[k] <= 1 + 1e-4:
                break
            column = pattern_of(sizes, value, piece, int(room - sizes[k]))
            column[k] += 1
            if inverse.sum(axis=0) @ column <= 1 + 1e-7:
                continue
            change = inverse @ column
            ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
            out = int(ratio.argmin())
            pivot, step = inverse[out] / change[out], ratio[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
            amount = np.maximum(amount - step * change, 0)
            amount[out] = step
            columns[:, out] = column
    times = np.floor(amount + 1e-6).astype(np.int64)
    used, left = [], demand.astype(np.int64).copy()
    for p in np.argsort(-times, kind="stable"):
        counts = columns[:, p].astype(np.int64)
        some = counts > 0
        n = int(min(times[p], (left[some] // counts[some]).min()))
        if n > 0:
            used.append((counts, n))
            left -= n * counts
    return used
