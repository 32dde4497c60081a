"""The most similar earlier day, by dynamic time warping.

Two days are compared along a path that may run ahead on either of them by a
few slots. A bound that is quick to work out comes first: each value's distance
to the range of the other day's values within reach. Days are compared in the
order of their bounds, until no bound is below the best distance.
"""

from __future__ import annotations

import numpy as np

# Days that are compared at a time.
BLOCK = 32


def warped_distances(day: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """The least sum of distances along any allowed path, for each row of ``others``."""
    n = len(day)
    beyond = np.full(len(others), np.inf)
    before = {-1: np.zeros(len(others))}
    for i in range(n):
        costs = {}
        for j in range(max(0, i - reach), min(n, i + reach + 1)):
            # a step raises i, j or both
            best = np.minimum(np.minimum(before.get(j, beyond), before.get(j - 1, beyond)), costs.get(j - 1, beyond))
            costs[j] = best + np.abs(others[:, j] - day[i])
        before = costs
    return before[n - 1]


def distance_bounds(day: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """For each row of ``others`` a distance that its warped one is not below."""
    padded = np.pad(others, ((0, 0), (reach, reach)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1, axis=1)
    return np.maximum(np.maximum(day - near.max(axis=2), near.min(axis=2) - day), 0).sum(axis=1)


def most_similar(day: np.ndarray, earlier: np.ndarray, reach: int) -> tuple[int, float]:
    """The row of ``earlier`` at the least distance, the last of several, and that distance."""
    bounds = distance_bounds(day, earlier, reach)
    order = np.argsort(bounds, kind="stable")
    best, found = np.inf, -1
    for start in range(0, len(order), BLOCK):
        block = order[start : start + BLOCK]
        if bounds[block[0]] > best:
            break
        distances = warped_distances(day, earlier[block], reach)
        least = distances.min()
        row = int(block[distances == least].max())
        if least < best or (least == best and row > found):
            best, found = least, row
    return found, float(best)
