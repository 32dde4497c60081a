"""Lasting changes of level in a series, by optimal segmentation.

Of all ways to cut a series into segments, the best one has the least squared
distance of the values to the mean of their segment, plus a price for each cut.
Dynamic programming finds it: the best cuts up to a value follow from those up
to some earlier one. Earlier values that can no longer be the last cut are left
out, so the work grows about in proportion to the length of the series.
"""

from __future__ import annotations

import numpy as np


def best_cuts(values: np.ndarray, price: float) -> list[int]:
    """Where the segments after the first begin, in the cheapest segmentation."""
    n = len(values)
    total = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    cheapest = np.full(n + 1, -price, dtype=float)
    last_cut = np.zeros(n + 1, dtype=np.int64)
    candidates = np.array([0])
    for end in range(1, n + 1):
        length = end - candidates
        within = squares[end] - squares[candidates] - (total[end] - total[candidates]) ** 2 / length
        costs = cheapest[candidates] + within
        best = int(np.argmin(costs))
        cheapest[end], last_cut[end] = costs[best] + price, candidates[best]
        # further values only add to a segment's cost, so these stay beaten by a cut here
        candidates = np.append(candidates[costs <= cheapest[end]], end)
    cuts, at = [], n
    while (at := int(last_cut[at])) > 0:
        cuts.append(at)
    return cuts[::-1]
