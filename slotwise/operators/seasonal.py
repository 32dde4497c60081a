"""Robust seasonal-trend decomposition by local regression (STL).

The method of Cleveland, Cleveland, McRae and Terpenning (1990): each phase of
the period is smoothed over the periods, what is left of slow movement in the
result is taken out, and the trend is smoothed from the rest. Further rounds
give less weight to values that lie far from both parts together. Every
smoothing fits straight lines to the nearest values.
"""

from __future__ import annotations

import numpy as np


class LocalLines:
    """Weighted straight lines through the ``span`` nearest of ``n`` values at
    places 1 to n, read off at the successive places ``at``.

    Away from both ends, every place weighs the values around it alike, so their
    sums slide one set of weights along the series. Places near an end share its
    outermost values, each with weights of its own."""

    def __init__(self, n: int, span: int, at: np.ndarray):
        self.width = min(n, span)
        first, last = at - (span + 1) // 2 + 1, n - self.width + 1
        left = np.clip(first, 1, last)
        inner = np.flatnonzero(first == left)[:1]
        self.head, self.inner, self.tail = (
            self._moments(at[chosen], left[chosen], max(0, (span - n) // 2)) for chosen in (first < left, inner, first > left)
        )
        self.places, self.least_spread = len(at), 0.001 * (n - 1)

    def _moments(self, at: np.ndarray, left: np.ndarray, widen: int) -> tuple[np.ndarray, ...]:
        """For each place, the weights of the values from its ``left`` one on, and
        these times the distance and its square."""
        away = (left - at)[:, None] + np.arange(self.width)
        reach = np.maximum(-away[:, :1], away[:, -1:]) + widen
        distance = np.abs(away) / np.maximum(reach, 1)
        # values at the very edge count nothing, those next to the place fully
        weights = np.where(distance <= 0.999, (1 - np.where(distance <= 0.001, 0, distance) ** 3) ** 3, 0.0)
        return weights, weights * away, weights * away**2

    def _sums(self, values: np.ndarray, moment: int) -> np.ndarray:
        parts = [values[..., : self.width] @ self.head[moment].T, values[..., -self.width :] @ self.tail[moment].T]
        for weights in self.inner[moment]:
            if values.ndim == 1:
                parts.insert(1, np.correlate(values, weights, "valid"))
            else:
                parts.insert(1, np.lib.stride_tricks.sliding_window_view(values, self.width, axis=-1) @ weights)
        return np.concatenate(parts, axis=-1)

    def smooth(self, values: np.ndarray, trust: np.ndarray | None = None) -> np.ndarray:
        """The lines for one series, or for each row of several; ``trust`` has a
        further weight for each value. NaN where no value nearby is trusted."""
        trust = np.ones_like(values) if trust is None else trust
        total, centre, square = (self._sums(trust, moment) for moment in range(3))
        level, tilt = (self._sums(trust * values, moment) for moment in range(2))
        with np.errstate(divide="ignore", invalid="ignore"):
            level, tilt, centre = level / total, tilt / total, centre / total
            spread = np.maximum(square / total - centre**2, 0)
            slope = np.where(np.sqrt(spread) > self.least_spread, (tilt - centre * level) / spread, 0)
            return np.where(total > 0, level - slope * centre, np.nan)


def _or(smoothed: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(smoothed), values, smoothed)


def _running_mean(values: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, width).mean(axis=-1)


class SeasonalParts:
    """Splits series of ``n`` values with a given period."""

    def __init__(self, n: int, period: int, season_span: int, trend_span: int, low_span: int):
        self.n, self.period = n, period
        places = np.arange(1, n + 1)
        self.trend_lines = LocalLines(n, trend_span, places)
        self.low_lines = LocalLines(n, low_span, places)
        # phases that occur once more often come first; each is continued by one period at both ends
        longer = n % period
        self.phases = [
            (phases, LocalLines(length, season_span, np.arange(length + 2)))
            for phases, length in ((np.arange(longer), n // period + 1), (np.arange(longer, period), n // period))
            if len(phases)
        ]

    def _smoothed_phases(self, values: np.ndarray, trust: np.ndarray | None) -> np.ndarray:
        result = np.empty(self.n + 2 * self.period)
        for phases, lines in self.phases:
            near = phases[:, None] + self.period * np.arange(lines.places - 2)
            around = phases[:, None] + self.period * np.arange(lines.places)
            smoothed = lines.smooth(values[near], None if trust is None else trust[near])
            smoothed[:, 1:-1] = _or(smoothed[:, 1:-1], values[near])
            smoothed[:, [0, -1]] = _or(smoothed[:, [0, -1]], smoothed[:, [1, -2]])
            result[around] = smoothed
        return result

    def split(self, values: np.ndarray, rounds: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
        """The trend and the seasonal part. The first of the ``rounds`` trusts
        all values alike."""
        trust, trend = None, np.zeros(self.n)
        noise = 1e-12 * np.abs(values).max()
        for _ in range(rounds):
            for _ in range(passes):
                cycle = self._smoothed_phases(values - trend, trust)
                slow = _running_mean(_running_mean(_running_mean(cycle, self.period), self.period), 3)
                season = cycle[self.period : -self.period] - self.low_lines.smooth(slow)
                trend = _or(self.trend_lines.smooth(values - season, trust), values - season)
            distance = np.abs(values - trend - season)
            # an exact fit leaves nothing but rounding noise
            trust = _trust(np.where(distance > noise, distance, 0.0))
        return trend, season


def _trust(distance: np.ndarray) -> np.ndarray:
    """Less for values further from the fit, nothing beyond six times the median distance."""
    limit = 6 * np.median(distance)
    share = np.divide(distance, limit, out=(distance > 0).astype(float), where=limit > 0)
    return np.where(share <= 0.001, 1.0, np.where(share <= 0.999, (1 - share**2) ** 2, 0.0))
