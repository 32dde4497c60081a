"""Two hidden states behind unsure yes-or-no observations.

A hidden Markov model: a series is on or off at each step, depending on the
step before, and each observation depends on the state alone. The model's five
probabilities are the same for all series and are fitted by expectation
maximisation: every round works out, over all series at once, how likely each
state was under the present probabilities, and then counts anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounds go on until the likelihood gains less than this share of its logarithm.
LEAST_GAIN = 1e-7
MOST_ROUNDS = 500

# Series that are worked on at a time.
BLOCK = 200


class Model(NamedTuple):
    """Probabilities of being on at first, of turning on and off, and of a
    yes while on and while off."""

    first_on: float
    turn_on: float
    turn_off: float
    yes_on: float
    yes_off: float


# The fit may end in a lesser maximum, so it starts from several models.
STARTS = (Model(0.5, 0.1, 0.1, 0.8, 0.1), Model(0.3, 0.02, 0.05, 0.95, 0.3), Model(0.5, 0.3, 0.3, 0.6, 0.05))


def state_chances(seen: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each series (row) and step the chances of off and on, for each step
    but the first the expected moves between states added up over all series,
    and the logarithm of each series' likelihood.

    ``seen`` holds 1, 0, or -1 for no observation."""
    series, steps = seen.shape
    yes = np.array([model.yes_off, model.yes_on])
    evidence = np.where(seen[..., None] == 1, yes, np.where(seen[..., None] == 0, 1 - yes, 1.0))
    moves = np.array([[1 - model.turn_on, model.turn_on], [model.turn_off, 1 - model.turn_off]])
    forward = np.empty((steps, series, 2))
    scale = np.empty((steps, series, 1))
    chance = np.broadcast_to([1 - model.first_on, model.first_on], (series, 2))
    for step in range(steps):
        chance = (chance if step == 0 else forward[step - 1] @ moves) * evidence[:, step]
        scale[step] = chance.sum(axis=1, keepdims=True)
        forward[step] = chance / scale[step]
    backward = np.ones((series, 2))
    states = np.empty((series, steps, 2))
    states[:, -1] = forward[-1]
    moved = np.zeros((2, 2))
    for step in range(steps - 1, 0, -1):
        ahead = evidence[:, step] * backward / scale[step]
        moved += moves * (forward[step - 1].T @ ahead)
        backward = ahead @ moves.T
        states[:, step - 1] = forward[step - 1] * backward
    return states, moved, np.log(scale).sum(axis=(0, 2))


_COUNTS = ["start", "likelihood", "series", "first_on", "off_off", "off_on", "on_off", "on_on", "yes_off", "yes_on", "known_off", "known_on"]


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            block = batch.iloc[start : start + BLOCK]
            yield block, np.stack(block["seen"].to_numpy())


def _count_batches(batches: Iterable[pd.DataFrame], models: list[Model]) -> Iterator[pd.DataFrame]:
    for _, seen in _blocks(batches):
        rows = []
        for start, model in enumerate(models):
            states, moved, likelihood = state_chances(seen, model)
            yes, known = states[seen == 1].sum(axis=0), states[seen >= 0].sum(axis=0)
            rows.append([start, likelihood.sum(), len(seen), states[:, 0, 1].sum(), *moved.ravel(), *yes, *known])
        yield pd.DataFrame(rows, columns=_COUNTS)


def _share(part: float, whole: float, otherwise: float) -> float:
    """A part of a whole, kept off 0 and 1, which no further round could leave."""
    return min(max(part / whole, 1e-12), 1 - 1e-12) if whole > 0 else otherwise


def fit_states(series: DataFrame, starts: tuple[Model, ...] = STARTS) -> tuple[Model, float]:
    """The likeliest model for all series, and the logarithm of its likelihood.

    ``series`` has one row for each series with an array ``seen`` of 1, 0, or -1
    for no observation, all of one length. Only a few sums leave the tasks."""
    models, best = list(starts), [-np.inf] * len(starts)
    schema = ", ".join(f"{name} double" for name in _COUNTS)
    for _ in range(MOST_ROUNDS):
        counted = series.select("seen").mapInPandas(partial(_count_batches, models=models), schema)
        rows = counted.groupBy("start").agg(*(F.sum(name).alias(name) for name in _COUNTS[1:])).orderBy("start").collect()
        if not rows:
            return models[0], 0.0
        likelihoods = [row.likelihood for row in rows]
        top = int(np.argmax(likelihoods))
        if likelihoods[top] - max(best) <= LEAST_GAIN * abs(likelihoods[top]):
            break
        best = likelihoods
        fitted = models
        models = [
            Model(
                _share(row.first_on, row.series, model.first_on),
                _share(row.off_on, row.off_on + row.off_off, model.turn_on),
                _share(row.on_off, row.on_off + row.on_on, model.turn_off),
                _share(row.yes_on, row.known_on, model.yes_on),
                _share(row.yes_off, row.known_off, model.yes_off),
            )
            for row, model in zip(rows, models)
        ]
    else:
        models, likelihoods = fitted, best
        top = int(np.argmax(likelihoods))
    model = models[top]
    if model.yes_on < model.yes_off:
        model = Model(1 - model.first_on, model.turn_off, model.turn_on, model.yes_off, model.yes_on)
    return model, likelihoods[top]


def _chance_batches(batches: Iterable[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    for block, seen in _blocks(batches):
        states, _, _ = state_chances(seen, model)
        yield block.assign(chances=list(states[..., 1]))


def with_state_chances(series: DataFrame, model: Model) -> DataFrame:
    """``series`` plus an array ``chances`` of being on at each step."""
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in series.schema)
    return series.mapInPandas(partial(_chance_batches, model=model), f"{schema}, chances array<double>")
