"""Room patterns against plain versions and planted signals. All series are
made up for the tests."""

import datetime as dt
import itertools
import math
import tracemalloc
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.config import STEADY_FROM, STEADY_TO
from slotwise.functions.time import report_range
from slotwise.operators.change_points import best_cuts
from slotwise.operators.hidden_states import Model, fit_states, state_chances
from slotwise.operators.seasonal import SeasonalParts
from slotwise.operators.similar_days import distance_bounds, most_similar, warped_distances
from slotwise.plans import patterns

START = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def slots(spark, rooms):
    """A slot report's temperatures; ``rooms`` maps names to values, None for empty slots."""
    rows = [
        (name, START + dt.timedelta(minutes=15 * i), value, 0 if value is None else 2)
        for name, values in rooms.items()
        for i, value in enumerate(values)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "Location string, TimeSlotStart timestamp, TempAvg double, TempCnt bigint")


def cost(values, cuts, price):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + price * len(cuts)


def test_cuts_are_the_cheapest_of_all():
    source = np.random.default_rng(2)
    for trial in range(60):
        values = source.normal(size=9) + np.repeat(source.normal(scale=3, size=3), 3)
        price = [0.1, 1, 5][trial % 3]
        all_cuts = (c for n in range(9) for c in itertools.combinations(range(1, 9), n))
        assert cost(values, best_cuts(values, price), price) == pytest.approx(min(cost(values, list(c), price) for c in all_cuts))


def test_level_changes_of_rooms(spark):
    noise = random.Random(3)
    day = [20 + 3 * math.sin(i / 96 * 2 * math.pi) for i in range(96)]
    steady = [day[i % 96] + noise.gauss(0, 0.2) for i in range(28 * 96)]
    broken = [None if i % 7 == 0 else v - (4 if i >= 1500 else 0) for i, v in enumerate(steady)]
    broken[700] = 1e6  # a faulty reading
    found = patterns.level_changes(slots(spark, {"steady": steady, "broken": broken, "empty": [None] * 5, "one": [1.0]})).collect()
    assert [(r.Location, r.changed_at.replace(tzinfo=dt.timezone.utc)) for r in found] == [
        ("broken", START + dt.timedelta(minutes=15 * 1500))
    ]
    assert found[0].level_before - found[0].level_after == pytest.approx(4, abs=0.1)


def plain_line(ys, span, x, trust):
    """A local line at place ``x``; places count from 1."""
    n = len(ys)
    width = min(n, span)
    first = min(range(1, n - width + 2), key=lambda f: (max(abs(x - f), abs(f + width - 1 - x)), -f if x > n / 2 else f))
    reach = max(x - first, first + width - 1 - x) + max(0, (span - n) // 2)
    total = moment = 0.0
    weights = {}
    for j in range(first, first + width):
        r = abs(j - x)
        if r <= 0.999 * reach:
            weights[j] = (1.0 if r <= 0.001 * reach else (1 - (r / reach) ** 3) ** 3) * trust[j - 1]
            total += weights[j]
    centre = sum(w * j for j, w in weights.items()) / total
    spread = sum(w * (j - centre) ** 2 for j, w in weights.items()) / total
    for j, w in weights.items():
        tilt = (x - centre) * (j - centre) / spread if math.sqrt(spread) > 0.001 * (n - 1) else 0
        moment += w / total * (1 + tilt) * ys[j - 1]
    return moment


def plain_parts(ys, period, season_span, trend_span, low_span, rounds):
    n = len(ys)
    trend, trust = [0.0] * n, [1.0] * n
    mean = lambda v, k: [sum(v[i : i + k]) / k for i in range(len(v) - k + 1)]
    for _ in range(rounds):
        for _ in range(2):
            rest = [y - t for y, t in zip(ys, trend)]
            cycle = [0.0] * (n + 2 * period)
            for phase in range(period):
                part, own = rest[phase::period], trust[phase::period]
                for x in range(len(part) + 2):
                    cycle[phase + x * period] = plain_line(part, season_span, x, own)
            slow = mean(mean(mean(cycle, period), period), 3)
            season = [cycle[period + i] - plain_line(slow, low_span, i + 1, [1.0] * n) for i in range(n)]
            trend = [plain_line([y - s for y, s in zip(ys, season)], trend_span, i + 1, trust) for i in range(n)]
        distance = [abs(y - t - s) for y, t, s in zip(ys, trend, season)]
        distance = [d if d > 1e-11 else 0.0 for d in distance]  # rounding noise of an exact fit
        limit = 6 * float(np.median(distance))
        trust = [1.0 if d <= 0.001 * limit else 0.0 if limit == 0 else (1 - (d / limit) ** 2) ** 2 if d <= 0.999 * limit else 0.0 for d in distance]
    return trend, season


@pytest.mark.parametrize("n", [16, 61, 64])
def test_seasonal_parts_match_a_plain_version(n):
    source = np.random.default_rng(n)
    values = np.arange(n) / 10 + np.tile([3, 1, -2, 0, 1, -1, 0, -2], n // 8 + 1)[:n] + source.normal(scale=0.3, size=n)
    values[5] += 40
    parts = SeasonalParts(n, 8, 5, 13, 9).split(values, rounds=3, passes=2)
    for found, expected in zip(parts, plain_parts(list(values), 8, 5, 13, 9, 3)):
        assert found == pytest.approx(expected, abs=1e-9)


def test_smoothing_weights_do_not_grow_with_the_series():
    tracemalloc.start()
    SeasonalParts(20_000, 96, 7, 185, 97).split(np.sin(np.arange(20_000.0)), rounds=1, passes=1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 * 20_000 * 8


def test_seasonal_parts_of_rooms(spark):
    cycle = [math.sin(i / 96 * 2 * math.pi) for i in range(96)]
    values = [20 + i / 1000 + 2 * cycle[i % 96] for i in range(10 * 96)]
    values[500] += 30
    report = slots(spark, {"whole": values, "short": values[:191], "flat": [20.0] * 192}).withColumnRenamed("TempAvg", "temp")
    rows = patterns.seasonal_parts(report).orderBy("Location", "TimeSlotStart").collect()
    assert len(rows) == 10 * 96 + 192
    assert all(r.trend + r.daily + r.remainder == pytest.approx(r.temp) for r in rows)
    whole = rows[192:]
    assert whole[500].remainder == pytest.approx(30, abs=0.5)
    assert max(abs(r.daily - 2 * cycle[i % 96]) for i, r in enumerate(whole)) < 0.1


def plain_warp(a, b, reach):
    n = len(a)
    best = {}
    for i in range(n):
        for j in range(max(0, i - reach), min(n, i + reach + 1)):
            steps = [best[k] for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if k in best]
            best[i, j] = abs(a[i] - b[j]) + (min(steps) if steps else 0)
    return best[n - 1, n - 1]


def test_warped_distances_and_the_bound():
    source = np.random.default_rng(4)
    days = source.integers(0, 9, size=(90, 12)).cumsum(axis=1).astype(float)
    days[60] = days[10]
    for day in days[:15]:
        expected = [plain_warp(day, other, 3) for other in days]
        assert warped_distances(day, days, 3).tolist() == expected
        assert all(distance_bounds(day, days, 3) <= expected)
        least = min(expected)
        assert most_similar(day, days, 3) == (max(i for i, d in enumerate(expected) if d == least), least)


def test_similar_days_of_rooms(spark):
    warm = [20 + round(math.sin(i / 15), 2) for i in range(96)]
    later = warm[:1] * 3 + warm[:-3]
    cold = [15.0] * 96
    rooms = {"a": warm + cold + later + [None] + cold[1:] + cold + cold, "b": cold}
    rooms["shifted"] = [None if v is None else round(v + 7.25, 2) for v in rooms["a"]]
    found = patterns.similar_days(slots(spark, rooms).withColumnRenamed("TempAvg", "temp")).orderBy("Location", "day").collect()
    days = [(r.Location, r.day.day, r.similar_day.day, r.distance) for r in found]
    own = [d[1:] for d in days if d[0] == "a"]
    assert [d[:2] for d in own] == [(2, 1), (3, 1), (5, 2), (6, 5)]
    assert own[1][2] < 0.5 and own[2][2] == own[3][2] == 0
    assert [d[1:] for d in days if d[0] == "shifted"] == own
    assert len(days) == 8


def test_state_chances_match_all_paths():
    model = Model(0.3, 0.2, 0.4, 0.9, 0.25)
    seen = np.array([[1, -1, 0, 1, 1], [0, 0, -1, -1, 1]])
    states, moved, likelihood = state_chances(seen, model)
    turns = np.zeros((2, 2))
    for row, own, log in zip(seen, states, likelihood):
        chances = np.zeros((5, 2))
        moves = np.zeros((2, 2))
        for path in itertools.product((0, 1), repeat=5):
            p = model.first_on if path[0] else 1 - model.first_on
            for a, b in zip(path, path[1:]):
                turn = model.turn_off if a else model.turn_on
                p *= turn if a != b else 1 - turn
            for state, mark in zip(path, row):
                yes = model.yes_on if state else model.yes_off
                p *= 1 if mark < 0 else yes if mark else 1 - yes
            chances[range(5), path] += p
            for a, b in zip(path, path[1:]):
                moves[a, b] += p
        total = chances[0].sum()
        turns += moves / total
        assert own == pytest.approx(chances / total)
        assert log == pytest.approx(math.log(total))
    assert moved == pytest.approx(turns)


def test_planted_occupancy_is_recovered(spark):
    source = random.Random(6)
    start_us, end_us = report_range(STEADY_FROM, STEADY_TO)
    truth, rows = {}, []
    for room in range(12):
        on = False
        for slot in range(28 * 96):
            on = source.random() < (0.9 if on else 0.05)
            truth[f"r{room}", slot] = on
            if source.random() < 0.9:
                seen = source.random() < (0.8 if on else 0.1)
                rows.append((f"r{room}", start_us // 10**6 + slot * 900 + 7, 2 if seen else 0))
    presences = spark.createDataFrame(rows, "Location string, s bigint, presence bigint").withColumn("ts", F.timestamp_seconds("s"))
    found = patterns.occupancy_states(presences, start_us, end_us).collect()
    assert len(found) == len(truth)
    slot = lambda r: (r.TimeSlotStart.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 900
    right = sum((r.p_occupied > 0.5) == truth[r.Location, slot(r)] for r in found)
    assert right / len(found) > 0.92  # what was seen alone is right in less than 0.86
    assert sum(r.seen is None for r in found) == len(truth) - len(rows)
    series = spark.createDataFrame([(r, [-1] * 10) for r in "ab"], "Location string, seen array<int>")
    assert fit_states(series)[1] == pytest.approx(0)
    assert patterns.occupancy_states(presences.limit(0), start_us, end_us).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_queries_over_tables(spark, tables, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[tables]
    slots_in_range = 28 * 96
    rooms = patterns.room_occupancy_states(spark, folder).groupBy("Location").count().collect()
    assert rooms and all(r["count"] == slots_in_range for r in rooms)
    assert patterns.room_temperature_change_points(spark, folder).where("level_before = level_after").count() == 0
    parts = patterns.temperature_seasonal_parts(spark, folder)
    assert parts.where("abs(trend + daily + remainder - temp) > 1e-9").count() == 0
    assert patterns.similar_room_days(spark, folder).where("similar_day >= day or distance < 0").count() == 0
