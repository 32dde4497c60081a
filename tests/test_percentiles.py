"""Percentiles of spans of days against all readings of the span."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from math import ceil

from slotwise.plans.percentiles import PERCENTILES, SKETCH_SIZE, daily_summaries, room_percentiles_any_range, span_percentiles

UTC = dt.timezone.utc


def assert_close(rows, values):
    for row in rows:
        span = sorted(v for day, vs in values[row.Location].items() if row.first_day <= day <= row.last_day for v in vs)
        assert row.temp_cnt == len(span) > 0
        for name, p in PERCENTILES.items():
            rank, allowed = ceil(p * len(span)), max(1, len(span) / 100)
            low, high = bisect_left(span, row[name]) + 1, bisect_right(span, row[name])
            assert low <= high and low - allowed <= rank <= high + allowed, (row, name)


def test_every_span_from_summaries(spark):
    source = random.Random(1)
    days = [dt.date(2024, 3, d) for d in range(4, 12)]
    sizes = {"busy": [20_000, 300, 0, 7, 40_000, 0, 1, 900], "quiet": [0, 0, 0, 2, 0, 0, 0, 0]}
    values = {
        room: {day: [round(source.gauss(20 + i, 2), 1) for _ in range(n)] for i, (day, n) in enumerate(zip(days, ns))}
        for room, ns in sizes.items()
    }
    rows = [
        (room, dt.datetime(day.year, day.month, day.day, i % 24, tzinfo=UTC), v, "temperature")
        for room, by_day in values.items()
        for day, vs in by_day.items()
        for i, v in enumerate(vs)
    ]
    rows += [("busy", dt.datetime(2024, 3, 4, tzinfo=UTC), None, "presence")]
    measured = spark.createDataFrame(rows, "Location string, ts timestamp, celsius double, channel_type string")
    summaries = daily_summaries(measured).cache()
    assert max(len(r.summary) for r in summaries.collect()) < 40 * SKETCH_SIZE
    found = span_percentiles(summaries, "2024-03-04", "2024-03-12").collect()
    assert_close(found, values)
    spans = {(r.Location, r.first_day, r.last_day) for r in found}
    filled = {room: [d for d, vs in by_day.items() if vs] for room, by_day in values.items()}
    assert spans == {(room, a, b) for room in values for a in days for b in days if any(a <= d <= b for d in filled[room])}
    assert len(spans) == len(found)


def test_over_tables(spark, sf0001):
    assert {r["count"] for r in room_percentiles_any_range(spark, sf0001).groupBy("Location").count().collect()} == {300}
