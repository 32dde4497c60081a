"""Sensors that fail together, against a search of all groups. Sensors and
moments are made up for the tests."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from slotwise.operators.common_groups import common_groups
from slotwise.plans import outages

START = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def all_groups(met, least):
    """Every group of two or more by trying them all: those with the same
    moments as a larger one go."""
    found = {}
    for n in range(2, len(met) + 1):
        for group in itertools.combinations(sorted(met), n):
            common = frozenset.intersection(*(met[m] for m in group))
            if len(common) >= least:
                found[common] = group  # larger groups come later
    return {(group, len(common), min(common), max(common)) for common, group in found.items()}


def test_groups_match_a_search_of_all(spark):
    source = random.Random(5)
    for trial in range(5):
        met = {m: frozenset(source.sample(range(14), source.choice([2, 5, 9, 12]))) for m in "abcdeé字h"}
        met["twin"] = met["a"]
        rows = [(m, START + dt.timedelta(hours=h)) for m, hours in met.items() for h in hours]
        found = common_groups(spark.createDataFrame(rows, "member string, at timestamp"), 3)
        hour = lambda c: ((F.unix_seconds(c) - int(START.timestamp())) / 3600).cast("int")
        rows = found.select("members", "size", "times", hour("first_at"), hour("last_at")).collect()
        assert all(len(r[0]) == r[1] for r in rows)
        assert len(rows) == len({tuple(r[0]) for r in rows})
        assert {(tuple(r[0]), *r[2:]) for r in rows} == all_groups(met, 3)


def test_a_large_group_is_one_row(spark):
    events = spark.range(400).selectExpr("concat('s', id) member", "explode(sequence(1, 40)) m").selectExpr("member", "timestamp_seconds(m) at")
    (row,) = common_groups(events, 3).collect()
    assert (row["size"], row["times"]) == (400, 40)
    assert common_groups(events.limit(0), 3).count() == 0


def readings(spark, heard):
    rows = [
        (sensor, str(slot % 2), (START + dt.timedelta(minutes=15 * slot + 14)).strftime("%Y-%m-%d %H:%M:%S"), None)
        for sensor, slots in heard.items()
        for slot in slots
    ]
    return spark.createDataFrame(rows, "sensor_id string, channel_id string, time_stamp string, value string")


def test_failures_need_four_silent_slots_in_the_range(spark):
    last = 28 * 96 - 1
    heard = {"a": [0, 4, 9, last - 4], "b": [last - 3], "c": [last], None: [3]}
    found = outages.sensor_failures(readings(spark, heard), 1711929600000000, 1711929600000000 + 28 * 86400000000)
    slot = ((F.unix_seconds("failed_at") - int(START.timestamp())) / 900).cast("int")
    assert sorted(map(tuple, found.select("sensor_id", slot).collect())) == [("a", 5), ("a", 10), ("a", last - 3)]


def test_failing_together(spark):
    rows = readings(spark, {"x": [0, 10, 20, 30], "y": [0, 10, 20, 21, 30], "z": [0, 10, 21]})
    found = outages.failing_together(rows, "2024-04-01", "2024-04-29").collect()
    # x and y are both still heard at 20, but y fails a slot later than x
    assert sorted((r.sensors, r.times) for r in found) == [(["x", "y"], 3), (["y", "z"], 3)]
