"""Models: nearest-room voting against a brute-force search, held-out room
inference on the regular tables, planted profile shapes and a planted
occupancy signal. Rows built here are made up for the tests."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from slotwise.operators.ingest import ingest_channels
from slotwise.plans import models
from slotwise.plans.models import cluster_profiles, daily_profiles, fit_and_score_occupancy, infer_sensor_rooms, nearest_room_votes
from slotwise.sources import tables
from tests.conftest import data_root

BASE = 1_709_510_400_000_000  # 2024-03-04 00:00 UTC in microseconds
SLOT = 900_000_000


def test_nearest_room_votes_match_brute_force(spark):
    rng = random.Random(3)
    rooms = [f"Room {i}" for i in range(6)]
    room_rows, reading_rows = [], []
    for s in range(5):
        slot = BASE + s * SLOT
        for r in rooms:
            if rng.random() < 0.8:
                room_rows.append((r, slot, round(rng.uniform(15, 25), 2)))
        for i in range(40):
            reading_rows.append((f"Sensor {i % 4}", slot, round(rng.uniform(13, 27), 2)))
    # Ties: two rooms equally far, a room exactly at the tolerance, band edges,
    # negative values.
    room_rows += [("Room A", BASE + 9 * SLOT, 20.0), ("Room B", BASE + 9 * SLOT, 21.0), ("Room C", BASE + 9 * SLOT, -3.0)]
    reading_rows += [("Sensor 9", BASE + 9 * SLOT, 20.5), ("Sensor 9", BASE + 9 * SLOT, 22.0), ("Sensor 9", BASE + 9 * SLOT, -2.0),
                     ("Sensor 9", BASE + 9 * SLOT, -4.5), ("Sensor 9", BASE + 9 * SLOT, 19.0)]
    rs = spark.createDataFrame(room_rows, "Location string, slot long, t double")
    rd = spark.createDataFrame(reading_rows, "sensor_id string, slot long, c double")
    got = sorted((r.sensor_id, r.slot, r.c, r.Location) for r in nearest_room_votes(rd, rs, 1.0).collect())

    want = []
    for sensor, slot, c in reading_rows:
        cands = sorted((abs(c - t), loc) for loc, s2, t in room_rows if s2 == slot)
        best = cands[0] if cands and cands[0][0] <= 1.0 + 1e-12 else None
        want.append((sensor, slot, c, best[1] if best else None))
    assert got == sorted(want)


def test_room_inference_recovers_held_out_sensors(spark):
    folder = os.path.join(data_root(), "sf0.01")
    readings, channels, rooms = (tables.readings(spark, folder), tables.channels(spark, folder), tables.rooms(spark, folder))
    clean = ingest_channels(channels)
    temp_sensors = (
        clean.where(F.col("channel_type") == "temperature")
        .join(rooms.select(F.col("location_id")), "location_id")
        .groupBy("sensor_id")
        .agg(F.countDistinct("location_id").alias("n"), F.first("location_id").alias("room"))
        .where("n = 1")
        .orderBy("sensor_id")
        .collect()
    )
    held = {r.sensor_id: r.room for i, r in enumerate(temp_sensors) if i % 2 == 1}
    kept_channels = channels.where(~F.col("sensor_id").isin(list(held)))
    out = {r.sensor_id: r for r in infer_sensor_rooms(readings, kept_channels, rooms).collect()}
    assert set(held) <= set(out)
    right = sum(out[s].Location == room for s, room in held.items())
    n_rooms = rooms.count()
    # Far better than a guess among the rooms.
    assert right / len(held) >= 3 / n_rooms, (right, len(held), n_rooms)
    for r in out.values():
        assert 0 <= r.votes <= r.readings and (r.share is None or 0 <= r.share <= 1)


def _profile_rows():
    rows = []
    for i in range(12):
        peak = 14 if i < 6 else 2
        offset, amp = 15 + i, 1 + i % 3
        for day in range(3):
            for h in range(24):
                ts = dt.datetime(2024, 3, 4 + day, h, 7)
                rows.append((f"Sensor {i}", "100", ts, offset + amp * math.cos((h - peak) * math.pi / 12)))
    return rows


def test_profile_clusters_split_planted_shapes(spark):
    temps = spark.createDataFrame(_profile_rows(), "sensor_id string, channel_id string, ts timestamp, celsius double")
    model, assigned = cluster_profiles(daily_profiles(temps), k=2)
    got = {r.sensor_id: r for r in assigned.collect()}
    day_peak = {got[f"Sensor {i}"].cluster for i in range(6)}
    night_peak = {got[f"Sensor {i}"].cluster for i in range(6, 12)}
    assert len(day_peak) == 1 and len(night_peak) == 1 and day_peak != night_peak
    assert {got[f"Sensor {i}"].peak_hour for i in range(6)} == {14}
    centres = model.clusterCenters()
    for r in assigned.collect():
        d = [sum((a - b) ** 2 for a, b in zip(r.profile.toArray(), c)) for c in centres]
        assert r.cluster == min(range(len(d)), key=d.__getitem__)


def test_occupancy_model_learns_planted_signal(spark):
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2024, 3, 4)
    for room in ["Room 0", "Room 1"]:
        for s in range(21 * 96):
            ts = start + dt.timedelta(minutes=15 * s)
            busy = ts.weekday() < 5 and 9 <= ts.hour < 17 and rng.random() < 0.9
            temp = round(19 + (2.5 if busy else 0) + rng.gauss(0, 0.2), 2)
            rows.append((room, ts, temp, 3, busy, 1 if busy else 0))
    slots = spark.createDataFrame(rows, "Location string, TimeSlotStart timestamp, TempAvg double, TempCnt long, Presence boolean, PresenceCnt long")
    split = int(dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    scored = fit_and_score_occupancy(slots, split).toPandas()
    assert len(scored) == 2 * 7 * 96
    accuracy = (scored.occupied == scored.predicted).mean()
    assert accuracy > 0.95, accuracy


def test_forecast_covers_every_room_hour(spark, sf001):
    pdf = models.temperature_forecast(spark, sf001).toPandas()
    n_rooms = tables.rooms(spark, sf001).count()
    assert len(pdf) == n_rooms * 24
    assert pdf.groupby("Location").size().eq(24).all()
    scored = pdf.dropna(subset=["forecast", "actual"])
    assert len(scored) > 0
    assert (scored.forecast - scored.actual).abs().mean() < 1.0


def test_occupancy_scores_only_held_out_days(spark, sf001):
    pdf = models.occupancy_prediction(spark, sf001).toPandas()
    assert len(pdf) > 0
    assert pdf.TimeSlotStart.min() >= dt.datetime(2024, 3, 21)
    assert pdf.probability.between(0, 1).all()
    assert (pdf.predicted == (pdf.probability > 0.5)).all()
