"""Edge cases of cleaning, time handling and report shape. Rows are made up
for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from slotwise.operators.ingest import ingest_channels, ingest_readings
from slotwise.plans.reports import hourly_report, slot_report
from slotwise.schemas import CHANNELS, READINGS_CSV

CAT = [
    ("S1", "100", "temperature", "Room 0"),
    ("S1", "300", "presence", "Room 0"),
    ("S2", "300", "presence", "Room 0"),
]


def _channels(spark, rows=CAT):
    return spark.createDataFrame(rows, CHANNELS)


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_CSV)


def test_no_readings_gives_full_empty_grid(spark):
    rep = slot_report(_readings(spark, []), _channels(spark), "2018-03-21", "2018-03-22")
    rows = rep.collect()
    assert len(rows) == 288
    assert all(r.TempCnt == 0 and r.PresenceCnt == 0 and r.Presence is False and r.TempAvg is None for r in rows)


def test_no_channels_gives_full_empty_grid(spark):
    rep = slot_report(_readings(spark, [("S1", "100", "2018-03-21 00:00:00", "68")]), _channels(spark, []), "2018-03-21", "2018-03-22")
    assert rep.where("TempCnt > 0").count() == 0 and rep.count() == 288


def test_conflicting_duplicates_keep_least_text_under_any_partitioning(spark):
    rows = [("S1", "100", "2018-03-21 00:00:00", v) for v in ["70", "68", "69", None, " 71"]] * 3
    base = _readings(spark, rows)
    results = {
        tuple(r) for n in (1, 3, 7) for r in ingest_readings(base.repartition(n)).select("sensor_id", "channel_id", "value").collect()
    }
    assert results == {("S1", "100", " 71")}


def test_type_filter_runs_before_channel_choice(spark):
    ch = _channels(spark, [("S1", "100", "humidity", "Room 0"), ("S1", "100", "temperature", "Room 0")])
    assert [tuple(r) for r in ingest_channels(ch).collect()] == [("S1", "100", "temperature", "Room 0")]


def test_presence_one_and_minus_one_cancel(spark):
    rows = [("S1", "300", "2018-03-21 00:01:00", "1"), ("S2", "300", "2018-03-21 00:02:00", "-1")]
    r = slot_report(_readings(spark, rows), _channels(spark), "2018-03-21", "2018-03-22").where("TimeSlotStart = '2018-03-21 00:00:00' AND Location = 'Room 0'").first()
    assert (r.PresenceCnt, r.Presence) == (0, False)


def test_non_finite_temperatures_do_not_count(spark):
    rows = [("S1", "100", f"2018-03-21 00:0{i}:00", v) for i, v in enumerate(["NaN", "Infinity", "-Infinity", "1e400", "68"])]
    r = slot_report(_readings(spark, rows), _channels(spark), "2018-03-21", "2018-03-22").where("TempCnt > 0").first()
    assert (r.TempCnt, r.TempAvg) == (1, 20.0)


def _slots_per_day(spark, tz, day, next_day):
    rows = [("S1", "100", "2018-01-01 00:00:00", "68")]
    rep = slot_report(_readings(spark, rows), _channels(spark), day, next_day, locations=["Room 0"], tz=tz)
    return rep.count(), hourly_report(rep, tz=tz).count()


def test_clock_changes_in_berlin(spark):
    assert _slots_per_day(spark, "Europe/Berlin", "2018-03-25", "2018-03-26") == (92, 23)
    assert _slots_per_day(spark, "Europe/Berlin", "2018-10-28", "2018-10-29") == (100, 25)


def test_half_hour_zone_hours(spark):
    rows = [("S1", "100", "2018-03-21T10:15:00+05:30", "68")]
    rep = slot_report(_readings(spark, rows), _channels(spark), "2018-03-21", "2018-03-22", locations=["Room 0"], tz="Asia/Kolkata")
    h = hourly_report(rep, tz="Asia/Kolkata").where("TempCnt > 0").first()
    local = h.TimeSlotStart.replace(tzinfo=dt.timezone.utc).astimezone(dt.timezone(dt.timedelta(hours=5, minutes=30)))
    assert (local.hour, local.minute) == (10, 0)


def test_locations_from_a_dataframe_skip_nulls(spark):
    locs = spark.createDataFrame([("Room 0",), (None,), ("Room 0",)], "location_id string")
    rep = slot_report(_readings(spark, []), _channels(spark), "2018-03-21", "2018-03-22", locations=locs)
    assert rep.select("Location").distinct().collect() == [("Room 0",)]
    assert rep.where(F.col("Location").isNull()).count() == 0
