"""Streams over small landing folders, stopped and restarted part-way. The
readings are made up for the tests."""

import tempfile

import pytest

from slotwise.operators.ingest import ingest_readings, quarantine_readings
from slotwise.schemas import CHANNELS, READINGS
from slotwise.sources import tables
from slotwise.streaming import ingest, late, slot_report, watermark
from slotwise.streaming.common import reading_stream
from tests.oracle import spark_rows

BATCHES = [
    [
        ("S1", "100", "2024-03-04 00:00:00", "68", "landing/a.csv", "2024-03-04 00:00:05"),
        ("S1", "100", "2024-03-04T00:00:00", "70", "landing/a.csv", "2024-03-04 00:00:06"),
        ("S1", "300", "2024-03-04 00:01:00", "1", "landing/a.csv", "2024-03-04 00:01:02"),
        (None, "100", "2024-03-04 00:02:00", "68", "landing/a.csv", "2024-03-04 00:02:02"),
        ("S1", "100", "not-a-time", "68", "landing/a.csv", "2024-03-04 00:02:03"),
    ],
    [
        ("S1", "100", "2024-03-04 00:00:00Z", " 69 ", "landing/b.retry.csv", "2024-03-04 03:00:00"),
        ("S2", "100", "2024-03-04 00:20:00", "71.6", "landing/b.csv", "2024-03-04 00:20:01"),
        ("S1", "100", "2024-03-05 10:00:00", "--", "landing/b.csv", "2024-03-05 10:00:01"),
    ],
    [
        ("S1", "100", "2024-03-05 10:00:00", "60", "landing/c.csv", "2024-03-07 10:00:00"),
        ("S1", "300", "2024-03-04 00:01:00", "0", "landing/c.csv", "2024-03-04 00:01:30"),
    ],
]

CAT = [("S1", "100", "temperature", "Room 0"), ("S1", "300", "presence", "Room 0"), ("S2", "100", "temperature", "Room 0")]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "sensor_id string, channel_id string, time_stamp string, value string, source_file string, received_at string")
    return df.selectExpr(*READINGS.fieldNames()[:5], "cast(received_at || 'Z' as timestamp) as received_at")


def _land(spark, folder, batch):
    _frame(spark, batch).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def test_ingest_survives_restarts(spark, work):
    for i, batch in enumerate(BATCHES):
        _land(spark, work + "/landing", batch)
        ingest.ingest_stream(spark, work + "/landing", work + "/table", work + "/quarantine", work + "/ckpt", max_files_per_trigger=1)
        if i == 1:
            ingest.ingest_stream(spark, work + "/landing", work + "/table", work + "/quarantine", work + "/ckpt")
    everything = _frame(spark, [r for b in BATCHES for r in b])
    assert spark_rows(ingest.read_reading_table(spark, work + "/table")) == spark_rows(ingest_readings(everything))
    assert spark_rows(ingest.read_quarantine(spark, work + "/quarantine").select(*READINGS.fieldNames(), "reason")) == spark_rows(
        quarantine_readings(everything)
    )


def test_late_readings_once_per_row(spark, work):
    for batch in BATCHES:
        _land(spark, work + "/landing", batch)
        late.late_readings_stream(spark, work + "/landing", work + "/late", work + "/ckpt", max_files_per_trigger=1)
    everything = _frame(spark, [r for b in BATCHES for r in b])
    got = spark_rows(spark.read.parquet(work + "/late"))
    assert got == spark_rows(late.late_readings(everything))
    assert len(got[1]) == 2


def test_slot_report_stream_matches_batch(spark, work):
    channels = spark.createDataFrame(CAT, CHANNELS)
    rooms = spark.createDataFrame([("Room 0", "B", 1)], "location_id string, site string, floor int")
    for batch in BATCHES:
        _land(spark, work + "/landing", batch)
        slot_report.slot_report_stream(spark, work + "/landing", channels, rooms, work + "/state", work + "/report", work + "/ckpt")
    got = slot_report.read_stream_report(spark, work + "/report")
    rows = {(r.TimeSlotStart.strftime("%d %H:%M"), r.Location): (r.TempAvg, r.TempCnt, r.PresenceCnt) for r in got.collect()}
    # The late " 69 " is the least text of its key, so it replaces 68; "--"
    # is smaller than "60" and counts nowhere, yet its slot keeps no stale row.
    assert rows == {("04 00:00", "Room 0"): (20.56, 1, 0), ("04 00:15", "Room 0"): (22.0, 1, 0)}


def test_only_readings_that_count_are_remembered_to_find_repeats(spark, sf0001, tmp_path, capsys):
    stats = watermark.windowed_stats(reading_stream(spark, str(tmp_path)), tables.channels(spark, sf0001))
    capsys.readouterr()
    stats.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("StreamingDeduplicateWithinWatermark") < plan.index("Join")
