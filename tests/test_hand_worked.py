"""Small cases with results worked out by hand. All readings are made up for
the tests; some are deliberately corrupted."""

import glob
import os
import random
import tempfile

import pytest

from slotwise.functions.time import parse_instant
from slotwise.plans import analytics, audits, filling, ingest, maintenance, models, reports
from slotwise.plans.feed import reconcile_feed
from slotwise.plans.reports import slot_report
from slotwise.schemas import CHANNELS, READINGS
from slotwise.sources.slot_feed import feed_quarantine, scan_slot_feed
from slotwise.streaming import alerts, watermark
from pyspark.sql import functions as F

CATALOGUE = [
    ("S1", "100", "temperature", "Room 0"),
    ("S1", "300", "presence", "Room 0"),
    ("S2", "300", "presence", "Room 0"),
    ("U1", "100", "temperature", None),
    ("U2", "100", "temperature", None),
    ("U2", "300", "presence", None),
    ("S9", "100", "temperature", "Room 9"),
]


def readings(spark, rows):
    """Rows ``(sensor, channel, time, value)``, landed at their own time unless
    a fifth value says when."""
    full = [(s, c, t, v, "landing/a.csv", more[0] if more else t) for s, c, t, v, *more in rows]
    df = spark.createDataFrame(full, "sensor_id string, channel_id string, time_stamp string, value string, source_file string, received_at string")
    return df.withColumn("received_at", F.expr("cast(received_at || 'Z' as timestamp)")).select(*READINGS.fieldNames())


def folder(spark, rows, catalogue=CATALOGUE, rooms=("Room 0",)):
    path = tempfile.mkdtemp(prefix="tables-")
    readings(spark, rows).write.parquet(path + "/readings.parquet")
    spark.createDataFrame(catalogue, CHANNELS).write.parquet(path + "/channels.parquet")
    rooms = spark.createDataFrame([(r, "B", 1) for r in rooms], "location_id string, site string, floor int")
    rooms.write.parquet(path + "/rooms.parquet")
    return path


def test_extreme_and_long_temperatures(spark):
    rows = [
        ("S1", "100", "2024-03-04 00:01:00", "1e19"),
        ("S1", "100", "2024-03-04 00:16:00", "999999999999999999"),
        ("S1", "100", "2024-03-04 00:31:00", "68.12345678"),
        ("S1", "100", "2024-03-04 00:46:00", "1e400"),
    ]
    report = slot_report(readings(spark, rows), spark.createDataFrame(CATALOGUE, CHANNELS), locations=["Room 0"])
    found = [(r.TempMax, r.TempAvg, r.TempCnt) for r in report.orderBy("TimeSlotStart").limit(4).collect()]
    assert found[0] == (pytest.approx(1e19 / 1.8), pytest.approx(1e19 / 1.8), 1)
    assert found[1] == (pytest.approx(1e18 / 1.8), pytest.approx(1e18 / 1.8), 1)
    assert found[2:] == [(20.07, 20.07, 1), (None, None, 0)]
    path = folder(spark, rows)
    celsius = {r.ts.minute: r.celsius for r in ingest.typed_measurements(spark, path).collect()}
    assert celsius[31] == (68.12345678 - 32) / 1.8
    assert sorted(r.value for r in audits.temperature_faults(spark, path).collect()) == ["1e19", "999999999999999999"]


def test_all_digits_count_and_large_presences_occupy(spark):
    rows = [
        ("S1", "100", "2024-03-04 00:01:00", "68.0089999"),  # 20.0049999... degrees Celsius
        ("S1", "300", "2024-03-04 00:02:00", "1e19"),
        ("S2", "300", "2024-03-04 00:16:00", "3"),
    ]
    report = slot_report(readings(spark, rows), spark.createDataFrame(CATALOGUE, CHANNELS), locations=["Room 0"])
    first, second = report.orderBy("TimeSlotStart").limit(2).collect()
    assert (first.TempMin, first.TempMax, first.TempAvg) == (20.0, 20.0, 20.0)
    assert (first.Presence, first.PresenceCnt, second.PresenceCnt) == (True, 2**63 - 1, 3)


def test_channels_are_chosen_below_the_shuffle(spark):
    report = slot_report(readings(spark, [("S1", "100", "2024-03-04 00:01:00", "68")]), spark.createDataFrame(CATALOGUE, CHANNELS))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    shuffle = plan.index("RepartitionByExpression")
    assert "LeftSemi" in plan[shuffle:]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_with_a_line_end_are_not_times(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-03-01 10:00:00", "2024-03-01 10:00:00\n", "2024-03-01 10:00:00Z\n", "2024-03-01T10:00:00Z"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_instant(F.col("t"))).alias("u"))
        assert [r.u for r in df.collect()] == [1709287200000000, None, None, 1709287200000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


GOOD = '{"TimeSlotStart":"2024-03-04 00:00:00","Location":"Room 0","TempMin":"20.0","TempMax":"21.0","TempAvg":"20.5","TempCnt":2,"Presence":false,"PresenceCnt":0}'
BROKEN = [GOOD + " and more", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD.replace('"20.0"', "NaN"), GOOD[:-5], f"[{GOOD}]"]


def test_feed_lines_are_one_whole_object(spark):
    lines = [GOOD, *BROKEN, ""]
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert [(r.line_no, r.TempAvg) for r in scan_slot_feed(feed).collect()] == [(0, 20.5)]
    reasons = {r.line_no: r.reason for r in feed_quarantine(feed).collect()}
    assert reasons == {**{i: "not_json" for i in range(1, 8)}, 8: "empty"}


def test_extreme_readings_do_not_stop_later_steps(spark):
    rows = [
        ("S1", "100", "2024-03-04 00:01:00", "1e19"),
        ("S1", "100", "2024-03-04 00:16:00", "68"),
        ("S1", "100", "2024-03-04 00:46:00", "68"),
        ("S1", "300", "2024-03-04 00:47:00", "9e18"),
        ("S2", "300", "2024-03-04 00:48:00", "9e18"),
    ]
    path = folder(spark, rows)
    first = lambda query, order: query(spark, path).orderBy(order).first()
    hour = first(reports.hourly_report_query, "TimeSlotStart")
    assert (hour.TempAvg, hour.TempCnt, hour.PresenceCnt) == (pytest.approx(1e19 / 5.4), 3, 2**63 - 1)
    assert first(reports.hourly_report_once_rounding, "TimeSlotStart").TempAvg == pytest.approx(1e19 / 5.4)
    assert first(reports.daily_report_query, "TimeSlotStart").TempAvg == pytest.approx(1e19 / 5.4)
    assert first(analytics.exact_room_median_daily, "day").median == 20.0
    assert first(analytics.rolling_hour_temperature, "TimeSlotStart").rolling_avg == pytest.approx(1e19 / 1.8)
    assert first(analytics.site_daily_report, "day").TempMax == pytest.approx(1e19 / 1.8)
    filled = filling.interpolated_slot_temperature(spark, path).where("minute(TimeSlotStart) = 30").orderBy("TimeSlotStart").first()
    assert filled.temp == 20.0


def test_unlocated_sensors_are_not_in_one_room(spark):
    rows = [
        ("U1", "100", "2024-03-04 10:00:00", "68"),
        ("U2", "100", "2024-03-04 10:00:30", "90"),
        ("U2", "300", "2024-03-04 10:01:00", "1"),
        ("S1", "100", "2024-03-04 10:00:00", "68"),
        ("S1", "300", "2024-03-04 10:01:00", "1"),
    ]
    path = folder(spark, rows)
    found = {r.sensor_id: r.temp_c for r in analytics.asof_temperature_for_presence(spark, path).collect()}
    assert found == {"U2": None, "S1": 20.0}
    assert analytics.sensor_spread_per_slot(spark, path).count() == 0


def test_a_clock_that_runs_ahead_does_not_silence_a_room(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    batches = [
        [("S1", "300", "2037-01-01 00:00:00", "0", "2024-03-04 09:00:00"), ("S1", "300", "2024-03-04 10:00:00", "2")],
        [("S1", "300", "2024-03-04 11:00:00", "0"), ("S2", "300", "2024-03-04 10:30:00", "0")],
    ]
    channels = spark.createDataFrame(CATALOGUE, CHANNELS)
    for batch in batches:
        readings(spark, batch).write.mode("append").parquet(work + "/landing")
        alerts.presence_alerts_stream(spark, work + "/landing", channels, work + "/state", work + "/alerts", work + "/checkpoint")
    found = sorted((r.ts.strftime("%H:%M"), r.state) for r in alerts.read_alerts(spark, work + "/alerts").collect())
    assert found == [("10:00", "occupied"), ("11:00", "empty")]


def test_alerts_agree_with_a_plain_replay(spark):
    """Made-up readings of four sensors, some of them late, in batches of one file."""
    source = random.Random(3)
    work = tempfile.mkdtemp(prefix="alerts-")
    catalogue = [(f"P{i}", "300", "presence", f"Room {i % 2}") for i in range(4)]
    minutes = sorted(source.sample(range(600), 240), key=lambda m: m + source.randrange(60))
    batches = [[(f"P{source.randrange(4)}", m, source.choice([0, 0, 1, 5])) for m in minutes[40 * i : 40 * i + 40]] for i in range(6)]
    expected, latest = [], {}
    for batch in batches:
        landed = [(s, "300", f"2024-03-04 {m // 60:02d}:{m % 60:02d}:00", str(n), "2024-03-05 00:00:00") for s, m, n in batch]
        readings(spark, landed).coalesce(1).write.mode("append").parquet(work + "/landing")
        alerts.presence_alerts_stream(
            spark, work + "/landing", spark.createDataFrame(catalogue, CHANNELS), work + "/state", work + "/alerts", work + "/checkpoint"
        )
        for sensor, minute, count in sorted(batch, key=lambda row: row[1]):
            room = int(sensor[1]) % 2
            occupied = lambda: any(n > 0 for s, (_, n) in latest.items() if int(s[1]) % 2 == room)
            before = occupied()
            if minute > latest.get(sensor, (-1, 0))[0]:
                latest[sensor] = (minute, count)
            if occupied() != before:
                expected.append((f"Room {room}", minute, sensor, "empty" if before else "occupied", count))
    found = [(r.Location, r.ts.hour * 60 + r.ts.minute, *r[2:]) for r in alerts.read_alerts(spark, work + "/alerts").collect()]
    assert sorted(found) == sorted(expected) and len(expected) > 20


def test_watermark_closes_slots(spark):
    work = tempfile.mkdtemp(prefix="watermark-")
    batches = [
        [("S1", "100", "2024-03-04 10:00:00", "68"), ("S1", "100", "2024-03-04 10:05:00", "86"), ("S1", "300", "2024-03-04 10:06:00", "3")],
        [("S1", "100", "2024-03-04 14:00:00", "68"), ("S1", "100", "2037-01-01 00:00:00", "70", "2024-03-04 14:00:30")],
        [("S1", "100", "2024-03-04 10:07:00", "50", "2024-03-04 14:01:00")],
    ]
    channels = spark.createDataFrame(CATALOGUE, CHANNELS)
    for batch in batches:
        readings(spark, batch).write.mode("append").parquet(work + "/landing")
        watermark.watermark_slot_stats_stream(spark, work + "/landing", channels, work + "/stats", work + "/left-out", work + "/checkpoint")
    assert [r.value for r in spark.read.parquet(work + "/left-out").collect()] == ["70"]
    rows = spark.read.parquet(work + "/stats").collect()
    assert [(r.TempMin, r.TempMax, r.TempAvg, r.TempCnt, r.PresenceCnt) for r in rows] == [(20.0, 30.0, 25.0, 2, 3)]


def test_a_rerun_day_leaves_the_other_days_files(spark):
    path = folder(spark, [("S1", "100", f"2024-03-0{d} 10:00:00", "68") for d in (4, 5)])
    work = tempfile.mkdtemp(prefix="backfill-")
    tables = [spark.read.parquet(f"{path}/{name}.parquet") for name in ("readings", "channels", "rooms")]
    ingest.write_typed_readings(tables[0], work + "/typed", work + "/quarantine")
    run = lambda day: maintenance.backfill_days(work + "/typed", tables[1], tables[2], [day], work + "/report")
    files = lambda day: {f: os.path.getmtime(f) for f in glob.glob(f"{work}/report/day={day}/*.parquet")}
    run("2024-03-05")
    run("2024-03-04")
    before = files("2024-03-05")
    run("2024-03-04")
    assert files("2024-03-05") == before != {}
    assert maintenance.read_report_table(spark, work + "/report").where("TempCnt = 1").count() == 2


def test_no_readings_at_all(spark):
    path = folder(spark, [])
    assert ingest.ingest_readings(spark, path).count() == 0
    assert maintenance.slot_report_daily_backfill(spark, path).where("TempCnt > 0").count() == 0


def test_battery_line_reaches_twenty_percent(spark):
    catalogue = [(s, "200", "battery", None) for s in ("falling", "low", "steady", "single")]
    rows = [
        ("falling", "200", "2024-03-11 00:00:00", "82"),
        ("falling", "200", "2024-03-21 00:00:00", " 62 "),
        ("falling", "200", "2024-03-22 00:00:00", "101"),  # no charge
        ("low", "200", "2024-03-02 00:00:00", "30"),
        ("low", "200", "2024-03-12 00:00:00", "10"),
        ("steady", "200", "2024-03-02 00:00:00", "50"),
        ("steady", "200", "2024-03-12 00:00:00", "50"),
        ("single", "200", "2024-03-02 00:00:00", "50"),
    ]
    found = {r.sensor_id: tuple(r[3:]) for r in audits.battery_forecast(spark, folder(spark, rows, catalogue)).collect()}
    # 62 % on 21 March less 2 % a day is 40 % on 1 April, ten days before 20 %
    assert found["falling"] == (2, pytest.approx(-2), pytest.approx(10))
    assert found["low"] == (2, pytest.approx(-2), pytest.approx(-25))
    assert found["steady"] == (2, 0, None)
    assert set(found) == {"falling", "low", "steady"}


def test_every_reading_has_one_fate(spark):
    rows = [
        ("S1", "100", "2024-03-04 00:01:00", "68"),
        ("S1", "100", "2024-03-04T00:01:00", "69"),
        ("S1", "100", "2024-03-04 00:02:00", "n/a"),
        ("S1", "100", "2024-03-01 00:02:00", "n/a"),
        ("S1", "100", None, "68"),
        ("S1", "100", "", "68"),
        ("S9", "100", "2024-03-04 00:01:00", "68"),
        ("U1", "100", "2024-03-04 00:01:00", "68"),
        ("X", "100", "2024-03-04 00:01:00", "68"),
        (None, "100", "2024-03-04 00:01:00", "68"),
        (None, None, "2024-03-04 00:01:00", "68"),
    ]
    landed = [(*row, "2024-03-04 01:00:00") for row in rows]
    found = {tuple(r) for r in audits.reading_fates(spark, folder(spark, landed)).collect()}
    assert found == {
        ("S1", "100", "counted", 1),
        ("S1", "100", "repeat", 1),
        ("S1", "100", "bad_value", 1),
        ("S1", "100", "out_of_range", 1),
        ("S1", "100", "bad_time", 2),
        ("S9", "100", "other_location", 1),
        ("U1", "100", "other_location", 1),
        ("X", "100", "not_catalogued", 1),
        (None, "100", "no_sensor", 1),
        (None, None, "no_sensor", 1),
    }


def test_feed_against_report(spark):
    values = "TempMin double, TempMax double, TempAvg double, TempCnt long, Presence boolean, PresenceCnt long"
    report = slot_report(readings(spark, [("S1", "100", "2024-03-04 00:01:00", "68")]), spark.createDataFrame(CATALOGUE, CHANNELS))
    nothing = (None, None, None, 0, False, 0)
    feed = [
        ("a", 1, "2024-03-04 00:00:00", "Room 0", 20.0, 20.0, 20.5, 1, False, 0),
        ("a", 2, "2024-03-04 00:15:00", "Room 0", float("nan"), *nothing[1:]),
        ("a", 3, "2024-03-04 00:15:00", "Room 0", *nothing),
        ("a", 4, "2024-02-04 00:15:00", "Room 0", *nothing),
        ("a", 5, "2024-03-04 00:15:00", "Room 8", *nothing),
    ]
    rows = spark.createDataFrame(feed, f"file_name string, line_no long, time string, Location string, {values}")
    rows = rows.withColumn("TimeSlotStart", F.expr("cast(time || 'Z' as timestamp)"))
    found = {tuple(r) for r in reconcile_feed(rows, report).collect()}
    assert found == {("a", "Room 0", 4, 1, 1, 94, 0.5), ("a", "Room 8", 1, 1, 0, 0, None)}


def test_calibration_offsets_compare_with_the_others(spark):
    catalogue = [(s, "100", "temperature", "Room 5") for s in "ABC"] + [("D", "100", "temperature", None), ("E", "100", "temperature", None)]
    rows = [(s, "100", f"2024-03-04 0{hour}:01:00", str(50 + 10 * hour + warm)) for hour in range(3) for s, warm in zip("ABCDE", (1.8, 0, 0, 9, 0))]
    rows.append(("A", "100", "2024-03-05 00:01:00", "90"))  # alone in its slot
    found = {tuple(r) for r in analytics.sensor_calibration_offsets(spark, folder(spark, rows, catalogue)).collect()}
    assert found == {("A", "Room 5", 3, 1.0), ("B", "Room 5", 3, -0.5), ("C", "Room 5", 3, -0.5)}


def test_own_catalogue_lines_do_not_inform_a_sensors_room(spark):
    """Two rooms at 10 and 30 degrees; moving a sensor in the catalogue leaves
    the room that its readings point to."""
    places = {f"T{i}": i % 2 for i in range(12)}
    rows = [(s, "100", f"2024-03-04 0{hour}:01:00", str(50 + 36 * warm)) for hour in range(4) for s, warm in places.items()]
    catalogue = [(s, "100", "temperature", f"Room {warm}") for s, warm in places.items()]
    rooms = ("Room 0", "Room 1")
    before = {r.sensor_id: r for r in models.sensor_room_inference_scored(spark, folder(spark, rows, catalogue, rooms)).collect()}
    assert len(before) == 12 and all(r.correct and r.accuracy == 1 for r in before.values())
    catalogue[0] = ("T0", "100", "temperature", "Room 1")
    after = {r.sensor_id: r for r in models.sensor_room_inference_scored(spark, folder(spark, rows, catalogue, rooms)).collect()}
    assert after["T0"].inferred_location == "Room 0" and not after["T0"].correct
