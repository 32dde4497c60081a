"""Queries over the reports of very many rooms. The readings are made up for the
test."""

import datetime as dt
import re

import pytest

from slotwise.operators import grid, slots
from slotwise.plans import analytics, filling, models, patterns, reports
from slotwise.schemas import CHANNELS, READINGS


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    at = str(tmp_path_factory.mktemp("rooms"))
    received = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    days = ("2024-03-05", "2024-04-01")
    rows = [("S1", "100", f"{day} 10:{minute}:00", "70", "f", received) for day in days for minute in range(10, 20)]
    for name in ("readings", "steady_readings"):
        spark.createDataFrame(rows, READINGS).write.parquet(f"{at}/{name}.parquet")
    spark.createDataFrame([("S1", "100", "temperature", "Room 0")], CHANNELS).write.parquet(f"{at}/channels.parquet")
    rooms = spark.createDataFrame([("Room 0", "Building 0", 1)], "location_id string, site string, floor int")
    rooms.write.parquet(f"{at}/rooms.parquet")
    return at


def sent_whole(df, capsys) -> list[str]:
    """The steps of the plan whose rows are gathered and sent to every task."""
    capsys.readouterr()
    df.explain()
    found, above = [], None
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if above is not None and depth > above:
            found.append(line.strip(" :+-"))
        else:
            above = depth if "BroadcastExchange" in line else None
    return found


@pytest.mark.parametrize(
    "query",
    [
        analytics.presence_sessions,
        analytics.temp_presence_correlation,
        analytics.comfort_violations,
        analytics.room_temperature_anomalies,
        patterns.room_temperature_change_points,
        models.sensor_room_inference,
    ],
)
def test_slots_of_all_rooms_are_never_gathered(spark, tables_dir, capsys, query):
    steps = sent_whole(query(spark, tables_dir), capsys)
    assert steps and not [s for s in steps if s.startswith("Generate explode")]


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_report_query,
        reports.slot_report_all_rooms,
        filling.forward_filled_slot_temperature,
        filling.interpolated_slot_temperature,
        analytics.rolling_hour_temperature,
        analytics.top_warm_rooms_daily,
        analytics.occupancy_hours,
        analytics.occupancy_week_profile,
        patterns.similar_room_days,
    ],
)
def test_reports_deal_long_tables_over_more_tasks(spark, tables_dir, monkeypatch, capsys, query):
    monkeypatch.setattr(slots, "TASK_READINGS", 1)
    capsys.readouterr()
    query(spark, tables_dir).explain()
    assert capsys.readouterr().out.count(", 20), REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize(
    "query",
    [
        filling.interpolated_slot_temperature,
        filling.forward_filled_slot_temperature,
        analytics.rolling_hour_temperature,
        reports.daily_report_query,
        analytics.occupancy_hours,
        analytics.occupancy_week_profile,
        patterns.similar_room_days,
    ],
)
def test_many_rooms_are_dealt_over_more_tasks(spark, tables_dir, monkeypatch, capsys, query):
    usual = sorted(map(str, query(spark, tables_dir).collect()))
    monkeypatch.setattr(grid, "TASK_SLOTS", 100)
    dealt = query(spark, tables_dir)
    capsys.readouterr()
    dealt.explain()
    last_shuffle = re.search(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    assert int(last_shuffle[1]) > 20
    assert sorted(map(str, dealt.collect())) == usual


@pytest.mark.parametrize("infer, tasks", [(models.infer_sensor_rooms, 23), (models.infer_held_out_rooms, 230)])
def test_slots_with_many_rooms_to_vote_for_are_dealt_over_more_tasks(spark, tables_dir, monkeypatch, capsys, infer, tasks):
    monkeypatch.setattr(grid, "TASK_SLOTS", 100)
    readings, channels, rooms = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("readings", "channels", "rooms"))
    capsys.readouterr()
    infer(readings, channels, rooms).explain()
    assert re.search(rf"hashpartitioning\(slot#\d+L?, {tasks}\), REPARTITION_BY_NUM", capsys.readouterr().out)
