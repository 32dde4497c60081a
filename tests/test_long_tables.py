"""Long reading tables are dealt over more tasks. The readings are made up for the
test."""

import re

import pytest
from pyspark.sql import functions as F

from slotwise.functions.time import utc_date
from slotwise.operators import slots
from slotwise.operators.ingest import dedup_readings, usable_readings
from slotwise.plans import reports
from slotwise.schemas import CHANNELS, READINGS_CSV


@pytest.mark.parametrize("report", [reports.slot_report, reports.sparse_slot_stats])
def test_tasks_grow_with_the_readings(spark, monkeypatch, capsys, report):
    rows = [("S1", "100", f"2024-03-05 {i // 60:02d}:{i % 60:02d}:00", str(60 + i % 9)) for i in range(230)]
    readings = spark.createDataFrame(rows, READINGS_CSV)
    channels = spark.createDataFrame([("S1", "100", "temperature", "Room 0")], CHANNELS)
    usual = report(readings, channels, "2024-03-05", "2024-03-06").collect()
    monkeypatch.setattr(slots, "TASK_READINGS", 10)
    dealt = report(readings, channels, "2024-03-05", "2024-03-06")
    capsys.readouterr()
    dealt.explain()
    assert capsys.readouterr().out.count(", 23), REPARTITION_BY_NUM") == 2
    assert sorted(map(str, dealt.collect())) == sorted(map(str, usual))


def test_readings_come_sorted_by_the_day_they_are_stored_under(spark, capsys):
    rows = spark.createDataFrame([("S1", "100", "2024-03-05 10:00:00", "70")], READINGS_CSV)
    by_day = dedup_readings(usable_readings(rows).withColumn("day", utc_date(F.col("ts"))), ["day"])
    capsys.readouterr()
    by_day.explain()
    sorts = re.findall(r"Sort \[(\w+)#", capsys.readouterr().out)
    assert sorts and set(sorts) == {"day"}


def test_the_form_of_a_time_is_checked_once(spark, capsys):
    rows = spark.createDataFrame([("S1", "100", "2024-03-05 10:00:00", "70"), ("S1", "100", "2024-3-5", "70")], READINGS_CSV)
    usable = usable_readings(rows)
    capsys.readouterr()
    usable.explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
    assert usable.count() == 1
