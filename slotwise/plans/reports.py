"""The slot report and the reports rolled up from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import REPORT_FROM, REPORT_TO, SLOT_SECONDS
from slotwise.functions.time import local_hour, report_range, utc_day_start, utc_hour
from slotwise.operators.grid import gap_fill, location_domain, room_tasks, slot_grid
from slotwise.operators.ingest import ingest_channels
from slotwise.operators.rollup import rollup
from slotwise.operators.slots import channel_slot_partials, measured_channels, slot_stats, tasks_for
from slotwise.sources import tables


def slot_report(
    readings: DataFrame,
    channels: DataFrame,
    date_from: str = REPORT_FROM,
    date_to: str = REPORT_TO,
    locations: Iterable[str] | DataFrame | None = None,
    tz: str = "UTC",
    step_s: int = SLOT_SECONDS,
    by_room: bool = False,
) -> DataFrame:
    """Dense slot report: one row per slot of ``[date_from, date_to)`` (local
    midnights in ``tz``) and listed location, empty slots included.

    Temperatures are Celsius minimum, maximum and exact mean, each rounded half
    away from zero to 2 places, with their count; presence is the sum of the
    presence counts and whether it is positive.

    ``by_room`` deals a report of many rooms out by room, for steps that take a
    room's slots together.
    """
    start_us, end_us = report_range(date_from, date_to, tz)
    spark = readings.sparkSession
    domain = location_domain(spark, locations)
    wanted = measured_channels(ingest_channels(channels), domain)
    tasks = tasks_for(readings)
    stats = slot_stats(channel_slot_partials(readings, start_us, end_us, step_s, channels=wanted, tasks=tasks), wanted, tasks=tasks)
    report = gap_fill(slot_grid(domain, start_us, end_us, step_s), stats.drop("PresenceN"))
    dealt = room_tasks(domain, start_us, end_us, step_s) if by_room else None
    return report.repartition(dealt, "Location") if dealt else report


def sparse_slot_stats(
    readings: DataFrame, channels: DataFrame, date_from: str = REPORT_FROM, date_to: str = REPORT_TO, step_s: int = SLOT_SECONDS
) -> DataFrame:
    """Slot statistics for every catalogued location, keeping only slots that
    received a temperature or presence reading."""
    start_us, end_us = report_range(date_from, date_to)
    wanted = measured_channels(ingest_channels(channels))
    tasks = tasks_for(readings)
    stats = slot_stats(channel_slot_partials(readings, start_us, end_us, step_s, channels=wanted, tasks=tasks), wanted, tasks=tasks)
    kept = stats.where(F.col("Location").isNotNull() & ((F.col("TempCnt") > 0) | (F.col("PresenceN") > 0)))
    return kept.select(
        "TimeSlotStart", "Location", "TempMin", "TempMax", "TempAvg", "TempCnt", (F.col("PresenceCnt") > 0).alias("Presence"), "PresenceCnt"
    )


def hourly_report(slot_rows: DataFrame, rounding: str = "stepwise", tz: str | None = None) -> DataFrame:
    """One row per hour and location, rolled up from slot report rows: UTC
    hours, or the wall-clock hours of ``tz``."""
    return rollup(slot_rows, utc_hour if tz is None else local_hour(tz), rounding)


def daily_report(slot_rows: DataFrame) -> DataFrame:
    """One row per UTC day and location, with the once-rounded mean."""
    return rollup(slot_rows, utc_day_start, "once")


# Queries over a folder of tables.


def slot_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot report of the standard range for the three classic rooms."""
    return slot_report(tables.readings(spark, data_dir), tables.channels(spark, data_dir))


def slot_report_all_rooms(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Slot report over every room of the room list."""
    return slot_report(
        tables.readings(spark, data_dir), tables.channels(spark, data_dir), date_from, date_to, tables.rooms(spark, data_dir), by_room=True
    )


def slot_report_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot report whose days follow the Europe/Berlin wall clock, across the
    spring clock change of 2024-03-31 (a day of 92 slots)."""
    return slot_report(
        tables.readings(spark, data_dir), tables.channels(spark, data_dir), "2024-03-30", "2024-04-01", tz="Europe/Berlin"
    )


def hourly_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report with the historical stepwise-rounded mean."""
    return hourly_report(slot_report_query(spark, data_dir))


def hourly_report_once_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report whose mean is rounded once, independent of merge order."""
    return hourly_report(slot_report_query(spark, data_dir), rounding="once")


def daily_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report per room of the room list."""
    return daily_report(slot_report_all_rooms(spark, data_dir))


def sparse_slot_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot statistics of every catalogued location, only slots with data."""
    return sparse_slot_stats(tables.readings(spark, data_dir), tables.channels(spark, data_dir))
