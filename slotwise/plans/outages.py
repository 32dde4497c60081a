"""Sensors that fail at the same moment, as behind one fuse or gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import SLOT_SECONDS, STEADY_FROM, STEADY_TO
from slotwise.functions.time import MICROS, floor_to, report_range
from slotwise.operators.common_groups import common_groups
from slotwise.operators.ingest import usable_readings
from slotwise.sources import tables

# Slots without any reading that make a failure, and how often a group has to
# fail together before it is no coincidence.
SILENT_SLOTS = 4
LEAST_TIMES = 3


def sensor_failures(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """``(sensor_id, failed_at)``: the first of ``SILENT_SLOTS`` slots or more
    without a reading of any channel, after a slot with one. All of these slots
    lie in the range."""
    step_us = SLOT_SECONDS * MICROS
    slot = (F.unix_micros(floor_to(F.col("ts"), step_us, start_us))).alias("slot")
    heard = usable_readings(readings, start_us, end_us).select("sensor_id", slot).distinct()
    again = F.lead("slot", 1, end_us + SILENT_SLOTS * step_us).over(Window.partitionBy("sensor_id").orderBy("slot"))
    last_silent = F.col("slot") + F.lit(SILENT_SLOTS * step_us)
    failed = heard.withColumn("again", again).where((F.col("again") > last_silent) & (last_silent < F.lit(end_us)))
    return failed.select("sensor_id", F.timestamp_micros(F.col("slot") + F.lit(step_us)).alias("failed_at"))


def failing_together(readings: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """``(sensors, size, times, first_at, last_at)``: groups of sensors that
    failed at the same slot ``LEAST_TIMES`` times or more, each as large as its
    common failures allow."""
    failures = sensor_failures(readings, *report_range(date_from, date_to))
    events = failures.select(F.col("sensor_id").alias("member"), F.col("failed_at").alias("at"))
    return common_groups(events, LEAST_TIMES).withColumnRenamed("members", "sensors")


def sensors_silent_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sensors that repeatedly failed at the same moment."""
    return failing_together(tables.steady_readings(spark, data_dir), STEADY_FROM, STEADY_TO)
