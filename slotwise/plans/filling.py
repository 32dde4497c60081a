"""Temperatures for the empty slots of the all-rooms slot report, for charts
and models that need a value in every slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.fill import carry_forward, interpolate_hundredths
from slotwise.plans.reports import slot_report_all_rooms


def forward_filled_slot_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's last known slot mean temperature carried forward through
    empty slots, with how many slots back it was measured. No limit on the
    distance; null before the room's first slot with a temperature."""
    report = slot_report_all_rooms(spark, data_dir)
    filled = carry_forward(report, "Location", "TimeSlotStart", F.col("TempAvg"), F.col("TempCnt") > 0)
    return filled.select("Location", "TimeSlotStart", F.col("carried").alias("temp"), F.col("age").alias("age_slots"))


def interpolated_temperatures(report: DataFrame) -> DataFrame:
    """``(Location, TimeSlotStart, temp, filled)``: a slot report's temperatures,
    with empty slots filled by straight-line interpolation between the nearest
    earlier and later slots with temperatures, rounded half away from zero to 2
    places; ``filled`` marks those."""
    has_t = F.col("TempCnt") > 0
    line = interpolate_hundredths(report, "Location", F.unix_seconds("TimeSlotStart"), F.col("TempAvg"), has_t)
    return line.select(
        "Location",
        "TimeSlotStart",
        F.when(has_t, F.col("TempAvg")).otherwise(F.col("interpolated")).alias("temp"),
        (~has_t & F.col("interpolated").isNotNull()).alias("filled"),
    )


def interpolated_slot_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot temperatures of each room without gaps between measured slots."""
    return interpolated_temperatures(slot_report_all_rooms(spark, data_dir))
