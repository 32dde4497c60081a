"""Patterns in four weeks of room temperatures and presences: lasting changes,
daily cycles, similar days, and when rooms were really occupied.

Each room's slots are one series. Spark makes the series from the readings and
deals the rooms out; a series has one value for each slot of the range, however
many readings there are, so any room fits into a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, SLOT_SECONDS, STEADY_FROM, STEADY_TO, ensure_checkpoint_dir
from slotwise.functions.time import DAY_US, MICROS, floor_to, report_range, utc_date
from slotwise.operators.change_points import best_cuts
from slotwise.operators.grid import location_domain, room_tasks
from slotwise.operators.hidden_states import fit_states, with_state_chances
from slotwise.operators.ingest import dedup_readings, ingest_channels, usable_readings
from slotwise.operators.measures import typed_measurements
from slotwise.operators.seasonal import SeasonalParts
from slotwise.operators.similar_days import most_similar
from slotwise.operators.slots import measured_channels
from slotwise.plans.filling import interpolated_temperatures
from slotwise.plans.reports import slot_report
from slotwise.sources import tables

SLOTS_A_DAY = 86400 // SLOT_SECONDS

# Degrees at which deviations from the usual temperature are cut off, so that a
# faulty reading makes no level, and the squared degrees a change must save.
MOST_DEVIATION = 10.0
CHANGE_PRICE = 200.0

# Slots over which the daily cycle, the trend and the slow part are smoothed.
# The cycle's span counts days.
SEASON_SPAN = 7
TREND_SPAN = 185
LOW_SPAN = 97

# Slots by which one day may run ahead of another.
SHIFT = 4


def by_room(slots: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rooms dealt over all tasks, or as many as ``tasks`` if that is given.
    They are few bytes, but much work."""
    return slots.repartition(tasks or int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions")), "Location")


def steady_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot report of every room over the four weeks."""
    readings, channels = tables.steady_readings(spark, data_dir), tables.channels(spark, data_dir)
    return slot_report(readings, channels, STEADY_FROM, STEADY_TO, tables.rooms(spark, data_dir), by_room=True)


def steady_tasks(spark: SparkSession, data_dir: str) -> int | None:
    """Over how many tasks to deal the rooms of that report, see ``room_tasks``."""
    return room_tasks(location_domain(spark, tables.rooms(spark, data_dir)), *report_range(STEADY_FROM, STEADY_TO), SLOT_SECONDS)


def _level_changes(slots: pd.DataFrame) -> pd.DataFrame:
    slots = slots.sort_values("TimeSlotStart", ignore_index=True)
    usual = slots.groupby("time_of_day")["TempAvg"].transform("median")
    deviation = (slots["TempAvg"] - usual).clip(-MOST_DEVIATION, MOST_DEVIATION).to_numpy()
    cuts = best_cuts(deviation, CHANGE_PRICE)
    levels = [part.mean() for part in np.split(deviation, cuts)]
    return pd.DataFrame(
        {
            "Location": slots["Location"].iloc[cuts].to_numpy(),
            "changed_at": slots["TimeSlotStart"].iloc[cuts].to_numpy(),
            "level_before": levels[:-1],
            "level_after": levels[1:],
        }
    )


def level_changes(report: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(Location, changed_at, level_before, level_after)``: when a room's
    temperature changed its level for good.

    Levels are mean deviations from the room's median at that time of day, so a
    room that is warmer every afternoon has none. Rooms without a change have no
    row, slots without temperatures are passed over."""
    day_part = F.pmod(F.unix_micros("TimeSlotStart"), F.lit(DAY_US)).alias("time_of_day")
    slots = report.where("TempCnt > 0").select("Location", "TimeSlotStart", "TempAvg", day_part)
    schema = "Location string, changed_at timestamp, level_before double, level_after double"
    return by_room(slots, tasks).groupBy("Location").applyInPandas(_level_changes, schema)


def _seasonal_parts(slots: pd.DataFrame) -> pd.DataFrame:
    slots = slots.sort_values("TimeSlotStart", ignore_index=True)
    if len(slots) < 2 * SLOTS_A_DAY:
        return slots.iloc[:0].assign(trend=0.0, daily=0.0, remainder=0.0)
    temp = slots["temp"].to_numpy()
    parts = SeasonalParts(len(temp), SLOTS_A_DAY, SEASON_SPAN, TREND_SPAN, LOW_SPAN)
    trend, daily = parts.split(temp, rounds=16, passes=2)
    return slots.assign(trend=trend, daily=daily, remainder=temp - trend - daily)


def seasonal_parts(temperatures: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(Location, TimeSlotStart, temp, trend, daily, remainder)``: each room's
    temperature as the sum of three parts. Rooms with less than two days of
    temperatures have no rows."""
    slots = temperatures.where("temp is not null").select("Location", "TimeSlotStart", "temp")
    schema = "Location string, TimeSlotStart timestamp, temp double, trend double, daily double, remainder double"
    return by_room(slots, tasks).groupBy("Location").applyInPandas(_seasonal_parts, schema)


def _similar_days(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    # whole hundredths, so that sums are exact
    courses = np.rint(np.stack(days["temps"].to_numpy()) * 100)
    found = [most_similar(courses[i], courses[:i], SHIFT) for i in range(1, len(days))]
    return pd.DataFrame(
        {
            "Location": days["Location"].iloc[1:].to_numpy(),
            "day": days["day"].iloc[1:].to_numpy(),
            "similar_day": days["day"].iloc[[row for row, _ in found]].to_numpy(),
            "distance": [distance / 100 for _, distance in found],
        }
    )


def similar_days(temperatures: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(Location, day, similar_day, distance)``: for each day of a room the
    earlier one whose temperature took the most similar course, the latest of
    several. Days with a slot without temperature take no part."""
    course = F.sort_array(F.collect_list(F.struct("TimeSlotStart", "temp")))
    days = (
        temperatures.where("temp is not null")
        .groupBy("Location", utc_date(F.col("TimeSlotStart")).alias("day"))
        .agg(course.alias("course"))
        .where(F.size("course") == SLOTS_A_DAY)
        .select("Location", "day", F.col("course.temp").alias("temps"))
    )
    return by_room(days, tasks).groupBy("Location").applyInPandas(
        _similar_days, "Location string, day date, similar_day date, distance double"
    )


def occupancy_states(presences: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """``(Location, TimeSlotStart, seen, p_occupied, log_likelihood)`` for every
    slot of each room in ``presences`` (``Location, ts, presence``).

    ``seen`` tells whether any presence in the slot was positive, and is null if
    there was none. ``p_occupied`` is how likely the room was occupied then,
    given all that was seen in it before and after."""
    step_us = SLOT_SECONDS * MICROS
    slot = ((F.unix_micros("ts") - start_us) / step_us).cast("int").alias("slot")
    seen = presences.groupBy("Location", slot).agg((F.max("presence") > 0).alias("seen"))
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", F.col("seen").cast("int"))))
    slots = F.sequence(F.lit(0), F.lit((end_us - start_us) // step_us - 1))
    rooms = seen.groupBy("Location").agg(by_slot.alias("by_slot"))
    series = rooms.select(
        "Location", F.transform(slots, lambda i: F.coalesce(F.try_element_at("by_slot", i), F.lit(-1))).alias("seen")
    )
    ensure_checkpoint_dir(presences.sparkSession)
    series = by_room(series).checkpoint()
    model, likelihood = fit_states(series)
    chances = with_state_chances(series, model)
    each = chances.select("Location", F.posexplode(F.arrays_zip("seen", "chances")).alias("slot", "step"))
    return each.select(
        "Location",
        F.timestamp_micros(F.lit(start_us) + F.col("slot").cast("bigint") * F.lit(step_us)).alias("TimeSlotStart"),
        F.when(F.col("step.seen") >= 0, F.col("step.seen") == 1).alias("seen"),
        F.col("step.chances").alias("p_occupied"),
        F.lit(likelihood).alias("log_likelihood"),
    )


# Queries over a folder of tables.


def room_temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room's temperature level changed for good."""
    return level_changes(steady_report(spark, data_dir), steady_tasks(spark, data_dir))


def temperature_seasonal_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, daily cycle and remainder of each room's temperature."""
    return seasonal_parts(interpolated_temperatures(steady_report(spark, data_dir)), steady_tasks(spark, data_dir))


def similar_room_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day of a room, the earlier day most like it."""
    return similar_days(interpolated_temperatures(steady_report(spark, data_dir)), steady_tasks(spark, data_dir))


def room_occupancy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each room was occupied in each slot."""
    start_us, end_us = report_range(STEADY_FROM, STEADY_TO)
    rooms = tables.rooms(spark, data_dir).select(F.col("location_id").alias("Location"))
    channels = measured_channels(ingest_channels(tables.channels(spark, data_dir)), rooms).where(F.col("channel_type") == PRESENCE)
    readings = dedup_readings(usable_readings(tables.steady_readings(spark, data_dir), start_us, end_us))
    return occupancy_states(typed_measurements(readings, channels), start_us, end_us)
