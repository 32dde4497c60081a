"""The report grid: every slot of the range for every reported location, and
gap-filling statistics onto it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import DEFAULT_LOCATIONS
from slotwise.functions.time import MICROS
from slotwise.schemas import REPORT_COLUMNS

# Slots of whole rooms that one task sorts at a time, in about 200 MB of memory.
TASK_SLOTS = 500_000


def location_domain(spark: SparkSession, locations: Iterable[str] | DataFrame | None = None, column: str = "location_id") -> DataFrame:
    """Distinct locations to report on, as a one-column ``Location`` frame.

    Pass names, or a DataFrame whose ``column`` holds them (such as the room
    list); by default the three classic rooms.
    """
    if isinstance(locations, DataFrame):
        return locations.select(F.col(column).alias("Location")).where(F.col("Location").isNotNull()).distinct()
    names = list(DEFAULT_LOCATIONS if locations is None else locations)
    return spark.createDataFrame([(n,) for n in names], "Location string").distinct()


def slot_grid(locations: DataFrame, start_us: int, end_us: int, step_s: int = 900) -> DataFrame:
    """``TimeSlotStart, Location`` for every slot start in ``[start, end)``.

    Each location row expands into its own slots, so the grid is generated in
    parallel across the location partitions with no cross join.
    """
    step_us = step_s * MICROS
    last = end_us - step_us
    starts = F.sequence(F.lit(start_us), F.lit(last), F.lit(step_us))
    return locations.select(F.explode(starts).alias("_us"), "Location").select(
        F.timestamp_micros(F.col("_us")).alias("TimeSlotStart"), "Location"
    )


def slot_grid_ranges(locations: DataFrame, ranges: list[tuple[int, int]], step_s: int = 900) -> DataFrame:
    """``slot_grid`` over several ``[start, end)`` ranges at once, such as a
    set of days that need not be contiguous."""
    step_us = step_s * MICROS
    seqs = [F.sequence(F.lit(a), F.lit(b - step_us), F.lit(step_us)) for a, b in ranges]
    starts = F.flatten(F.array(*seqs))
    return locations.select(F.explode(starts).alias("_us"), "Location").select(
        F.timestamp_micros(F.col("_us")).alias("TimeSlotStart"), "Location"
    )


def room_tasks(locations: DataFrame, start_us: int, end_us: int, step_s: int = 900, copies: int = 1) -> int | None:
    """Over how many tasks to deal out the rooms of a dense report, so that a task
    has no more slots the more rooms there are; null if the session's usual number
    will do. ``copies`` is how many rows each slot has."""
    needed = copies * locations.count() * ((end_us - start_us) // (step_s * MICROS)) // TASK_SLOTS
    return needed if needed > int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def gap_fill(grid: DataFrame, stats: DataFrame) -> DataFrame:
    """One report row per grid row: the statistics of that slot and location,
    or an empty row (null temperatures, zero counts, no presence). Statistics
    of slots or locations off the grid are dropped.

    Both sides are sorted and merged. Spark takes the grid for as small as the
    room list that it grows from, so left to itself it would gather all slots
    of all rooms in one place when only slots with data are asked for."""
    joined = grid.join(stats.hint("merge"), ["TimeSlotStart", "Location"], "left")
    return finish_report(joined)


def finish_report(df: DataFrame) -> DataFrame:
    """Zero missing counts, derive ``Presence`` and fix the column order."""
    cnt = F.coalesce(F.col("TempCnt"), F.lit(0)).cast("long")
    pres = F.coalesce(F.col("PresenceCnt"), F.lit(0)).cast("long")
    return df.select(
        "TimeSlotStart",
        "Location",
        "TempMin",
        "TempMax",
        "TempAvg",
        cnt.alias("TempCnt"),
        (pres > 0).alias("Presence"),
        pres.alias("PresenceCnt"),
    ).select(*REPORT_COLUMNS)
