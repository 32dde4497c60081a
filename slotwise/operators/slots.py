"""Slot statistics: from raw readings to one row per slot and location.

Readings of channels that are not asked for go first; the plan then shuffles
the rest once. Rows are hash-partitioned on sensor,
channel and slot; within that partitioning they are deduplicated per instant
and folded into one partial per channel and slot (exact Fahrenheit sum,
count, extremes, presence sum). Only those partials meet the catalogue and
are regrouped by slot and location, so a sensor that sends a third of all
rows still contributes one small row per slot to the later shuffles.

Several versions of the readings (say, all of them and only those that had
arrived by a cutoff) can be folded in the same pass: each version is a row
filter, and every version gets its own partial columns, prefixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, TEMPERATURE
from slotwise.functions.numbers import FAHRENHEIT_TYPE, capped_sum, celsius_of, celsius_rounded, finite_number, presence_count
from slotwise.functions.time import MICROS, floor_to, in_range
from slotwise.operators.ingest import CHANNEL_KEY, usable_readings
from slotwise.operators.measures import enrich

PARTIAL_KEY = ["sensor_id", "channel_id", "slot"]

# Readings that one task sorts and folds at a time, in about 200 MB of memory.
TASK_READINGS = 500_000


def tasks_for(readings: DataFrame) -> int | None:
    """Over how many tasks to deal a long table of readings, so that a task has
    no more of them the longer it grows; null if the session's usual number will
    do. Rows of Parquet tables are counted without reading their columns."""
    needed = readings.count() // TASK_READINGS
    return needed if needed > int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _partials(valued: DataFrame, prefix: str = "") -> list[Column]:
    f, p = F.col(f"{prefix}f"), F.col(f"{prefix}p")
    exact = f.try_cast(FAHRENHEIT_TYPE)
    return [
        F.count(f).alias(f"{prefix}t_n"),
        F.sum(exact).alias(f"{prefix}t_sum"),
        F.count(exact).alias(f"{prefix}t_exact"),
        F.sum(f).alias(f"{prefix}t_double"),
        F.min(f).alias(f"{prefix}t_min"),
        F.max(f).alias(f"{prefix}t_max"),
        capped_sum(p).alias(f"{prefix}p_sum"),
        F.count(p).alias(f"{prefix}p_n"),
    ]


def channel_slot_partials(
    raw: DataFrame,
    start_us: int,
    end_us: int,
    step_s: int = 900,
    versions: dict[str, Column | None] | None = None,
    channels: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per sensor, channel and slot in ``[start, end)``: counts, exact sums and
    extremes of the deduplicated readings' values read both as temperature
    and as presence (the catalogue decides later which one applies).

    ``versions`` maps a column prefix to a row filter; by default there is one
    version, all rows, with no prefix. Only readings of ``channels`` are
    taken, if given; the others go before the first shuffle. ``tasks`` is how
    many share the work, see ``tasks_for``."""
    versions = versions or {"": None}
    rows = usable_readings(raw, start_us, end_us)
    if channels is not None:
        rows = rows.join(channels.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi")
    rows = rows.withColumn("slot", floor_to(F.col("ts"), step_s * MICROS, start_us))
    keep = [
        F.min(F.col("value") if cond is None else F.when(cond, F.col("value"))).alias(f"{prefix}value")
        for prefix, cond in versions.items()
    ]
    present = [
        (F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))).alias(f"{prefix}rows") for prefix, cond in versions.items()
    ]
    deduped = rows.repartition(*([tasks] if tasks else []), *PARTIAL_KEY).groupBy(*PARTIAL_KEY, "ts").agg(*keep, *present)
    valued = deduped.select(
        *PARTIAL_KEY,
        *[
            c
            for prefix in versions
            for c in (
                F.when(F.col(f"{prefix}rows") > 0, finite_number(F.col(f"{prefix}value"))).alias(f"{prefix}f"),
                F.when(F.col(f"{prefix}rows") > 0, presence_count(F.col(f"{prefix}value"))).alias(f"{prefix}p"),
            )
        ],
    )
    return valued.groupBy(*PARTIAL_KEY).agg(*[c for prefix in versions for c in _partials(valued, prefix)])


def typed_slot_partials(typed: DataFrame, start_us: int, end_us: int, step_s: int = 900) -> DataFrame:
    """The partials of ``channel_slot_partials`` from already typed,
    deduplicated readings (``sensor_id, channel_id, ts, value``)."""
    rows = typed.where(in_range(F.col("ts"), start_us, end_us)).withColumn("slot", floor_to(F.col("ts"), step_s * MICROS, start_us))
    valued = rows.select(*PARTIAL_KEY, finite_number(F.col("value")).alias("f"), presence_count(F.col("value")).alias("p"))
    return valued.groupBy(*PARTIAL_KEY).agg(*_partials(valued))


def _stat_aggs(prefix: str) -> list[Column]:
    is_t = F.col("channel_type") == TEMPERATURE
    is_p = F.col("channel_type") == PRESENCE

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        F.sum(F.when(is_t, c("t_n")).otherwise(F.lit(0))).alias(f"{prefix}TempCnt"),
        F.sum(F.when(is_t, c("t_sum"))).alias(f"{prefix}_s"),
        F.sum(F.when(is_t, c("t_exact"))).alias(f"{prefix}_exact"),
        F.sum(F.when(is_t, c("t_double"))).alias(f"{prefix}_double"),
        F.min(F.when(is_t, c("t_min"))).alias(f"{prefix}_min"),
        F.max(F.when(is_t, c("t_max"))).alias(f"{prefix}_max"),
        capped_sum(F.when(is_p, c("p_sum"))).alias(f"{prefix}_p"),
        F.sum(F.when(is_p, c("p_n")).otherwise(F.lit(0))).alias(f"{prefix}PresenceN"),
    ]


def _stat_columns(prefix: str) -> list[Column]:
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        celsius_of(c("_min")).alias(f"{prefix}TempMin"),
        celsius_of(c("_max")).alias(f"{prefix}TempMax"),
        celsius_rounded(F.when(c("_exact") == c("TempCnt"), c("_s")), c("TempCnt"), c("_double")).alias(f"{prefix}TempAvg"),
        c("TempCnt").cast("long").alias(f"{prefix}TempCnt"),
        F.coalesce(c("_p"), F.lit(0)).cast("long").alias(f"{prefix}PresenceCnt"),
        c("PresenceN").cast("long").alias(f"{prefix}PresenceN"),
    ]


def measured_channels(catalogue: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """The catalogue's temperature and presence channels, in the rooms of the
    one-column frame ``locations`` if that is given."""
    measured = catalogue.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE))
    if locations is None:
        return measured
    return measured.join(locations.withColumnRenamed("Location", "location_id"), "location_id", "left_semi")


def slot_stats(partials: DataFrame, catalogue: DataFrame, prefixes: tuple[str, ...] = ("",), tasks: int | None = None) -> DataFrame:
    """One row per slot and catalogue location that has a temperature or
    presence channel reading in it: rounded Celsius extremes and mean, the
    temperature count, the presence sum and the number of presences (one set
    of columns per version prefix). ``tasks`` is how many share the work."""
    joined = enrich(partials, measured_channels(catalogue)).withColumnsRenamed({"slot": "TimeSlotStart", "location_id": "Location"})
    if tasks:
        joined = joined.repartition(tasks, "TimeSlotStart", "Location")
    grouped = joined.groupBy("TimeSlotStart", "Location").agg(*[a for p in prefixes for a in _stat_aggs(p)])
    return grouped.select("TimeSlotStart", "Location", *[c for p in prefixes for c in _stat_columns(p)])
