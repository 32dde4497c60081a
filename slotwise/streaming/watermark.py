"""Streaming 15-minute room statistics that are final once the watermark
passes.

Readings are bucketed by their own time. Spark keeps partial aggregates for
open slots and emits a slot once the event-time watermark (the latest reading
time seen, less the allowed lateness) has passed its end; readings for a
closed slot are dropped. Repeats of a reading key within the watermark are
dropped as well, the first arrival winning. Readings whose time is far from
their arrival are clock errors: they would drag the watermark years ahead
or behind, so they are left out before it and written to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, TEMPERATURE
from slotwise.functions.numbers import capped_sum, celsius_of, celsius_rounded, fahrenheit_exact, finite_number, presence_count
from slotwise.functions.time import MICROS
from slotwise.operators import ingest
from slotwise.streaming.common import reading_stream, run_to_end

ALLOWED_LATENESS = "2 hours"
# Plausible distance between a reading's time and its arrival.
MAX_LEAD_S = 3600
MAX_LAG_S = 7 * 86400


def _plausible() -> Column:
    gap = F.unix_micros("received_at") - F.unix_micros("ts")
    return F.coalesce(gap.between(-MAX_LEAD_S * MICROS, MAX_LAG_S * MICROS), F.lit(False))


def clock_errors(readings: DataFrame) -> DataFrame:
    """The usable readings that the statistics leave out for their time."""
    return ingest.usable_readings(readings).where(~_plausible())


def windowed_stats(readings: DataFrame, channels: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    plausible = ingest.usable_readings(readings).where(_plausible())
    catalogue = ingest.ingest_channels(channels).where(F.col("channel_type").isin(TEMPERATURE, PRESENCE))
    # all readings move the watermark, but only those that count are remembered to find repeats
    known = plausible.withWatermark("ts", lateness).join(catalogue, ["sensor_id", "channel_id"])
    j = known.dropDuplicatesWithinWatermark(["sensor_id", "channel_id", "ts"])
    is_t = F.col("channel_type") == TEMPERATURE
    exact = F.when(is_t, fahrenheit_exact(F.col("value")))
    f = F.when(is_t, finite_number(F.col("value")))
    p = F.when(~is_t, presence_count(F.col("value")))
    g = j.groupBy(F.window("ts", "15 minutes"), F.col("location_id").alias("Location")).agg(
        F.count(f).alias("TempCnt"),
        F.sum(exact).alias("_s"),
        F.count(exact).alias("_exact"),
        F.sum(f).alias("_double"),
        F.min(f).alias("_min"),
        F.max(f).alias("_max"),
        capped_sum(p).alias("_p"),
    )
    return g.select(
        F.col("window.start").alias("TimeSlotStart"),
        "Location",
        celsius_of(F.col("_min")).alias("TempMin"),
        celsius_of(F.col("_max")).alias("TempMax"),
        celsius_rounded(F.when(F.col("_exact") == F.col("TempCnt"), F.col("_s")), F.col("TempCnt"), F.col("_double")).alias("TempAvg"),
        F.col("TempCnt"),
        (F.coalesce(F.col("_p"), F.lit(0)) > 0).alias("Presence"),
        F.coalesce(F.col("_p"), F.lit(0)).alias("PresenceCnt"),
    )


def watermark_slot_stats_stream(
    spark: SparkSession,
    landing_dir: str,
    channels: DataFrame,
    out_dir: str,
    left_out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Add the slots that have become final to ``out_dir``, and the clock
    errors to ``left_out_dir``. Each of the two has its own checkpoint."""
    readings = reading_stream(spark, landing_dir, max_files_per_trigger)
    for rows, path, name in ((windowed_stats(readings, channels), out_dir, "stats"), (clock_errors(readings), left_out_dir, "left-out")):
        writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
        run_to_end(writer, f"{checkpoint_dir}/{name}")
