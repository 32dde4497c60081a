"""Data-quality audits of the readings and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import ACCEPTED_TYPES, BATTERY, DEFAULT_LOCATIONS, LATE_SECONDS, REPORT_FROM, REPORT_TO, SPAN_FROM, SPAN_TO, TEMPERATURE
from slotwise.functions.numbers import finite_number, presence_count
from slotwise.functions.time import DAY_US, MICROS, in_range, midnight_micros, report_range, seconds_between, utc_date
from slotwise.operators import ingest
from slotwise.operators.ingest import CHANNEL_KEY, READING_KEY
from slotwise.operators.measures import typed_measurements
from slotwise.sources import tables

# Fault limits for a room temperature, degrees Celsius.
FAULT_BELOW = -30.0
FAULT_ABOVE = 60.0

BATTERY_LOW = 20.0

# A battery that loses less than this many percent a day counts as not discharging.
LEAST_DISCHARGE = 0.01


def _typed(spark: SparkSession, data_dir: str, channels: DataFrame | None = None) -> DataFrame:
    """Deduplicated readings, of the given channels only if there are any given."""
    raw = tables.readings(spark, data_dir)
    if channels is not None:
        raw = raw.join(channels.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi")
    return ingest.ingest_readings(raw)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_channels(tables.channels(spark, data_dir))


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys that arrived with at least two different value texts.

    Rows are first counted per key and value, so a key repeated a million
    times with the same text reaches the second grouping as one row."""
    rows = ingest.usable_readings(tables.readings(spark, data_dir))
    per_value = rows.groupBy(*READING_KEY, "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy(*READING_KEY).agg(
        F.sort_array(F.collect_list("value")).alias("values"), F.sum("n").alias("rows")
    )
    return per_key.where(F.size("values") >= 2).select(*READING_KEY, "values", "rows", F.col("values")[0].alias("kept"))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading channels with no row in the cleaned catalogue, and why."""
    raw_channels = tables.channels(spark, data_dir)
    volume = _typed(spark, data_dir).groupBy(*CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    orphans = volume.join(_catalogue(spark, data_dir).select(*CHANNEL_KEY), CHANNEL_KEY, "left_anti")
    sensors = raw_channels.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct().withColumn("_sensor", F.lit(True))
    pairs = (
        raw_channels.where(F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull())
        .select(*CHANNEL_KEY)
        .distinct()
        .withColumn("_pair", F.lit(True))
    )
    flagged = orphans.join(sensors, "sensor_id", "left").join(pairs, CHANNEL_KEY, "left")
    reason = (
        F.when(F.col("_sensor").isNull(), F.lit("unknown_sensor"))
        .when(F.col("_pair").isNull(), F.lit("unknown_channel"))
        .otherwise(F.lit("unlisted_type"))
    )
    return flagged.select(*CHANNEL_KEY, reason.alias("reason"), "readings", "first_ts", "last_ts")


def silent_channels(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Catalogued channels with no reading in the reporting range."""
    start_us, end_us = report_range(date_from, date_to)
    activity = ingest.usable_readings(tables.readings(spark, data_dir)).groupBy(*CHANNEL_KEY).agg(
        F.max("ts").alias("last_ts"), F.count(F.when(in_range(F.col("ts"), start_us, end_us), 1)).alias("_in_range")
    )
    joined = _catalogue(spark, data_dir).join(activity, CHANNEL_KEY, "left")
    return joined.where(F.coalesce(F.col("_in_range"), F.lit(0)) == 0).select(
        "sensor_id", "channel_id", "channel_type", "location_id", "last_ts"
    )


def rooms_without_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms that no cleaned catalogue channel is located in."""
    located = _catalogue(spark, data_dir).select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return tables.rooms(spark, data_dir).join(located, "location_id", "left_anti").select("location_id", "site", "floor")


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor channels whose catalogue lines disagree on type or location."""
    lines = ingest.catalogue_lines(tables.channels(spark, data_dir)).where(F.col("verdict").isNull() | (F.col("verdict") == "bad_type"))
    pairs = lines.groupBy(*CHANNEL_KEY, "channel_type", "location_id").agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy(*CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sort_array(F.collect_set("channel_type")).alias("types"),
        F.sort_array(F.collect_set("location_id")).alias("locations"),
        F.sum("n").alias("lines"),
    )
    kept = _catalogue(spark, data_dir).select(
        *CHANNEL_KEY, F.col("channel_type").alias("kept_type"), F.col("location_id").alias("kept_location")
    )
    return (
        per_key.where(F.col("_pairs") >= 2)
        .join(kept, CHANNEL_KEY, "left")
        .select(*CHANNEL_KEY, "types", "locations", "lines", "kept_type", "kept_location")
    )


def unknown_channel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines whose type is not accepted, counted by the type text."""
    channels = tables.channels(spark, data_dir)
    unknown = channels.where(~F.coalesce(F.col("channel_type").isin(*ACCEPTED_TYPES), F.lit(False)))
    return unknown.groupBy("channel_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("sensor_id").alias("sensors")
    )


def clock_skew_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with readings timed later than their arrival."""
    ahead = _typed(spark, data_dir).where(F.col("ts") > F.col("received_at"))
    return ahead.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(seconds_between(F.col("ts"), F.col("received_at"))).alias("max_ahead_seconds")
    )


def late_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date of reading time: readings, late ones, and the worst delay."""
    typed = _typed(spark, data_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return typed.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us > LATE_SECONDS * MICROS, 1)).alias("late_rows"),
        F.max(seconds_between(F.col("received_at"), F.col("ts"))).alias("max_delay_seconds"),
    )


def _in_span(ts_col, span_from: str = SPAN_FROM, span_to: str = SPAN_TO):
    start_us, end_us = report_range(span_from, span_to)
    return in_range(ts_col, start_us, end_us)


def sensor_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading time and value of every sensor channel in the data span."""
    typed = _typed(spark, data_dir).where(_in_span(F.col("ts")))
    return typed.groupBy(*CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value")
    )


def stale_sensors(spark: SparkSession, data_dir: str, last_day: str = "2024-03-31") -> DataFrame:
    """Catalogued channels with no reading on the last day of the data span."""
    import datetime as dt

    cutoff = midnight_micros(dt.date.fromisoformat(last_day))
    last = ingest.usable_readings(tables.readings(spark, data_dir)).where(_in_span(F.col("ts"))).groupBy(*CHANNEL_KEY).agg(F.max("ts").alias("last_ts"))
    joined = _catalogue(spark, data_dir).join(last, CHANNEL_KEY, "left")
    stale = F.col("last_ts").isNull() | (F.col("last_ts") < F.timestamp_micros(F.lit(cutoff)))
    return joined.where(stale).select("sensor_id", "channel_id", "channel_type", "location_id", "last_ts")


def battery_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose latest usable battery reading is below 20 percent."""
    batteries = _catalogue(spark, data_dir).where(F.col("channel_type") == BATTERY)
    typed = _typed(spark, data_dir, batteries).where(_in_span(F.col("ts"))).withColumn("battery", finite_number(F.col("value")))
    latest = (
        typed.where(F.col("battery").isNotNull())
        .groupBy(*CHANNEL_KEY)
        .agg(F.max("ts").alias("last_ts"), F.max_by("battery", "ts").alias("battery"))
    )
    return (
        batteries.join(latest, CHANNEL_KEY)
        .where(F.col("battery") < BATTERY_LOW)
        .select("sensor_id", "channel_id", "location_id", "last_ts", "battery")
    )


def battery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each battery will be low, by the straight line through its readings.

    ``days_left`` counts from the end of the data span and is null for a
    battery that does not discharge. Time is measured from there too, so the
    line's intercept is the charge at that moment."""
    batteries = _catalogue(spark, data_dir).where(F.col("channel_type") == BATTERY)
    _, end_us = report_range(SPAN_FROM, SPAN_TO)
    charge = _typed(spark, data_dir, batteries).where(_in_span(F.col("ts"))).select(
        *CHANNEL_KEY,
        ((F.unix_micros("ts") - F.lit(end_us)) / F.lit(DAY_US)).alias("day"),
        finite_number(F.col("value")).alias("battery"),
    )
    lines = (
        charge.where(F.col("battery").between(0, 100))
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("battery").alias("readings"),
            F.regr_slope("battery", "day").alias("change_per_day"),
            F.regr_intercept("battery", "day").alias("_at_end"),
        )
        .where(F.col("readings") >= 2)
    )
    days_left = (F.lit(BATTERY_LOW) - F.col("_at_end")) / F.col("change_per_day")
    return batteries.join(lines, CHANNEL_KEY).select(
        *CHANNEL_KEY,
        "location_id",
        "readings",
        "change_per_day",
        F.when(F.col("change_per_day") <= -LEAST_DISCHARGE, days_left).alias("days_left"),
    )


def ingest_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, quarantined rows, distinct usable reading keys
    and the arrival window."""
    parsed = ingest.with_instant(tables.readings(spark, data_dir))
    ok = ingest.usable(parsed)
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~ok, 1)).alias("quarantined"),
        F.count_distinct(F.when(ok, F.struct(*READING_KEY))).alias("distinct_keys"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def readings_volume_by_sensor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per sensor, and each sensor's share of the day."""
    parsed = ingest.with_instant(tables.readings(spark, data_dir))
    rows = parsed.where(F.col("ts").isNotNull() & _in_span(F.col("ts")))
    per = rows.groupBy("sensor_id", utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return per.select("sensor_id", "day", "rows", (F.col("rows") / day_total).alias("share"))


def temperature_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings whose Celsius value is implausible for a room."""
    thermometers = _catalogue(spark, data_dir).where(F.col("channel_type") == TEMPERATURE)
    m = typed_measurements(_typed(spark, data_dir, thermometers), thermometers).where(F.col("celsius").isNotNull())
    faulty = m.where((F.col("celsius") < FAULT_BELOW) | (F.col("celsius") > FAULT_ABOVE))
    return faulty.select(*READING_KEY, "value", "celsius", "Location")


def sensor_channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogued sensor: its channels, types and rooms."""
    return _catalogue(spark, data_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sort_array(F.collect_set("channel_type")).alias("channel_types"),
        F.sort_array(F.collect_set("location_id")).alias("locations"),
    )


def reading_fates(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """What became of every reading row on its way into the slot report, counted
    by sensor, channel and fate.

    Rows fold into one for each reading key, and quarantined ones into one for
    each channel and reason, before anything is shuffled. A key's value decides
    its fate; its other rows are repeats."""
    start_us, end_us = report_range(date_from, date_to)
    parsed = ingest.with_instant(tables.readings(spark, data_dir)).withColumn("unusable", ingest.unusable_reason())
    keys = parsed.groupBy(*CHANNEL_KEY, "unusable", F.when(F.col("unusable").isNull(), F.col("ts")).alias("ts")).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("value")
    )
    kind = F.col("channel_type")
    counts = F.when(kind == TEMPERATURE, finite_number(F.col("value")).isNotNull()).otherwise(presence_count(F.col("value")).isNotNull())
    fate = (
        F.when(~in_range(F.col("ts"), start_us, end_us), F.lit("out_of_range"))
        .when(kind.isNull(), F.lit("not_catalogued"))
        .when(kind == BATTERY, F.lit("battery"))
        .when(~F.coalesce(F.col("location_id").isin(*DEFAULT_LOCATIONS), F.lit(False)), F.lit("other_location"))
        .when(~counts, F.lit("bad_value"))
        .otherwise(F.lit("counted"))
    )
    usable = F.col("unusable").isNull()
    fates = F.array(
        F.struct(F.coalesce("unusable", fate).alias("fate"), F.when(usable, F.lit(1)).otherwise(F.col("n")).alias("rows")),
        F.struct(F.lit("repeat").alias("fate"), F.when(usable, F.col("n") - 1).otherwise(F.lit(0)).alias("rows")),
    )
    each = keys.join(_catalogue(spark, data_dir), CHANNEL_KEY, "left").select(*CHANNEL_KEY, F.inline(fates))
    return each.where(F.col("rows") > 0).groupBy(*CHANNEL_KEY, "fate").agg(F.sum("rows").alias("rows"))
