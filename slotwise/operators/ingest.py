"""Cleaning the raw inputs: typed readings, the cleaned catalogue, and the
rows each of them sets aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.config import ACCEPTED_TYPES
from slotwise.functions.time import in_range, parse_instant, valid_instant

READING_KEY = ["sensor_id", "channel_id", "ts"]
CHANNEL_KEY = ["sensor_id", "channel_id"]


def with_instant(raw: DataFrame) -> DataFrame:
    """Raw readings plus ``ts``, the reading time as an instant or null."""
    return raw.withColumn("ts", parse_instant(F.col("time_stamp")))


def usable(parsed: DataFrame) -> Column:
    return F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull() & F.col("ts").isNotNull()


def usable_readings(raw: DataFrame, start_us: int | None = None, end_us: int | None = None) -> DataFrame:
    """Raw rows with both ids and a readable time, before deduplication:
    ``sensor_id, channel_id, ts, value`` plus ``received_at`` and
    ``source_file`` when the input has them; optionally only times in
    ``[start_us, end_us)``. The time is referenced once in the filter, so the
    parse is not repeated for each condition. Its form is checked only there."""
    ts = parse_instant(F.col("time_stamp"))
    ids = F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull()
    when = ts.isNotNull() if start_us is None else in_range(ts, start_us, end_us)
    extra = [c for c in ("received_at", "source_file") if c in raw.columns]
    return raw.where(ids & when).select("sensor_id", "channel_id", valid_instant(F.col("time_stamp")).alias("ts"), "value", *extra)


def dedup_readings(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per sensor, channel and instant: the least non-null value text
    (code-point order, so input order never matters) and the earliest arrival.
    Map-side partial aggregation folds exact repeats before the shuffle. Spark
    sorts for it, by ``extra_keys`` first, so a table partitioned by them can be
    written as the rows come."""
    keys = list(extra_keys or []) + READING_KEY
    aggs = [F.min("value").alias("value")]
    if "received_at" in rows.columns:
        aggs.append(F.min("received_at").alias("received_at"))
    return rows.groupBy(*keys).agg(*aggs)


def ingest_readings(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated readings: ``sensor_id, channel_id, ts, value, received_at``."""
    typed = dedup_readings(usable_readings(raw))
    return typed.select(*READING_KEY, "value", *(["received_at"] if "received_at" in typed.columns else []))


def unusable_reason() -> Column:
    """Why ingest cannot use a row with its instant: ``no_sensor``,
    ``no_channel`` or ``bad_time``; null if it can."""
    return (
        F.when(F.col("sensor_id").isNull(), F.lit("no_sensor"))
        .when(F.col("channel_id").isNull(), F.lit("no_channel"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Raw rows that ingest cannot use, unchanged, with the reason."""
    return (
        with_instant(raw)
        .withColumn("reason", unusable_reason())
        .where(F.col("reason").isNotNull())
        .select("sensor_id", "channel_id", "time_stamp", "value", "source_file", "received_at", "reason")
    )


def trim_location(c: Column) -> Column:
    """Strip U+0020 spaces only; tabs, no-break spaces and case stay."""
    return F.trim(c)


def catalogue_lines(channels: DataFrame) -> DataFrame:
    """Catalogue lines with the location trimmed and a verdict on each line:
    ``no_key``, ``bad_type`` or null for a line that competes for its key."""
    verdict = (
        F.when(F.col("sensor_id").isNull() | F.col("channel_id").isNull(), F.lit("no_key"))
        .when(~F.coalesce(F.col("channel_type").isin(*ACCEPTED_TYPES), F.lit(False)), F.lit("bad_type"))
    )
    return channels.select(
        "sensor_id",
        "channel_id",
        "channel_type",
        trim_location(F.col("location_id")).alias("location_id"),
        verdict.alias("verdict"),
    )


def ingest_channels(channels: DataFrame) -> DataFrame:
    """The cleaned catalogue: accepted types only, trimmed locations, and one
    row per sensor and channel holding the least (type, location) pair, a null
    location first. The type filter runs before the choice, so a channel also
    listed with an unknown type keeps its accepted one."""
    lines = catalogue_lines(channels).where(F.col("verdict").isNull())
    best = F.min(F.struct("channel_type", "location_id")).alias("best")
    return lines.groupBy(*CHANNEL_KEY).agg(best).select(*CHANNEL_KEY, "best.channel_type", "best.location_id")


def quarantine_channels(channels: DataFrame) -> DataFrame:
    """Catalogue lines that the cleaned catalogue drops or overrules, with a
    reason: ``no_key``, ``bad_type`` or ``duplicate``.

    Competing lines are counted per distinct (key, type, location) first, so a
    key listed millions of times is folded map-side; the winning pair gives
    one line fewer than it has, every other pair all of its lines.
    """
    lines = catalogue_lines(channels)
    dropped = lines.where(F.col("verdict").isNotNull()).select(
        "sensor_id", "channel_id", "channel_type", "location_id", F.col("verdict").alias("reason")
    )
    pairs = (
        lines.where(F.col("verdict").isNull())
        .groupBy("sensor_id", "channel_id", "channel_type", "location_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    winners = ingest_channels(channels).select(
        *CHANNEL_KEY, F.col("channel_type").alias("w_type"), F.col("location_id").alias("w_loc")
    )
    is_winner = (F.col("channel_type") == F.col("w_type")) & F.col("location_id").eqNullSafe(F.col("w_loc"))
    repeats = (
        pairs.join(winners, CHANNEL_KEY)
        .withColumn("copies", F.when(is_winner, F.col("n") - 1).otherwise(F.col("n")))
        .where(F.col("copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("sensor_id", "channel_id", "channel_type", "location_id", F.lit("duplicate").alias("reason"))
    )
    return dropped.unionByName(repeats)
