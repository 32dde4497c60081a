"""Keeping a stored slot report current: day-by-day backfills and late-data
corrections, both writing a table partitioned by UTC day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import REPORT_FROM, REPORT_TO, SLOT_SECONDS, ensure_checkpoint_dir, fresh_dir
from slotwise.functions.time import MICROS, check_date, midnight_micros, report_range, utc_date
from slotwise.operators.grid import finish_report, gap_fill, location_domain, slot_grid_ranges
from slotwise.operators.ingest import ingest_channels
from slotwise.operators.slots import channel_slot_partials, measured_channels, slot_stats, tasks_for, typed_slot_partials
from slotwise.plans.ingest import write_typed_readings
from slotwise.schemas import REPORT_COLUMNS, TYPED_BY_DAY
from slotwise.sources import tables

# Readings that landed at or after this instant are late for the stored report.
CORRECTION_CUTOFF = "2024-03-20"


def _day_range(start: str, end: str) -> list[str]:
    d0, d1 = check_date(start, "date_from"), check_date(end, "date_to")
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days)]


def _overwrite_days(report: DataFrame, table_dir: str) -> None:
    """Replace exactly the day partitions that ``report`` has rows for."""
    (
        report.withColumn("day", utc_date(F.col("TimeSlotStart")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_dir)
    )


def read_report_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*REPORT_COLUMNS)


def backfill_days(typed_dir: str, channels: DataFrame, rooms: DataFrame, days: Iterable[str], table_dir: str) -> None:
    """Write the all-rooms slot report of the given UTC days into the
    day-partitioned table, replacing those days only.

    ``typed_dir`` is a typed reading table partitioned by ``day``; each run
    reads just the partitions of its days. A rerun of a day writes the same
    rows again."""
    spark = channels.sparkSession
    wanted = sorted(set(days))
    for d in wanted:
        check_date(d, "day")
    typed = spark.read.schema(TYPED_BY_DAY).parquet(typed_dir).where(F.col("day").isin([dt.date.fromisoformat(d) for d in wanted]))
    catalogue = ingest_channels(channels)
    ranges = []
    for d in wanted:
        start_us = midnight_micros(dt.date.fromisoformat(d))
        ranges.append((start_us, start_us + 86400 * MICROS))
    # Slots start at UTC midnights, so one pass over the span of the chosen
    # days buckets every reading; the pruned partitions hold only those days.
    partials = typed_slot_partials(typed, ranges[0][0], ranges[-1][1], SLOT_SECONDS)
    stats = slot_stats(partials, catalogue).drop("PresenceN")
    report = gap_fill(slot_grid_ranges(location_domain(spark, rooms), ranges, SLOT_SECONDS), stats)
    _overwrite_days(report, table_dir)


def slot_report_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings once into a day-partitioned table, then backfill the
    report table with one run for each day, not in the order of the days,
    rerun one day, and return the table."""
    out = fresh_dir(spark, "daily-backfill")
    write_typed_readings(tables.readings(spark, data_dir), out + "/typed", out + "/quarantine")
    channels, rooms = tables.channels(spark, data_dir), tables.rooms(spark, data_dir)
    days = _day_range(REPORT_FROM, REPORT_TO)
    for day in [*days[::-2], *days[::2], days[0]]:
        backfill_days(out + "/typed", channels, rooms, [day], out + "/report")
    return read_report_table(spark, out + "/report")


def _version_diff(readings: DataFrame, channels: DataFrame, rooms: DataFrame, cutoff_us: int) -> DataFrame:
    """Grid rows whose report values differ between readings landed before the
    cutoff (version ``a_``) and all readings (version ``b_``), with both sets
    of values. Both versions come out of one pass over the readings."""
    start_us, end_us = report_range(REPORT_FROM, REPORT_TO)
    before = F.col("received_at") < F.timestamp_micros(F.lit(cutoff_us))
    wanted = measured_channels(ingest_channels(channels), location_domain(channels.sparkSession, rooms))
    tasks = tasks_for(readings)
    partials = channel_slot_partials(
        readings, start_us, end_us, SLOT_SECONDS, versions={"a_": before, "b_": None}, channels=wanted, tasks=tasks
    )
    on_grid = slot_stats(partials, wanted, prefixes=("a_", "b_"), tasks=tasks)
    cols = ["TempMin", "TempMax", "TempAvg", "TempCnt", "PresenceCnt"]
    same = None
    for c in cols:
        eq = F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
        same = eq if same is None else same & eq
    return on_grid.where(~same)


def late_slot_corrections(spark: SparkSession, data_dir: str, cutoff: str = CORRECTION_CUTOFF) -> DataFrame:
    """Store the report as it stood at the cutoff, merge in what the late
    readings change, and return the changed rows with their new values.

    Only the day partitions holding a changed slot are rewritten; the merged
    rows are checkpointed first, so the write never reads the files it
    replaces."""
    cutoff_us = midnight_micros(check_date(cutoff, "cutoff"))
    readings, channels, rooms = tables.readings(spark, data_dir), tables.channels(spark, data_dir), tables.rooms(spark, data_dir)
    out = fresh_dir(spark, "late-corrections")
    store = out + "/report"
    before = readings.where(F.col("received_at") < F.timestamp_micros(F.lit(cutoff_us)))
    from slotwise.plans.reports import slot_report

    _overwrite_days(slot_report(before, channels, REPORT_FROM, REPORT_TO, rooms), store)

    diff = _version_diff(readings, channels, rooms, cutoff_us)
    changes = finish_report(
        diff.select(
            "TimeSlotStart",
            "Location",
            *[F.col(f"b_{c}").alias(c) for c in ["TempMin", "TempMax", "TempAvg", "TempCnt", "PresenceCnt"]],
        )
    )
    ensure_checkpoint_dir(spark)
    changes = changes.checkpoint(eager=True)
    apply_corrections(spark, store, changes)
    return changes


def apply_corrections(spark: SparkSession, table_dir: str, changes: DataFrame) -> None:
    """Merge changed slot rows into the day-partitioned report table."""
    days = changes.select(utc_date(F.col("TimeSlotStart")).alias("day")).distinct()
    stored = spark.read.parquet(table_dir).join(days, "day", "left_semi").select(*REPORT_COLUMNS)
    kept = stored.join(changes.select("TimeSlotStart", "Location"), ["TimeSlotStart", "Location"], "left_anti")
    merged = kept.unionByName(changes.select(*REPORT_COLUMNS)).checkpoint(eager=True)
    _overwrite_days(merged, table_dir)
