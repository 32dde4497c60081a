"""Jobs over slot reports exported by gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import SLOT_SECONDS
from slotwise.functions.numbers import capped_sum
from slotwise.functions.time import DAY_US, HOUR_US, MICROS, floor_to, utc_date
from slotwise.operators.fold import stepwise_mean_by_group
from slotwise.operators.grid import finish_report
from slotwise.plans.reports import slot_report
from slotwise.sources import slot_feed, tables

VALUE_COLUMNS = ["TempMin", "TempMax", "TempAvg", "TempCnt", "Presence", "PresenceCnt"]


def scan_slot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed slot rows of the export feed, malformed lines left out."""
    return slot_feed.scan_slot_feed(tables.slot_feed(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be read, with the reason."""
    return slot_feed.feed_quarantine(tables.slot_feed(spark, data_dir))


def hourly_from_feed_rows(rows: DataFrame) -> DataFrame:
    """Roll typed feed rows up to UTC hours per location, present hours only.

    Rows with a positive count and all three temperatures are slots with
    temperatures; their means are folded stepwise in order of slot start,
    file and line. Copies of a slot from files delivered under other names
    count again.
    """
    bucket_us = F.unix_micros(floor_to(F.col("TimeSlotStart"), HOUR_US))
    rows = rows.withColumn("_bucket_us", bucket_us)
    has_t = (F.col("TempCnt") > 0) & F.col("TempMin").isNotNull() & F.col("TempMax").isNotNull() & F.col("TempAvg").isNotNull()
    sums = rows.groupBy("_bucket_us", "Location").agg(
        F.min(F.when(has_t, F.col("TempMin"))).alias("TempMin"),
        F.max(F.when(has_t, F.col("TempMax"))).alias("TempMax"),
        F.sum("TempCnt").alias("TempCnt"),
        capped_sum(F.col("PresenceCnt")).alias("PresenceCnt"),
    )
    means = stepwise_mean_by_group(rows.where(has_t), ["TimeSlotStart", "file_name", "line_no"])
    joined = sums.join(means, ["_bucket_us", "Location"], "left").withColumn("TimeSlotStart", F.timestamp_micros("_bucket_us"))
    return finish_report(joined)


def hourly_report_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows per location rolled up from the export feed."""
    return hourly_from_feed_rows(scan_slot_feed(spark, data_dir))


def feed_duplicate_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots that more than one export file reports, and whether the copies agree."""
    rows = scan_slot_feed(spark, data_dir)
    per_file = rows.groupBy("TimeSlotStart", "Location", "file_name", F.struct(*VALUE_COLUMNS).alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_slot = per_file.groupBy("TimeSlotStart", "Location").agg(
        F.sort_array(F.collect_set("file_name")).alias("files"),
        F.sum("n").alias("copies"),
        F.count_distinct("v").alias("_variants"),
    )
    return per_slot.where(F.size("files") > 1).select(
        "TimeSlotStart", "Location", "files", "copies", (F.col("_variants") == 1).alias("identical")
    )


def reconcile_feed(rows: DataFrame, report: DataFrame) -> DataFrame:
    """Typed feed rows against a dense slot report, one row per file and room.

    The report has every slot of each of its days, so the slots that a file
    leaves out are those of its matched days less those it has."""
    temperatures = ["TempMin", "TempMax", "TempAvg"]
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in temperatures}
    central = report.select("TimeSlotStart", "Location", F.struct(*VALUE_COLUMNS).alias("central"))
    joined = rows.withColumns(finite).join(central, ["TimeSlotStart", "Location"], "left")
    matched = F.col("central").isNotNull()
    same = F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("central"))
    slots = F.count_distinct(F.when(matched, F.col("TimeSlotStart")))
    days = F.count_distinct(F.when(matched, utc_date(F.col("TimeSlotStart"))))
    return joined.groupBy("file_name", "Location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~matched, 1)).alias("unmatched"),
        F.count(F.when(matched & ~same, 1)).alias("differing"),
        (days * F.lit(DAY_US // (SLOT_SECONDS * MICROS)) - slots).alias("missing"),
        F.max(F.abs(F.col("TempAvg") - F.col("central.TempAvg"))).alias("max_avg_diff"),
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported slot reports checked against the central one, per file and room.
    The central report is worked out only for rooms that the feed has."""
    rows = scan_slot_feed(spark, data_dir)
    rooms = tables.rooms(spark, data_dir).join(rows.select(F.col("Location").alias("location_id")), "location_id", "left_semi")
    return reconcile_feed(rows, slot_report(tables.readings(spark, data_dir), tables.channels(spark, data_dir), locations=rooms))
