"""A slot report table kept current while readings stream in.

Each micro-batch is added to the reading table first; then every UTC day the
batch touched is recomputed from that table and added to the report. A day's
latest version is the one that counts, so a reader always sees a whole day and a
stop at any point loses nothing. Late rows are never dropped, and because a day is always
recomputed whole from deduplicated readings, batch sizes and replays do not
change the result. A day that ends up with no slot rows still gets a marker
row, so that no older version of it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import REPORT_FROM, REPORT_TO, SLOT_SECONDS
from slotwise.functions.time import report_range, utc_date
from slotwise.operators import ingest
from slotwise.operators.grid import location_domain
from slotwise.operators.slots import slot_stats, typed_slot_partials
from slotwise.schemas import REPORT_COLUMNS
from slotwise.streaming.common import append_batch, append_typed_readings, merged_readings, reading_stream, run_to_end


def _report_rows(typed: DataFrame, catalogue: DataFrame, rooms: DataFrame, start_us: int, end_us: int) -> DataFrame:
    stats = slot_stats(typed_slot_partials(typed, start_us, end_us, SLOT_SECONDS), catalogue)
    located = stats.join(location_domain(typed.sparkSession, rooms), "Location", "left_semi")
    kept = located.where((F.col("TempCnt") > 0) | (F.col("PresenceN") > 0))
    return kept.withColumn("Presence", F.col("PresenceCnt") > 0).select(*REPORT_COLUMNS)


def slot_report_stream(
    spark: SparkSession,
    landing_dir: str,
    channels: DataFrame,
    rooms: DataFrame,
    state_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    date_from: str = REPORT_FROM,
    date_to: str = REPORT_TO,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep ``report_dir`` holding the slot rows with data, for every room."""
    start_us, end_us = report_range(date_from, date_to)
    catalogue = ingest.ingest_channels(channels)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        days = append_typed_readings(batch, state_dir, batch_id)
        state = merged_readings(spark.read.parquet(state_dir).join(days, "day", "left_semi"))
        rows = _report_rows(state, catalogue, rooms, start_us, end_us).withColumn("day", utc_date(F.col("TimeSlotStart")))
        markers = days.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in REPORT_COLUMNS], "day")
        append_batch(rows.unionByName(markers), report_dir, batch_id, "day")

    writer = reading_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    run_to_end(writer, checkpoint_dir)


def read_stream_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The latest version of each day."""
    stored = spark.read.parquet(report_dir)
    latest = stored.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    current = stored.join(latest, ["day", "batch_id"], "left_semi")
    return current.where(F.col("TimeSlotStart").isNotNull()).select(*REPORT_COLUMNS)
