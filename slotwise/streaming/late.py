"""Late readings, emitted as they stream in: readings that land more than an
hour after they were taken. The filter is stateless and the Parquet sink
records committed files in its own log, so each row is written exactly once
across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import LATE_SECONDS
from slotwise.functions.time import MICROS, seconds_between
from slotwise.operators.ingest import with_instant
from slotwise.streaming.common import reading_stream, run_to_end


def late_readings(readings: DataFrame, late_s: int = LATE_SECONDS) -> DataFrame:
    parsed = with_instant(readings).where(F.col("ts").isNotNull())
    late = parsed.where(F.unix_micros("received_at") - F.unix_micros("ts") > F.lit(late_s * MICROS))
    return late.select(
        "sensor_id", "channel_id", "ts", "value", "received_at", seconds_between(F.col("received_at"), F.col("ts")).alias("delay_seconds")
    )


def late_readings_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    writer = late_readings(reading_stream(spark, landing_dir, max_files_per_trigger)).writeStream.format("parquet").option("path", out_dir)
    run_to_end(writer.outputMode("append"), checkpoint_dir)
