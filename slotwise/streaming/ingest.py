"""Continuous reading ingest: the typed reading table and the quarantine,
kept current as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import ingest
from slotwise.streaming.common import append_batch, append_typed_readings, merged_readings, read_if_exists, reading_stream, run_to_end


def ingest_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest everything landed so far, resuming after the last committed batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(ingest.quarantine_readings(batch), quarantine_dir, batch_id)
        append_typed_readings(batch, table_dir, batch_id)

    writer = reading_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    run_to_end(writer, checkpoint_dir)


def read_reading_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The readings of all batches, one row for each sensor, channel and instant."""
    return merged_readings(spark.read.parquet(table_dir))


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame | None:
    q = read_if_exists(spark, quarantine_dir)
    return None if q is None else q.drop("batch_id")
