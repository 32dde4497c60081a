"""Stream sources, and the tables that streams add to batch by batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.time import utc_date
from slotwise.operators.ingest import dedup_readings, usable_readings
from slotwise.schemas import READINGS, TYPED_BY_DAY, TYPED_READINGS


def reading_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings as they land: new Parquet files in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_to_end(writer, checkpoint_dir: str) -> None:
    """Process everything that has landed, commit, and stop."""
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or null if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a micro-batch's rows as a partition of their own.

    A batch that is run again after a stop replaces only what its own earlier
    attempt wrote, so rows of other batches are never touched."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").partitionBy(*partitions).parquet(target)


def append_typed_readings(batch: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Add a batch's usable readings, deduplicated, to the reading table, and
    return the UTC days that it has readings of."""
    by_day = dedup_readings(usable_readings(batch).withColumn("day", utc_date(F.col("ts"))), ["day"])
    append_batch(by_day, table_dir, batch_id, "day")
    written = by_day.sparkSession.read.schema(TYPED_BY_DAY).parquet(f"{table_dir}/batch_id={batch_id}")
    return written.select("day").distinct()


def merged_readings(table: DataFrame) -> DataFrame:
    """One row for each reading key of the table, whichever batches had it:
    the least value text and the earliest arrival."""
    return dedup_readings(table).select(*TYPED_READINGS.fieldNames())
