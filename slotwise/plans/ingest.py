"""Ingest jobs: typed readings and the cleaned catalogue, written as tables,
with the rows each one sets aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import fresh_dir
from slotwise.functions.time import utc_date
from slotwise.operators import ingest
from slotwise.operators.measures import typed_measurements as measure
from slotwise.schemas import TYPED_BY_DAY
from slotwise.sources import tables


def write_typed_readings(raw: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write the typed reading table, partitioned by UTC day of the reading so
    that date-range reads prune files, and the quarantined rows beside it."""
    typed = ingest.ingest_readings(raw).withColumn("day", utc_date(F.col("ts")))
    # Spark splits large days over several tasks and leaves small ones in one file
    clustered = typed.hint("rebalance", F.col("day"))
    clustered.write.mode("overwrite").partitionBy("day").parquet(table_dir)
    ingest.quarantine_readings(raw).write.mode("overwrite").parquet(quarantine_dir)


def read_typed_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(TYPED_BY_DAY).parquet(table_dir).drop("day")


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reading ingest into a fresh table and return the table."""
    out = fresh_dir(spark, "typed-readings")
    write_typed_readings(tables.readings(spark, data_dir), out + "/readings", out + "/quarantine")
    return read_typed_readings(spark, out + "/readings")


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reading rows that cannot be used, each with its reason."""
    return ingest.quarantine_readings(tables.readings(spark, data_dir))


def write_clean_channels(channels: DataFrame, table_dir: str) -> None:
    ingest.ingest_channels(channels).write.mode("overwrite").parquet(table_dir)


def ingest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue cleaning into a fresh table and return the table."""
    out = fresh_dir(spark, "clean-channels")
    write_clean_channels(tables.channels(spark, data_dir), out)
    return spark.read.parquet(out).select("sensor_id", "channel_id", "channel_type", "location_id")


def quarantine_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that the cleaned catalogue drops or overrules."""
    return ingest.quarantine_channels(tables.channels(spark, data_dir))


def typed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their room, in Celsius or as presence counts."""
    rows = measure(ingest.ingest_readings(tables.readings(spark, data_dir)), ingest.ingest_channels(tables.channels(spark, data_dir)))
    return rows.drop("fahrenheit", "fahrenheit_double", "value")
