"""The job's tables, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes
    filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def steady_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "steady_readings")


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channels")


def rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rooms")


def slot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slot_feed")
