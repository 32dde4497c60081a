"""Catalogue enrichment and unit conversion of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, TEMPERATURE
from slotwise.functions.numbers import celsius, fahrenheit_exact, finite_number, presence_count
from slotwise.operators.ingest import CHANNEL_KEY


def enrich(readings: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``channel_type`` and ``location_id`` by exact sensor and channel
    text. The catalogue is one row per key, so the join never fans out; Spark
    broadcasts it when its measured size is small and shuffles otherwise."""
    return readings.join(catalogue.select(*CHANNEL_KEY, "channel_type", "location_id"), CHANNEL_KEY, how)


def typed_measurements(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Temperature and presence readings with their room and converted value.

    ``celsius`` is (F - 32) / 1.8 for temperature channels, ``presence`` the
    count truncated toward zero for presence channels; readings whose value
    is not a finite number are left out, as are other channel types and
    channels missing from the catalogue. ``fahrenheit`` is the exact decimal,
    null if it does not fit one; ``fahrenheit_double`` always has the reading.
    """
    enriched = enrich(readings, catalogue.where(F.col("channel_type").isin(TEMPERATURE, PRESENCE)))
    is_temp = F.col("channel_type") == TEMPERATURE
    f = fahrenheit_exact(F.col("value"))
    number = finite_number(F.col("value"))
    p = presence_count(F.col("value"))
    return (
        enriched.select(
            "sensor_id",
            "channel_id",
            "ts",
            "value",
            F.col("location_id").alias("Location"),
            "channel_type",
            F.when(is_temp, celsius(number)).alias("celsius"),
            F.when(~is_temp, p).alias("presence"),
            F.when(is_temp, f).alias("fahrenheit"),
            F.when(is_temp, number).alias("fahrenheit_double"),
        )
        .where(F.col("celsius").isNotNull() | F.col("presence").isNotNull())
    )
