"""Occupancy alerts: a room turns occupied or empty as presence readings
stream in.

A room is occupied while the latest presence reading of any of its presence
sensors is positive. Each micro-batch starts from a table of the latest reading
of every sensor, and leaves a new version of it for the next; a reading older
than its sensor's latest one changes nothing, so out-of-order arrivals cannot
flip a room back. A reading counts as taken when it arrived if its own time is
later, so a clock that runs ahead cannot silence a sensor. Rooms start empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import PRESENCE
from slotwise.functions.numbers import presence_count
from slotwise.operators import ingest
from slotwise.streaming.common import append_batch, read_if_exists, reading_stream, run_to_end

SENSOR = ["Location", "sensor_id"]
LATEST = "Location string, sensor_id string, taken_us bigint, ts timestamp, presence bigint"


def presence_readings(readings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Usable presence readings in a known room, one for each sensor and instant."""
    sensors = catalogue.where((F.col("channel_type") == PRESENCE) & F.col("location_id").isNotNull())
    located = ingest.usable_readings(readings).join(sensors, ["sensor_id", "channel_id"])
    taken = F.unix_micros(F.least("ts", "received_at")).alias("taken_us")
    counted = located.select(F.col("location_id").alias("Location"), "sensor_id", taken, "ts", presence_count(F.col("value")).alias("presence"))
    one = F.min(F.struct("ts", "presence")).alias("one")
    return counted.where(F.col("presence").isNotNull()).groupBy(*SENSOR, "taken_us").agg(one).select(*SENSOR, "taken_us", "one.*")


def newer_readings(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows taken after their sensor's latest reading so far."""
    seen = latest.select(*SENSOR, F.col("taken_us").alias("seen_us"))
    return rows.join(seen, SENSOR, "left").where(F.coalesce(F.col("taken_us") > F.col("seen_us"), F.lit(True))).drop("seen_us")


def room_alerts(latest: DataFrame, newer: DataFrame) -> DataFrame:
    """``(Location, ts, sensor_id, state, presence)`` for each newer reading
    with which a room turns ``occupied`` or ``empty``.

    Only readings with which a sensor starts or stops sensing someone can turn
    a room, so the rest are gone before a room's readings are put in order."""
    steps = latest.withColumn("new", F.lit(False)).unionByName(newer.withColumn("new", F.lit(True)))
    senses = (F.col("presence") > 0).cast("int")
    one_sensor = Window.partitionBy(*SENSOR).orderBy("new", "taken_us")
    turns = steps.withColumn("turn", senses - F.lag(senses, 1, 0).over(one_sensor)).where("turn != 0")
    so_far = Window.partitionBy("Location").orderBy("new", "taken_us", "sensor_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sensing = F.col("sensing")
    turned = (sensing > 0) != (sensing - F.col("turn") > 0)
    return turns.withColumn("sensing", F.sum("turn").over(so_far)).where(F.col("new") & turned).select(
        "Location", "ts", "sensor_id", F.when(sensing > 0, "occupied").otherwise("empty").alias("state"), "presence"
    )


def latest_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Each sensor's latest reading as the batches before ``batch_id`` left it."""
    versions = read_if_exists(spark, state_dir)
    last = versions and versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    return spark.createDataFrame([], LATEST) if last is None else spark.read.schema(LATEST).parquet(f"{state_dir}/batch_id={last}")


def presence_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    channels: DataFrame,
    state_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Add the alerts of everything landed so far to ``out_dir``."""
    catalogue = ingest.ingest_channels(channels)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_before(spark, state_dir, batch_id)
        newer = newer_readings(presence_readings(batch, catalogue), latest).persist()
        append_batch(room_alerts(latest, newer), out_dir, batch_id)
        last = F.max(F.struct("taken_us", "ts", "presence")).alias("last")
        append_batch(latest.unionByName(newer).groupBy(*SENSOR).agg(last).select(*SENSOR, "last.*"), state_dir, batch_id)
        newer.unpersist()

    writer = reading_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    run_to_end(writer, checkpoint_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts of all batches."""
    return spark.read.parquet(out_dir).drop("batch_id")
