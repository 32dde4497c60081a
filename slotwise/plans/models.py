"""Models trained on the reports: temperature forecasts, occupancy prediction,
clusters of daily temperature profiles and the rooms of uncatalogued sensors.

Features are DataFrame plans over the slot report and the typed readings
(windows over each room's own series, aggregates with map-side combining);
training uses Spark ML estimators, which fit with distributed aggregates, so
nothing is gathered on the driver but model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, REPORT_FROM, REPORT_TO, SLOT_SECONDS, TEMPERATURE, ensure_checkpoint_dir
from slotwise.functions.numbers import celsius, finite_number, round2
from slotwise.functions.time import DAY_US, MICROS, check_date, floor_to, report_range, utc_hour_of_day, utc_iso_weekday
from slotwise.operators import ingest
from slotwise.operators.fill import carry_forward
from slotwise.operators.grid import location_domain, room_tasks
from slotwise.operators.ingest import CHANNEL_KEY
from slotwise.operators.measures import typed_measurements
from slotwise.operators.slots import channel_slot_partials, measured_channels, slot_stats, tasks_for
from slotwise.plans.reports import hourly_report, slot_report
from slotwise.sources import tables

# Days at the end of the range held out from training to score the
# occupancy model.
HOLDOUT_DAYS = 7
# Clusters of daily temperature profiles.
PROFILE_CLUSTERS = 4
# A reading votes for a room only when the room's slot mean is this close, °C.
MATCH_TOLERANCE_C = 1.0
# To score room inference, sensors are held out in this many groups in turn.
ROOM_FOLDS = 10
SEED = 7


def _training_table(df: DataFrame) -> DataFrame:
    """Write a feature table once to the shared checkpoint folder. Fitting
    reads it several times (category sizes, summaries, iterations, scoring);
    each read then starts from the written rows, not from the raw readings,
    and a lost executor recomputes nothing upstream."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _day_index(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("long")


def _next_day(date_to: str) -> str:
    return (check_date(date_to, "date_to") + dt.timedelta(days=1)).isoformat()


# Temperature forecast.


def hourly_lag_features(hours: DataFrame) -> DataFrame:
    """Per room and hour (``HourStart``, ``temp``): the same hour one day
    before, the mean of the same hour over the seven days before and over all
    days before, and the room's mean over the whole day before. Each window
    reads one room's own history, never the row itself or later rows."""
    base = hours.withColumn("day", _day_index(F.col("HourStart"))).withColumn("hod", utc_hour_of_day(F.col("HourStart")))
    same_hour = Window.partitionBy("Location", "hod").orderBy("day")
    whole_day = Window.partitionBy("Location").orderBy("day").rangeBetween(-1, -1)
    lagged = (
        base.withColumn("lag_day", F.avg("temp").over(same_hour.rangeBetween(-1, -1)))
        .withColumn("lag_week", F.avg("temp").over(same_hour.rangeBetween(-7, -1)))
        .withColumn("prev_day_mean", F.avg("temp").over(whole_day))
        .withColumn("profile", F.avg("temp").over(same_hour.rangeBetween(Window.unboundedPreceding, -1)))
    )
    return (
        lagged.withColumn("f_day", F.coalesce("lag_day", "lag_week", "prev_day_mean"))
        .withColumn("f_week", F.coalesce("lag_week", "lag_day", "prev_day_mean"))
        .withColumn("f_mean", F.coalesce("prev_day_mean", "lag_week", "lag_day"))
        .withColumn("f_profile", F.coalesce("profile", "f_week"))
    )


def temperature_forecast(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Forecast each room's hourly mean temperature for the day after the
    range from a linear model of the same hour yesterday, the same hour over
    the last week and over all earlier days, yesterday's mean and the hour of
    day, fitted on the hours
    of the range. ``actual`` is the day's measured mean where readings exist,
    to score the forecast; ``baseline`` is the seven-day same-hour mean."""
    slots = slot_report(
        tables.readings(spark, data_dir), tables.channels(spark, data_dir), date_from, _next_day(date_to), tables.rooms(spark, data_dir), by_room=True
    )
    hours = hourly_report(slots, rounding="once").select("Location", F.col("TimeSlotStart").alias("HourStart"), F.col("TempAvg").alias("temp"))
    feats = _training_table(hourly_lag_features(hours))
    target_day = report_range(date_from, date_to)[1] // DAY_US
    known = F.col("f_day").isNotNull()
    train = feats.where((F.col("day") < F.lit(target_day)) & F.col("temp").isNotNull() & known)
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["hod"], outputCols=["hod_vec"], dropLast=True),
            VectorAssembler(inputCols=["f_day", "f_week", "f_mean", "f_profile", "hod_vec"], outputCol="features"),
            LinearRegression(labelCol="temp", featuresCol="features", regParam=0.01, elasticNetParam=0.0, solver="normal"),
        ]
    ).fit(train)
    day = feats.where(F.col("day") == F.lit(target_day))
    scored = model.transform(day.where(known)).select("Location", "HourStart", "prediction")
    return day.join(scored, ["Location", "HourStart"], "left").select(
        "Location",
        "HourStart",
        round2(F.col("prediction")).alias("forecast"),
        round2(F.col("lag_week")).alias("baseline"),
        F.col("temp").alias("actual"),
    )


# Occupancy prediction.


def occupancy_features(slots: DataFrame) -> DataFrame:
    """Per room slot: the last known slot temperature and how old it is, its
    change over the last slot and the last hour, its distance from the room's
    mean over the previous day, the hour of day as a point on the circle,
    whether it is a weekday and the hour of the week."""
    filled = carry_forward(slots, "Location", "TimeSlotStart", F.col("TempAvg"), F.col("TempCnt") > 0)
    w = Window.partitionBy("Location").orderBy("TimeSlotStart")
    day_before = w.rowsBetween(-(86400 // SLOT_SECONDS), -1)
    hod = utc_hour_of_day(F.col("TimeSlotStart")) + F.minute("TimeSlotStart") / F.lit(60.0)
    angle = hod * F.lit(2 * 3.141592653589793 / 24)
    return (
        filled.withColumn("t", F.col("carried"))
        .withColumn("d_slot", F.col("t") - F.lag("carried", 1).over(w))
        .withColumn("d_hour", F.col("t") - F.lag("carried", 4).over(w))
        .withColumn("d_day_mean", F.col("t") - F.avg("carried").over(day_before))
        .withColumn("age", F.col("age").cast("double"))
        .withColumn("hod_sin", F.sin(angle))
        .withColumn("hod_cos", F.cos(angle))
        .withColumn("weekday", (utc_iso_weekday(F.col("TimeSlotStart")) <= 5).cast("double"))
        .withColumn("week_hour", (utc_iso_weekday(F.col("TimeSlotStart")) - 1) * 24 + utc_hour_of_day(F.col("TimeSlotStart")))
        .withColumn("label", F.col("Presence").cast("double"))
    )


OCCUPANCY_INPUTS = ["known", "t", "age", "d_slot", "d_hour", "d_day_mean", "hod_sin", "hod_cos", "weekday"]


def fit_and_score_occupancy(slots: DataFrame, split_us: int) -> DataFrame:
    """Fit the occupancy model on slot report rows before ``split_us`` and
    score the rows from it on: whether the slot was occupied, the model's
    probability and its prediction. Slots without any temperature so far are
    judged by their time alone."""
    feats = occupancy_features(slots).withColumn("known", F.col("t").isNotNull().cast("double"))
    feats = _training_table(feats.fillna(0.0, subset=["t", "age", "d_slot", "d_hour", "d_day_mean"]))
    held = F.unix_micros("TimeSlotStart") >= F.lit(split_us)
    model = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["week_hour"], outputCols=["week_hour_vec"], dropLast=False),
            VectorAssembler(inputCols=OCCUPANCY_INPUTS + ["week_hour_vec"], outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.001),
        ]
    ).fit(feats.where(~held))
    scored = model.transform(feats.where(held))
    return scored.select(
        "Location",
        "TimeSlotStart",
        F.col("Presence").alias("occupied"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") > 0.5).alias("predicted"),
    )


def occupancy_prediction(
    spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Logistic model of whether a room slot is occupied, trained on the slots
    of rooms with a presence channel before the last ``holdout_days`` days of
    the range and scored on those held-out days."""
    readings, channels, rooms = tables.readings(spark, data_dir), tables.channels(spark, data_dir), tables.rooms(spark, data_dir)
    sensed = ingest.ingest_channels(channels).where(F.col("channel_type") == PRESENCE).select(F.col("location_id").alias("Location")).distinct()
    slots = slot_report(readings, channels, date_from, date_to, rooms, by_room=True).join(sensed, "Location", "left_semi")
    return fit_and_score_occupancy(slots, report_range(date_from, date_to)[1] - holdout_days * DAY_US)


# Daily profile clusters.


def daily_profiles(temps: DataFrame) -> DataFrame:
    """Per channel (``sensor_id``, ``channel_id``, ``ts``, ``celsius``): the
    mean temperature of each UTC hour of the day over all days, standardised
    to the channel's own mean and spread across hours, as a 24-value vector
    (hours without data at 0). The per-hour means combine partial sums map-side,
    so a sensor that sends most rows does not load one task."""
    per_hour = temps.groupBy("sensor_id", "channel_id", utc_hour_of_day(F.col("ts")).alias("hod")).agg(F.avg("celsius").alias("m"))
    stats = per_hour.groupBy("sensor_id", "channel_id").agg(
        F.avg("m").alias("mu"),
        F.stddev_pop("m").alias("sd"),
        F.max_by("hod", "m").alias("peak_hour"),
        (F.max("m") - F.min("m")).alias("amplitude"),
        F.map_from_entries(F.collect_list(F.struct("hod", "m"))).alias("by_hour"),
    )

    def z(h: Column) -> Column:
        return F.coalesce((F.col("by_hour")[h] - F.col("mu")) / F.when(F.col("sd") > 0, F.col("sd")), F.lit(0.0))

    shape = F.transform(F.sequence(F.lit(0), F.lit(23)), z)
    return stats.select(
        "sensor_id", "channel_id", "peak_hour", round2(F.col("amplitude")).alias("amplitude"), array_to_vector(shape).alias("profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = PROFILE_CLUSTERS, seed: int = SEED):
    """K-means over profile vectors; returns the fitted model and each
    channel's cluster with its distance to the cluster centre."""
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="profile", predictionCol="cluster").fit(profiles)
    centres = model.clusterCenters()
    centre_table = profiles.sparkSession.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    assigned = model.transform(profiles).join(F.broadcast(centre_table), "cluster")
    diff = F.zip_with(vector_to_array("profile"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return model, assigned.withColumn("distance", round2(dist)).drop("centre")


def sensor_profile_clusters(spark: SparkSession, data_dir: str, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """Temperature channels grouped by the shape of their daily profile over
    the reporting range with k-means, with the hour of the warmest mean and
    the spread between warmest and coolest hourly means in °C."""
    start_us, end_us = report_range(REPORT_FROM, REPORT_TO)
    rows = ingest.dedup_readings(ingest.usable_readings(tables.readings(spark, data_dir), start_us, end_us))
    temps = typed_measurements(rows, ingest.ingest_channels(tables.channels(spark, data_dir))).where(F.col("channel_type") == TEMPERATURE)
    _, assigned = cluster_profiles(_training_table(daily_profiles(temps)), k)
    return assigned.select("sensor_id", "channel_id", "cluster", "distance", "peak_hour", "amplitude")


# Rooms of uncatalogued sensors.


def channel_types_by_id(catalogue: DataFrame, *within: str) -> DataFrame:
    """The usual type of each channel number in the cleaned catalogue (most
    lines; ties to the first type name), to read channels of sensors that the
    catalogue does not list. ``within`` names columns of catalogues to keep apart."""
    counts = catalogue.groupBy(*within, "channel_id", "channel_type").count()
    w = Window.partitionBy(*within, "channel_id").orderBy(F.desc("count"), "channel_type")
    usual = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return usual.select(*within, "channel_id", "channel_type")


def nearest_room_votes(
    readings: DataFrame, room_slots: DataFrame, tolerance: float = MATCH_TOLERANCE_C, tasks: int | None = None
) -> DataFrame:
    """For each reading (``sensor_id``, ``slot``, ``c``), the room whose slot
    mean (``Location``, ``slot``, ``t``) is nearest at the same slot, if one
    is within ``tolerance`` (ties to the first room name), with the distance.
    A slot is any value that both have; only rows with the same one are compared.

    The rooms and readings of a slot are sorted together by value, once up and
    once down, which finds the nearest room below and above each reading; no
    reading is ever paired with every room. ``tasks`` is how many share the
    slots."""
    rooms = room_slots.select("slot", F.col("t").alias("v"), "Location", F.lit(None).cast("string").alias("sensor_id"))
    ours = readings.select("slot", F.col("c").alias("v"), F.lit(None).cast("string").alias("Location"), "sensor_id")
    rows = rooms.unionByName(ours)
    if tasks:
        rows = rows.repartition(tasks, "slot")
    room = F.when(F.col("Location").isNotNull(), F.struct(F.col("v").alias("t"), F.col("Location").alias("room")))
    # Both frames grow row by row, so neither is worked out anew for each row.
    w = Window.partitionBy("slot").orderBy("v", F.col("Location").asc_nulls_last())
    down = Window.partitionBy("slot").orderBy(F.col("v").desc(), F.col("Location").desc_nulls_first())
    near = (
        rows.withColumn("below", F.last(room, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("above", F.last(room, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("sensor_id").isNotNull())
    )
    d_below = F.col("v") - F.col("below.t")
    d_above = F.col("above.t") - F.col("v")
    take_above = d_below.isNull() | (d_above < d_below) | ((d_above == d_below) & (F.col("above.room") < F.col("below.room")))
    best = F.when(take_above, F.struct(d_above.alias("d"), F.col("above.room").alias("room"))).otherwise(
        F.struct(d_below.alias("d"), F.col("below.room").alias("room"))
    )
    return near.select("sensor_id", "slot", F.col("v").alias("c"), best.alias("best")).select(
        "sensor_id", "slot", "c", F.when(F.col("best.d") <= tolerance, F.col("best.room")).alias("Location"), F.col("best.d").alias("distance")
    )


def infer_sensor_rooms(
    readings: DataFrame, channels: DataFrame, rooms: DataFrame, date_from: str = REPORT_FROM, date_to: str = REPORT_TO,
    tolerance: float = MATCH_TOLERANCE_C,
) -> DataFrame:
    """The likely room of each sensor that the cleaned catalogue does not
    list: each of its temperature readings in the range votes for the room
    whose slot mean temperature is nearest at that time, and the room with
    the most votes wins (ties to the first name). Channels are read as
    temperature when that is the usual type of their number in the
    catalogue. ``share`` is the winner's votes over all such readings."""
    start_us, end_us = report_range(date_from, date_to)
    catalogue = ingest.ingest_channels(channels)
    listed = catalogue.select("sensor_id").distinct()
    temp_ids = channel_types_by_id(catalogue).where(F.col("channel_type") == TEMPERATURE).select("channel_id")
    rows = ingest.dedup_readings(ingest.usable_readings(readings, start_us, end_us))
    unlisted = (
        rows.join(listed, "sensor_id", "left_anti")
        .join(temp_ids, "channel_id")
        .select("sensor_id", _slot_us(F.col("ts")).alias("slot"), celsius(finite_number(F.col("value"))).alias("c"))
        .where(F.col("c").isNotNull())
    )
    report = slot_report(readings, channels, date_from, date_to, rooms).where(F.col("TempCnt") > 0)
    room_slots = report.select("Location", F.unix_micros("TimeSlotStart").alias("slot"), F.col("TempAvg").alias("t"))
    tasks = room_tasks(location_domain(readings.sparkSession, rooms), start_us, end_us)
    return most_voted_rooms(nearest_room_votes(unlisted, room_slots, tolerance, _most(tasks, tasks_for(readings))))


def _most(*tasks: int | None) -> int | None:
    """The largest of several numbers of tasks, null if none is given."""
    return max(filter(None, tasks), default=None)


def _slot_us(ts: Column) -> Column:
    return F.unix_micros(floor_to(ts, SLOT_SECONDS * MICROS))


def most_voted_rooms(votes: DataFrame) -> DataFrame:
    """One row for each sensor with votes: the room with most of them, ties to
    the first name, and the runner-up."""
    # One row per sensor and voted room, plus one (null room) for readings no
    # room was near enough to; ranked so the null row comes last.
    per_room = votes.groupBy("sensor_id", "Location").agg(F.count(F.lit(1)).alias("votes"), F.avg("distance").alias("mean_distance"))
    by_sensor = Window.partitionBy("sensor_id")
    ranked = per_room.withColumn("readings", F.sum("votes").over(by_sensor)).withColumn(
        "_r", F.row_number().over(by_sensor.orderBy(F.col("Location").isNull(), F.desc("votes"), "Location"))
    )

    def pick(r: int, c: str) -> Column:
        return F.max(F.when((F.col("_r") == r) & F.col("Location").isNotNull(), F.col(c)))

    top = ranked.where(F.col("_r") <= 2).groupBy("sensor_id").agg(
        F.max("readings").alias("readings"),
        pick(1, "Location").alias("Location"),
        F.coalesce(pick(1, "votes"), F.lit(0)).alias("votes"),
        pick(1, "mean_distance").alias("mean_distance"),
        pick(2, "Location").alias("runner_up"),
        pick(2, "votes").alias("runner_up_votes"),
    )
    return top.select(
        "sensor_id",
        "Location",
        F.col("votes").cast("long"),
        F.col("readings").cast("long"),
        round2(F.col("votes") / F.col("readings")).alias("share"),
        round2(F.col("mean_distance")).alias("mean_distance"),
        "runner_up",
        F.col("runner_up_votes").cast("long"),
    )


def sensor_room_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely rooms of the uncatalogued sensors over the reporting range."""
    return infer_sensor_rooms(tables.readings(spark, data_dir), tables.channels(spark, data_dir), tables.rooms(spark, data_dir))


def infer_held_out_rooms(
    readings: DataFrame, channels: DataFrame, rooms: DataFrame, date_from: str = REPORT_FROM, date_to: str = REPORT_TO,
    tolerance: float = MATCH_TOLERANCE_C, folds: int = ROOM_FOLDS,
) -> DataFrame:
    """What ``infer_sensor_rooms`` would find for every sensor if the catalogue
    did not list it.

    Sensors fall into folds by their name. A fold's sensors are judged by slot
    means, and read by channel types, that come from the other folds alone.
    All folds go through one plan: a catalogue line is copied to each fold that
    it may inform, after readings have shrunk to one row for each slot."""
    start_us, end_us = report_range(date_from, date_to)
    own = F.pmod(F.xxhash64("sensor_id"), F.lit(folds)).cast("int")
    every = F.sequence(F.lit(0), F.lit(folds - 1))
    catalogue = ingest.ingest_channels(channels)
    informing = catalogue.withColumn("fold", F.explode(F.filter(every, lambda fold: fold != own)))
    domain = location_domain(readings.sparkSession, rooms)
    measured = measured_channels(catalogue, domain).where(F.col("channel_type") == TEMPERATURE)
    per_fold = informing.join(measured.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi").withColumn("location_id", F.struct("fold", "location_id"))
    by_reading = tasks_for(readings)
    tasks = _most(by_reading, room_tasks(domain, start_us, end_us, copies=folds))
    partials = channel_slot_partials(readings, start_us, end_us, channels=measured, tasks=by_reading)
    stats = slot_stats(partials, per_fold, tasks=tasks).where(F.col("TempCnt") > 0)
    room_slots = stats.select(
        F.struct("Location.fold", F.unix_micros("TimeSlotStart").alias("us")).alias("slot"),
        F.col("Location.location_id").alias("Location"),
        F.col("TempAvg").alias("t"),
    )
    thermometers = channel_types_by_id(informing, "fold").where(F.col("channel_type") == TEMPERATURE)
    held_out = (
        ingest.dedup_readings(ingest.usable_readings(readings, start_us, end_us))
        .withColumn("fold", own)
        .join(thermometers, ["fold", "channel_id"])
        .select(
            "sensor_id",
            F.struct("fold", _slot_us(F.col("ts")).alias("us")).alias("slot"),
            celsius(finite_number(F.col("value"))).alias("c"),
        )
        .where(F.col("c").isNotNull())
    )
    return most_voted_rooms(nearest_room_votes(held_out, room_slots, tolerance, tasks))


def sensor_room_inference_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred room of each sensor whose room is known, next to that room,
    and the share of sensors that the inference gets right.

    A sensor's room is known if the catalogue gives it a single one, which is
    in the room list, and the sensor has readings."""
    readings, channels, rooms = tables.readings(spark, data_dir), tables.channels(spark, data_dir), tables.rooms(spark, data_dir)
    located = ingest.ingest_channels(channels).groupBy("sensor_id").agg(
        F.min("location_id").alias("location_id"), F.max("location_id").alias("_last")
    )
    known = (
        located.where(F.col("location_id") == F.col("_last"))
        .join(rooms, "location_id", "left_semi")
        .join(ingest.usable_readings(readings).select("sensor_id"), "sensor_id", "left_semi")
    )
    inferred = infer_held_out_rooms(readings, channels, rooms).select("sensor_id", F.col("Location").alias("inferred_location"))
    right = F.coalesce(F.col("location_id") == F.col("inferred_location"), F.lit(False))
    scored = _training_table(
        known.join(inferred, "sensor_id", "left").select("sensor_id", "location_id", "inferred_location", right.alias("correct"))
    )
    (accuracy,) = scored.agg(F.avg(F.col("correct").cast("int"))).first()
    return scored.withColumn("accuracy", F.lit(accuracy).cast("double"))
