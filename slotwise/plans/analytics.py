"""Analytics over the slot report and the typed measurements.

Statistics over rounded slot means are computed from exact integer sums of
hundredths, so a mean, a variance or a correlation is the same number whatever
order the partial sums were combined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.config import PRESENCE, REPORT_FROM, REPORT_TO, SLOT_SECONDS, TEMPERATURE
from slotwise.functions.numbers import WHOLE_LIMIT, capped_sum, celsius_of, celsius_rounded, hundredths, round_ratio, rounded
from slotwise.functions.time import (
    HOUR_US,
    MICROS,
    floor_to,
    report_range,
    seconds_between,
    utc_date,
    utc_hour,
    utc_hour_of_day,
    utc_iso_weekday,
)
from slotwise.operators import ingest
from slotwise.operators.ingest import CHANNEL_KEY
from slotwise.operators.measures import enrich, typed_measurements
from slotwise.operators.slots import channel_slot_partials, tasks_for
from slotwise.plans.reports import daily_report_query, slot_report_all_rooms
from slotwise.sources import tables

# Comfort band for occupied rooms, degrees Celsius, inclusive.
COMFORT_LOW = 20.0
COMFORT_HIGH = 24.0

TOP_ROOMS = 5
ANOMALY_SIGMAS = 3
SPREAD_LIMIT = 1.0
ASOF_WINDOW_S = 30 * 60
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
# Scales the largest doubles so that their squares stay finite.
TINY = 2.0**-520


def range_measurements(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Deduplicated temperature and presence readings in the reporting range,
    with their catalogue location (exact Fahrenheit kept for exact means)."""
    start_us, end_us = report_range(date_from, date_to)
    raw = tables.readings(spark, data_dir)
    rows = ingest.dedup_readings(ingest.usable_readings(raw, start_us, end_us))
    return typed_measurements(rows, ingest.ingest_channels(tables.channels(spark, data_dir)))


def room_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range measurements at locations that are rooms, with site and floor."""
    rooms = tables.rooms(spark, data_dir).select(F.col("location_id").alias("Location"), "site", "floor")
    return range_measurements(spark, data_dir).join(rooms, "Location")


def _temps(df: DataFrame) -> DataFrame:
    return df.where(F.col("channel_type") == TEMPERATURE)


def approx_room_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of room temperatures.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the group; accuracy 10,000 keeps the rank error far below
    one percent of the count."""
    t = _temps(room_measurements(spark, data_dir))
    q = F.percentile_approx("celsius", [0.5, 0.9], 10000)
    return (
        t.groupBy("Location", utc_date(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("temp_cnt"), q.alias("_q"))
        .select("Location", "day", "temp_cnt", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_sensors_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sensors reporting per building and day (HyperLogLog++)."""
    from slotwise.config import SPAN_FROM, SPAN_TO

    start_us, end_us = report_range(SPAN_FROM, SPAN_TO)
    typed = ingest.usable_readings(tables.readings(spark, data_dir), start_us, end_us)
    located = ingest.ingest_channels(tables.channels(spark, data_dir)).select(*CHANNEL_KEY, "location_id")
    rooms = tables.rooms(spark, data_dir).select("location_id", "site")
    rows = typed.join(located, CHANNEL_KEY).join(rooms, "location_id")
    return rows.groupBy("site", utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("sensor_id", 0.01).alias("sensors")
    )


def heavy_hitter_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors sending at least one percent of all reading rows.

    Counting per sensor is a partial aggregation, so even a sensor with a
    third of all rows costs one small record per input partition; the counts
    are therefore exact."""
    raw = tables.readings(spark, data_dir)
    counts = raw.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("rows"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.select("sensor_id", "rows", (F.col("rows") / total).alias("share")).where(
        F.col("sensor_id").isNotNull() & (F.col("share") >= HEAVY_SHARE)
    )


def sampled_readings(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """Each reading row kept independently with probability ``fraction``."""
    return tables.readings(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def _fahrenheit_sums() -> list[Column]:
    """Aggregates of typed readings from which ``_mean_celsius`` takes the mean."""
    return [
        F.sum("fahrenheit").alias("_s"),
        F.count("fahrenheit").alias("_exact"),
        F.sum("fahrenheit_double").alias("_double"),
        F.count("fahrenheit_double").alias("_n"),
    ]


def _summed_again() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("_s", "_exact", "_double", "_n")]


def _mean_celsius() -> Column:
    """The mean of all readings, exact where every one of them is."""
    n = F.coalesce(F.col("_n"), F.lit(0))
    return celsius_rounded(F.when(F.col("_exact") == n, F.col("_s")), n, F.col("_double"))


def _with_hundredths(report: DataFrame) -> DataFrame:
    return report.where(F.col("TempCnt") > 0).withColumn("_k", hundredths(F.col("TempAvg")).cast("decimal(38,0)"))


def room_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots whose mean is more than three standard deviations from the room's
    mean for that UTC hour of day.

    With k the slot mean in hundredths, n slots, S = sum k and
    Q = n * sum k^2 - S^2, a slot is flagged when Q > 0 and
    (n k - S)^2 > 9 Q, and its z-score is (n k - S) / sqrt(Q): exact integer
    tests, one rounding at the end. Hours with a mean too large for that are
    tested in double precision."""
    slots = _with_hundredths(slot_report_all_rooms(spark, data_dir)).withColumn("_hod", utc_hour_of_day(F.col("TimeSlotStart")))
    slots = slots.withColumn("_x", F.col("TempAvg") * TINY)
    stats = slots.groupBy("Location", "_hod").agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"),
        F.sum("_k").alias("_s"),
        F.sum(F.col("_k") * F.col("_k")).alias("_s2"),
        (F.count("_k") == F.count(F.lit(1))).alias("_whole"),
        F.avg("_x").alias("_mean"),
        F.stddev_pop("_x").alias("_sd"),
    )
    # merged, since either side grows with the rooms
    j = slots.join(stats.hint("merge"), ["Location", "_hod"])
    q = F.col("_n") * F.col("_s2") - F.col("_s") * F.col("_s")
    dev = F.col("_n") * F.col("_k") - F.col("_s")
    rough = (F.col("_x") - F.col("_mean")) / F.when(F.col("_sd") > 0, F.col("_sd"))
    far = F.when(F.col("_whole"), (q > 0) & (dev * dev > q * ANOMALY_SIGMAS * ANOMALY_SIGMAS)).otherwise(F.abs(rough) > ANOMALY_SIGMAS)
    zscore = F.when(F.col("_whole"), dev.cast("double") / F.sqrt(q.cast("double"))).otherwise(rough)
    return j.where(far).select("Location", "TimeSlotStart", "TempAvg", zscore.alias("zscore"))


def _hourly_occupancy(report: DataFrame) -> DataFrame:
    hours = report.groupBy("Location", utc_hour(F.col("TimeSlotStart")).alias("hour")).agg(capped_sum(F.col("PresenceCnt")).alias("_p"))
    return hours.withColumn("occupied", F.col("_p") > 0)


def occupancy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day: occupied hours and the first and last of them."""
    hours = _hourly_occupancy(slot_report_all_rooms(spark, data_dir))
    occ = F.col("occupied")
    return hours.groupBy("Location", utc_date(F.col("hour")).alias("day")).agg(
        F.count(F.when(occ, 1)).alias("occupied_hours"),
        F.min(F.when(occ, F.col("hour"))).alias("first_hour"),
        F.max(F.when(occ, F.col("hour"))).alias("last_hour"),
    )


def occupancy_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, ISO weekday and hour of day: the share of hours occupied."""
    hours = _hourly_occupancy(slot_report_all_rooms(spark, data_dir))
    g = hours.groupBy(
        "Location", utc_iso_weekday(F.col("hour")).alias("weekday"), utc_hour_of_day(F.col("hour")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("hours"), F.count(F.when(F.col("occupied"), 1)).alias("occupied"))
    return g.withColumn("share", F.col("occupied") / F.col("hours"))


def reading_gaps(spark: SparkSession, data_dir: str, gap_s: int = 3600) -> DataFrame:
    """Gaps longer than an hour between consecutive readings of a channel.

    Readings are first reduced to the earliest and latest instant per channel
    and hour. Two readings in one hour are less than an hour apart, so every
    long gap runs from the last reading of one non-empty hour to the first of
    the next; the window over a channel therefore sees at most one row per
    hour of the range, however many readings a busy sensor sends."""
    start_us, end_us = report_range(REPORT_FROM, REPORT_TO)
    typed = ingest.usable_readings(tables.readings(spark, data_dir), start_us, end_us)
    hours = typed.groupBy(*CHANNEL_KEY, utc_hour(F.col("ts")).alias("_h")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    w = Window.partitionBy(*CHANNEL_KEY).orderBy("_h")
    paired = hours.withColumn("gap_start", F.lag("_last").over(w)).where(F.col("gap_start").isNotNull())
    gaps = paired.where(F.unix_micros("_first") - F.unix_micros("gap_start") > F.lit(gap_s * MICROS))
    return gaps.select(
        *CHANNEL_KEY, "gap_start", F.col("_first").alias("gap_end"), seconds_between(F.col("_first"), F.col("gap_start")).alias("gap_seconds")
    )


def slot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, the share of slots in the range with temperature data."""
    report = slot_report_all_rooms(spark, data_dir)
    g = report.groupBy("Location").agg(
        F.count(F.when(F.col("TempCnt") > 0, 1)).alias("filled_slots"), F.count(F.lit(1)).alias("total_slots")
    )
    return g.withColumn("ratio", F.col("filled_slots") / F.col("total_slots"))


def sensor_uptime(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Per catalogued channel, the share of the range's slots with a reading."""
    start_us, end_us = report_range(date_from, date_to)
    total = (end_us - start_us) // (SLOT_SECONDS * MICROS)
    typed = ingest.usable_readings(tables.readings(spark, data_dir), start_us, end_us)
    active = (
        typed.select(*CHANNEL_KEY, floor_to(F.col("ts"), SLOT_SECONDS * MICROS, start_us).alias("_slot"))
        .distinct()
        .groupBy(*CHANNEL_KEY)
        .agg(F.count(F.lit(1)).alias("active_slots"))
    )
    cat = ingest.ingest_channels(tables.channels(spark, data_dir))
    j = cat.join(active, CHANNEL_KEY, "left").withColumn("active_slots", F.coalesce(F.col("active_slots"), F.lit(0)).cast("long"))
    return j.select(*CHANNEL_KEY, "channel_type", "active_slots", (F.col("active_slots") / F.lit(total)).alias("uptime"))


def _top_k(df: DataFrame, group: str, order: list[Column], k: int, spread_by: str, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` in ``order``, in two stages: the top k
    of each hash bucket of ``spread_by`` first, then the top k of those, so
    no task ranks more than a bucket's share of one group."""
    bucket = F.pmod(F.hash(F.col(spread_by)), F.lit(buckets))
    first = df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(*order)))
    second = first.where(F.col("_r") <= k).withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return second.where(F.col("rank") <= k).drop("_b", "_r")


def top_warm_rooms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the five rooms with the highest daily mean temperature."""
    daily = daily_report_query(spark, data_dir).where(F.col("TempAvg").isNotNull()).withColumn("day", utc_date(F.col("TimeSlotStart")))
    top = _top_k(daily, "day", [F.col("TempAvg").desc(), F.col("Location").asc()], TOP_ROOMS, "Location")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "Location", "TempAvg")


def room_hour_profile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's exact mean temperature by UTC hour of day, one column per hour."""
    t = _temps(room_measurements(spark, data_dir))
    per_hour = t.groupBy("Location", utc_hour_of_day(F.col("ts")).alias("_hod")).agg(*_fahrenheit_sums())
    wide = per_hour.withColumn("_mean", _mean_celsius()).groupBy("Location").pivot("_hod", list(range(24))).agg(F.first("_mean"))
    return wide.select("Location", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


def rolling_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing one-hour (four-slot) count-weighted mean temperature per room."""
    report = slot_report_all_rooms(spark, data_dir)
    w = Window.partitionBy("Location").orderBy("TimeSlotStart").rowsBetween(-3, 0)
    has_t = F.col("TempCnt") > 0
    x = F.sum(F.when(has_t, hundredths(F.col("TempAvg")) * F.col("TempCnt"))).over(w)
    n = F.sum(F.when(has_t, F.col("TempCnt")).otherwise(F.lit(0))).over(w)
    rough = F.sum(F.when(has_t, F.col("TempAvg") * F.col("TempCnt"))).over(w)
    far = F.max(F.when(has_t, F.abs("TempAvg"))).over(w)
    r = report.select("Location", "TimeSlotStart", x.alias("_x"), n.alias("window_cnt"), rough.alias("_double"), far.alias("_far"))
    exact = round_ratio(F.col("_x"), F.col("window_cnt")) / F.lit(100.0)
    mean = F.when(F.col("_far") < WHOLE_LIMIT, exact).otherwise(F.round(F.col("_double") / F.col("window_cnt"), 2))
    avg = F.when(F.col("window_cnt") > 0, mean)
    return r.select("Location", "TimeSlotStart", avg.cast("double").alias("rolling_avg"), F.col("window_cnt").cast("long"))


def presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive occupied slots per room, as sessions."""
    report = slot_report_all_rooms(spark, data_dir).where(F.col("Presence"))
    idx = (F.unix_micros("TimeSlotStart") / F.lit(SLOT_SECONDS * MICROS)).cast("long")
    w = Window.partitionBy("Location").orderBy("TimeSlotStart")
    runs = report.withColumn("_run", idx - F.row_number().over(w))
    return runs.groupBy("Location", "_run").agg(
        F.min("TimeSlotStart").alias("session_start"),
        (F.max("TimeSlotStart") + F.expr("INTERVAL 15 MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("slots"),
        capped_sum(F.col("PresenceCnt")).alias("presence_total"),
    ).drop("_run")


def asof_temperature_for_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each positive presence reading, the latest temperature reading of
    the same room in the 30 minutes up to it (ties to the least sensor).

    Readings are split into 30-minute buckets per room; each temperature is
    also copied into the following bucket, so one ordered window per room and
    bucket sees every candidate. No pairs are formed: the window carries the
    last temperature forward to each presence."""
    m = range_measurements(spark, data_dir)
    width = ASOF_WINDOW_S * MICROS
    us = F.unix_micros("ts")
    bucket = (us - F.pmod(us, F.lit(width))) / F.lit(width)
    temps = m.where(F.col("celsius").isNotNull() & F.col("Location").isNotNull()).select(
        "Location",
        bucket.cast("long").alias("_b"),
        "ts",
        F.lit(0).alias("_kind"),
        F.col("sensor_id").alias("_tsensor"),
        F.struct(F.col("ts").alias("temp_ts"), F.col("sensor_id").alias("temp_sensor_id"), celsius_rounded(F.col("fahrenheit"), F.lit(1), F.col("fahrenheit_double")).alias("temp_c")).alias("_t"),
        F.lit(None).cast("string").alias("sensor_id"),
    )
    carried = temps.withColumn("_b", F.col("_b") + 1)
    pres = m.where((F.col("channel_type") == PRESENCE) & (F.col("presence") > 0)).select(
        "Location",
        bucket.cast("long").alias("_b"),
        "ts",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_tsensor"),
        F.lit(None).cast(temps.schema["_t"].dataType).alias("_t"),
        "sensor_id",
    )
    events = temps.unionByName(carried).unionByName(pres)
    w = (
        Window.partitionBy("Location", "_b")
        .orderBy(F.col("ts"), F.col("_kind"), F.col("_tsensor").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = events.withColumn("_last", F.last("_t", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    fresh = F.unix_micros(F.col("_last.temp_ts")) >= F.unix_micros("ts") - F.lit(width)
    hit = F.col("_last").isNotNull() & fresh
    return latest.select(
        "sensor_id",
        "ts",
        "Location",
        F.when(hit, F.col("_last.temp_ts")).alias("temp_ts"),
        F.when(hit, F.col("_last.temp_sensor_id")).alias("temp_sensor_id"),
        F.when(hit, F.col("_last.temp_c")).alias("temp_c"),
    )


def site_floor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean temperature and counts by floor, by site and overall.

    Temperatures are first folded per room, then a single grouping-sets
    aggregation produces the three levels in one shuffle."""
    t = _temps(room_measurements(spark, data_dir))
    per_room = t.groupBy("site", "floor", "Location").agg(*_fahrenheit_sums())
    g = per_room.rollup("site", "floor").agg(
        *_summed_again(), F.count(F.lit(1)).alias("rooms"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "floor").when(F.col("_gid") == 1, "site").otherwise("all")
    return g.select(
        level.alias("level"), "site", "floor", _mean_celsius().alias("temp_avg"), F.col("_n").alias("temp_cnt"), "rooms"
    )


def site_daily_report(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """Per building and UTC day of the range: temperature statistics, presence
    and the number of occupied rooms, days without data included."""
    start_us, end_us = report_range(date_from, date_to)
    m = room_measurements(spark, data_dir).withColumn("day", utc_date(F.col("ts")))
    per_room = m.groupBy("site", "day", "Location").agg(
        *_fahrenheit_sums(),
        F.min("fahrenheit_double").alias("_min"),
        F.max("fahrenheit_double").alias("_max"),
        capped_sum(F.col("presence")).alias("_p"),
    )
    per_site = per_room.groupBy("site", "day").agg(
        *_summed_again(),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.coalesce(capped_sum(F.col("_p")), F.lit(0)).alias("PresenceCnt"),
        F.count(F.when(F.col("_p") > 0, 1)).alias("occupied_rooms"),
    )
    days = (end_us - start_us) // (86400 * MICROS)
    first_day = utc_date(F.timestamp_micros(F.lit(start_us)))
    grid = (
        tables.rooms(spark, data_dir)
        .select("site")
        .distinct()
        .select("site", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d"))
        .select("site", F.date_add(first_day, F.col("_d")).alias("day"))
    )
    j = grid.join(per_site, ["site", "day"], "left")
    return j.select(
        "site",
        "day",
        celsius_of(F.col("_min")).alias("TempMin"),
        celsius_of(F.col("_max")).alias("TempMax"),
        _mean_celsius().alias("TempAvg"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("TempCnt"),
        F.coalesce(F.col("PresenceCnt"), F.lit(0)).cast("long").alias("PresenceCnt"),
        F.coalesce(F.col("occupied_rooms"), F.lit(0)).cast("long").alias("occupied_rooms"),
    )


def comfort_violations(spark: SparkSession, data_dir: str, low: float = COMFORT_LOW, high: float = COMFORT_HIGH) -> DataFrame:
    """Per room and day, occupied slots whose mean lies outside the comfort band."""
    report = slot_report_all_rooms(spark, data_dir)
    k = F.round(F.col("TempAvg") * 100.0)
    lo, hi = int(round(low * 100)), int(round(high * 100))
    bad = report.where(F.col("Presence") & F.col("TempAvg").isNotNull() & ((k < lo) | (k > hi)))
    dist = F.when(k < lo, F.lit(lo) - k).otherwise(k - F.lit(hi))
    return bad.groupBy("Location", utc_date(F.col("TimeSlotStart")).alias("day")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("TimeSlotStart").alias("first_slot"),
        F.max_by("TempAvg", F.struct(dist, -F.unix_micros("TimeSlotStart"))).alias("worst"),
    )


def sensor_spread_per_slot(spark: SparkSession, data_dir: str, step_s: int = SLOT_SECONDS) -> DataFrame:
    """Slots where temperature sensors of one location disagree by more than
    one degree: the exact spread between the highest and lowest sensor mean."""
    start_us, _ = report_range(REPORT_FROM, REPORT_TO)
    t = _temps(range_measurements(spark, data_dir)).where(F.col("Location").isNotNull())
    per_sensor = t.groupBy(floor_to(F.col("ts"), step_s * MICROS, start_us).alias("TimeSlotStart"), "Location", "sensor_id").agg(
        *_fahrenheit_sums()
    )
    mean = F.col("_double") / F.col("_n")
    # in millionths, because products of decimals keep no more than six places
    exact = F.when(F.col("_exact") == F.col("_n"), F.col("_s") * F.lit(1_000_000))
    pair = F.struct(exact.alias("_s"), F.col("_n").cast("decimal(20,0)").alias("_n"), mean.alias("_mean"))
    per_slot = per_sensor.groupBy("TimeSlotStart", "Location").agg(
        F.count(F.lit(1)).alias("sensors"), F.max_by(pair, mean).alias("_hi"), F.min_by(pair, mean).alias("_lo")
    )
    cross = F.col("_hi._s") * F.col("_lo._n") - F.col("_lo._s") * F.col("_hi._n")
    den = F.col("_hi._n") * F.col("_lo._n") * F.lit(9_000_000)
    rough = (F.col("_hi._mean") - F.col("_lo._mean")) / 1.8
    spread = F.coalesce((round_ratio(cross * F.lit(500), den) / F.lit(100.0)).cast("double"), F.round(rough, 2))
    apart = F.coalesce(cross * F.lit(5) > den * F.lit(SPREAD_LIMIT), rough > SPREAD_LIMIT)
    return per_slot.where((F.col("sensors") >= 2) & apart).select(
        "TimeSlotStart", "Location", F.col("sensors").cast("long"), spread.alias("spread")
    )


def temp_presence_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, the Pearson correlation of slot mean temperature and slot
    presence count over slots with temperatures, from exact integer sums, or in
    double precision for rooms with values too large for these."""
    few = F.when(F.abs("PresenceCnt") < 10**9, F.col("PresenceCnt"))
    slots = _with_hundredths(slot_report_all_rooms(spark, data_dir)).withColumn("_p", few.cast("decimal(38,0)"))
    g = slots.groupBy("Location").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("_k").alias("_sk"),
        F.sum("_p").alias("_sp"),
        F.sum(F.col("_k") * F.col("_k")).alias("_skk"),
        F.sum(F.col("_p") * F.col("_p")).alias("_spp"),
        F.sum(F.col("_k") * F.col("_p")).alias("_skp"),
        F.count(F.col("_k") + F.col("_p")).alias("_whole"),
        F.covar_pop(F.col("TempAvg") * TINY, F.col("PresenceCnt").cast("double")).alias("_cov"),
        (F.stddev_pop(F.col("TempAvg") * TINY) * F.stddev_pop("PresenceCnt")).alias("_sds"),
    )
    n = F.col("slots").cast("decimal(38,0)")
    cov = n * F.col("_skp") - F.col("_sk") * F.col("_sp")
    vk = n * F.col("_skk") - F.col("_sk") * F.col("_sk")
    vp = n * F.col("_spp") - F.col("_sp") * F.col("_sp")
    r = cov.cast("double") / (F.sqrt(vk.cast("double")) * F.sqrt(vp.cast("double")))
    rough = F.col("_cov") / F.when(F.col("_sds") > 0, F.col("_sds"))
    exact = F.when((F.col("slots") >= 2) & (vk > 0) & (vp > 0), r)
    return g.select("Location", "slots", F.when(F.col("_whole") == F.col("slots"), exact).otherwise(rough).alias("correlation"))


def exact_room_median_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day, the exact median of the day's temperature readings.

    Readings are counted per distinct value first, so the ranking window over
    a room-day holds one row per distinct temperature, not one per reading."""
    t = _temps(room_measurements(spark, data_dir)).withColumn("day", utc_date(F.col("ts")))
    values = t.groupBy("Location", "day", "fahrenheit_double", "fahrenheit").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("Location", "day").orderBy("fahrenheit_double", "fahrenheit")
    value = F.struct("fahrenheit_double", "fahrenheit")
    ranked = values.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy("Location", "day"))
    )
    lo = ((F.col("_n") + 1) / 2).cast("long")
    hi = (F.col("_n") / 2).cast("long") + 1

    def covers(r: Column) -> Column:
        return (F.col("_cum") - F.col("_c") < r) & (F.col("_cum") >= r)

    g = ranked.groupBy("Location", "day").agg(
        F.first("_n").alias("temp_cnt"),
        F.min(F.when(covers(lo), value)).alias("_lo"),
        F.min(F.when(covers(hi), value)).alias("_hi"),
    )
    both = lambda name: F.col(f"_lo.{name}") + F.col(f"_hi.{name}")
    med = celsius_rounded(both("fahrenheit"), F.lit(2), both("fahrenheit_double"))
    return g.select("Location", "day", F.col("temp_cnt").cast("long"), med.cast("double").alias("median"))


def sensor_calibration_offsets(spark: SparkSession, data_dir: str, date_from: str = REPORT_FROM, date_to: str = REPORT_TO) -> DataFrame:
    """How far each temperature sensor reads above or below the others in its
    room: the median over all slots of its mean less the mean of the others'.

    Readings shrink to one row for each channel and slot first. Differences are
    taken in Fahrenheit, where the readings are exact, and then scaled."""
    start_us, end_us = report_range(date_from, date_to)
    located = (F.col("channel_type") == TEMPERATURE) & F.col("location_id").isNotNull()
    thermometers = ingest.ingest_channels(tables.channels(spark, data_dir)).where(located)
    readings = tables.readings(spark, data_dir)
    partials = channel_slot_partials(readings, start_us, end_us, channels=thermometers, tasks=tasks_for(readings)).where("t_n > 0")
    exact = F.when(F.sum("t_exact") == F.sum("t_n"), F.sum("t_sum").cast("double"))
    means = (
        enrich(partials, thermometers)
        .groupBy("slot", F.col("location_id").alias("Location"), "sensor_id")
        .agg((F.coalesce(exact, F.sum("t_double")) / F.sum("t_n")).alias("mean"))
    )
    room = Window.partitionBy("slot", "Location")
    others = F.col("sensors") - 1
    deviations = (
        means.withColumn("sensors", F.count("mean").over(room))
        .withColumn("total", F.sum("mean").over(room))
        .where("sensors > 1")
        .withColumn("deviation", (F.col("mean") - (F.col("total") - F.col("mean")) / others) / F.lit(1.8))
    )
    return deviations.groupBy("sensor_id", "Location").agg(
        F.count("deviation").alias("slots"), rounded(F.median("deviation"), 6).alias("offset")
    )
