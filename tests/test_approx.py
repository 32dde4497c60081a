"""Approximate and sampling queries against brute force on the same tables."""

import math

from pyspark.sql import functions as F

from slotwise.functions.time import utc_date
from slotwise.plans import analytics
from slotwise.sources import tables


def test_percentiles_within_rank_tolerance(spark, sf001):
    got = {(r.Location, r.day): r for r in analytics.approx_room_percentiles(spark, sf001).collect()}
    t = analytics.room_measurements(spark, sf001).where(F.col("channel_type") == "temperature")
    groups = t.groupBy("Location", utc_date(F.col("ts")).alias("day")).agg(F.sort_array(F.collect_list("celsius")).alias("v")).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.Location, g.day)]
        values = g.v
        n = len(values)
        assert r.temp_cnt == n
        slack = max(1, math.ceil(0.01 * n))
        for p, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_distinct_sensors_within_five_percent(spark, sf001):
    from slotwise.config import SPAN_FROM, SPAN_TO
    from slotwise.functions.time import in_range, report_range
    from slotwise.operators import ingest

    got = {(r.site, r.day): r.sensors for r in analytics.approx_distinct_sensors_per_site(spark, sf001).collect()}
    start, end = report_range(SPAN_FROM, SPAN_TO)
    typed = ingest.ingest_readings(tables.readings(spark, sf001)).where(in_range(F.col("ts"), start, end))
    cat = ingest.ingest_channels(tables.channels(spark, sf001)).select("sensor_id", "channel_id", "location_id")
    rooms = tables.rooms(spark, sf001).select("location_id", "site")
    exact = (
        typed.join(cat, ["sensor_id", "channel_id"]).join(rooms, "location_id")
        .groupBy("site", utc_date(F.col("ts")).alias("day")).agg(F.count_distinct("sensor_id").alias("n")).collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.site, r.day)] - r.n) <= 0.05 * r.n


def test_heavy_hitters(spark, sf001):
    got = {r.sensor_id: r for r in analytics.heavy_hitter_sensors(spark, sf001).collect()}
    raw = tables.readings(spark, sf001)
    total = raw.count()
    for r in raw.groupBy("sensor_id").count().collect():
        share = r["count"] / total
        if r.sensor_id is None:
            assert None not in got
        elif share >= 0.01:
            assert got[r.sensor_id].rows == r["count"]
        elif share < 0.009:
            assert r.sensor_id not in got


def test_sample_size_and_membership(spark, sf001):
    raw = tables.readings(spark, sf001)
    n = raw.count()
    sample = analytics.sampled_readings(spark, sf001)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    cols = raw.columns
    over = (
        sample.groupBy(*cols).count().alias("s")
        .join(raw.groupBy(*cols).count().alias("r"), [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols], "left")
        .where(F.col("r.count").isNull() | (F.col("s.count") > F.col("r.count")))
    )
    assert over.count() == 0
