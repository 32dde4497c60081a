"""Temperature percentiles of any span of days, from small daily summaries.

A summary is a quantile sketch of one room and day. Its size has a bound that
does not depend on the number of readings, and sketches of several days merge
into one, so no question about a span reads the readings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import REPORT_FROM, REPORT_TO, TEMPERATURE, fresh_dir
from slotwise.functions.time import check_date, utc_date
from slotwise.plans.analytics import room_measurements

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Values kept at each level of a sketch. Ranks are then off by less than half a
# percent of the readings, and a sketch takes 24 kB at most.
SKETCH_SIZE = 1000


def daily_summaries(measurements: DataFrame) -> DataFrame:
    """``(Location, day, summary)`` for each room and UTC day with temperatures."""
    temps = measurements.where(F.col("channel_type") == TEMPERATURE)
    summary = F.kll_sketch_agg_double("celsius", F.lit(SKETCH_SIZE)).alias("summary")
    return temps.groupBy("Location", utc_date(F.col("ts")).alias("day")).agg(summary)


def span_percentiles(summaries: DataFrame, date_from: str, date_to: str) -> DataFrame:
    """``(Location, first_day, last_day, temp_cnt, p50, p90, p99)`` for every span
    of days in ``[date_from, date_to)`` in which a room has temperatures.

    Spans that begin on one day are answered together: each day's summary is
    merged into those before it once."""
    first, last = F.lit(check_date(date_from, "date_from")), F.date_sub(F.lit(check_date(date_to, "date_to")), 1)
    days = F.sequence(first, last)
    in_range = F.col("day").between(first, last)
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "summary"))).alias("by_day")
    rooms = summaries.where(in_range).groupBy("Location").agg(by_day)

    answer = (
        "array<struct<first_day:date,last_day:date,temp_cnt:bigint," + ",".join(f"{name}:double" for name in PERCENTILES) + ">>"
    )
    nothing = F.struct(F.lit(None).cast("binary").alias("merged"), F.array().cast(answer).alias("answers"))

    def spans_from(start: Column) -> Column:
        def add_day(so_far: Column, day: Column) -> Column:
            own, before = F.try_element_at(F.col("by_day"), day), so_far["merged"]
            merged = F.when(before.isNull(), own).when(own.isNull(), before).otherwise(F.kll_sketch_merge_double(before, own))

            def answered(sketch: Column) -> Column:
                ranks = (F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(name) for name, p in PERCENTILES.items())
                row = F.struct(start.alias("first_day"), day.alias("last_day"), F.kll_sketch_get_n_double(sketch).alias("temp_cnt"), *ranks)
                return F.struct(
                    sketch.alias("merged"),
                    F.when(sketch.isNull(), so_far["answers"]).otherwise(F.concat(so_far["answers"], F.array(row))).alias("answers"),
                )

            return F.get(F.transform(F.array(merged), answered), F.lit(0))

        return F.aggregate(F.filter(days, lambda day: day >= start), nothing, add_day, lambda state: state["answers"])

    return rooms.select("Location", F.inline(F.flatten(F.transform(days, spans_from))))


def room_percentiles_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each room and day of the reporting range, and answer
    all of its spans from them."""
    path = fresh_dir(spark, "temperature-summaries")
    daily_summaries(room_measurements(spark, data_dir)).write.parquet(path)
    return span_percentiles(spark.read.parquet(path), REPORT_FROM, REPORT_TO)
