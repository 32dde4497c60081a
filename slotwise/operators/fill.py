"""Filling empty buckets of a dense series from their neighbours.

Both operators run one window over each series, ordered by time. The input is
a dense grid (one row per series and bucket), so a window partition holds one
row per bucket of the range, whatever the reading volume behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.numbers import hundredths, round_ratio


def carry_forward(df: DataFrame, series: str, order: str, value: Column, present: Column) -> DataFrame:
    """Add ``carried`` (the value of the latest row at or before this one of
    the same series where ``present`` holds) and ``age`` (how many rows back
    that row is, 0 for the row itself). Both are null before the first
    present row of the series."""
    w = Window.partitionBy(series).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.row_number().over(w)
    return (
        df.withColumn("_pos", pos)
        .withColumn("carried", F.last(F.when(present, value), ignorenulls=True).over(upto))
        .withColumn("_from", F.last(F.when(present, F.col("_pos")), ignorenulls=True).over(upto))
        .withColumn("age", (F.col("_pos") - F.col("_from")).cast("long"))
        .drop("_pos", "_from")
    )


def interpolate_hundredths(df: DataFrame, series: str, at_s: Column, value: Column, present: Column) -> DataFrame:
    """Add ``interpolated``: for a row where ``present`` does not hold but the
    series has present rows both before and after it, the value at ``at_s``
    (whole seconds) on the line through the nearest earlier and later present
    points; otherwise null. ``value`` is a whole number of hundredths, and the
    result is rounded half away from zero to hundredths exactly; next to a
    value too large for that it is worked out in double precision."""
    point = F.struct(at_s.cast("long").alias("s"), hundredths(value).alias("h"), value.alias("v"))
    base = df.withColumn("_s", at_s.cast("long")).withColumn("_point", F.when(present, point))
    # Both ends come from running frames (one forward in time, one
    # backward), which Spark updates row by row; a frame reaching to the end
    # of the partition would be recomputed for every row.
    before = Window.partitionBy(series).orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(series).orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = base.withColumn("_a", F.last("_point", ignorenulls=True).over(before)).withColumn(
        "_b", F.last("_point", ignorenulls=True).over(after)
    )
    a, b = F.col("_a"), F.col("_b")
    span, gone = b["s"] - a["s"], F.col("_s") - a["s"]
    whole = lambda x: x.cast("decimal(20,0)")
    num = whole(a["h"]) * whole(span) + whole(b["h"] - a["h"]) * whole(gone)
    exact = (round_ratio(num, whole(span)) / F.lit(100.0)).cast("double")
    rough = F.round(a["v"] + (b["v"] - a["v"]) * (gone / span), 2)
    inside = F.col("_point").isNull() & a.isNotNull() & b.isNotNull()
    return ends.withColumn("interpolated", F.when(inside, F.coalesce(exact, rough))).drop("_s", "_point", "_a", "_b")
