"""Carry-forward and interpolation on small made-up series, checked against
values worked out by hand."""

from pyspark.sql import functions as F

from slotwise.operators.fill import carry_forward, interpolate_hundredths

ROWS = [
    # series, second, value (None = empty bucket)
    ("a", 0, None),
    ("a", 900, 10.0),
    ("a", 1800, None),
    ("a", 2700, None),
    ("a", 3600, 10.01),
    ("a", 4500, None),
    ("b", 0, -0.01),
    ("b", 900, None),
    ("b", 1800, -0.02),
    ("c", 0, None),
    ("c", 900, None),
    ("d", 0, None),
    ("d", 900, 5.5),
    ("d", 1800, None),
]


def _df(spark):
    return spark.createDataFrame(ROWS, "k string, s long, v double")


def test_carry_forward(spark):
    out = carry_forward(_df(spark), "k", "s", F.col("v"), F.col("v").isNotNull())
    got = {(r.k, r.s): (r.carried, r.age) for r in out.collect()}
    assert got[("a", 0)] == (None, None)
    assert got[("a", 900)] == (10.0, 0)
    assert got[("a", 2700)] == (10.0, 2)
    assert got[("a", 4500)] == (10.01, 1)
    assert got[("b", 900)] == (-0.01, 1)
    assert got[("c", 900)] == (None, None)
    assert got[("d", 1800)] == (5.5, 1)


def test_interpolate(spark):
    out = interpolate_hundredths(_df(spark), "k", F.col("s"), F.col("v"), F.col("v").isNotNull())
    got = {(r.k, r.s): r.interpolated for r in out.collect()}
    # 1000 + 1/3 and 1000 + 2/3 hundredths.
    assert got[("a", 1800)] == 10.0
    assert got[("a", 2700)] == 10.01
    # Halfway between -1 and -2 hundredths is a tie, rounded away from zero.
    assert got[("b", 900)] == -0.02
    # Present rows, rows before the first or after the last point and series
    # without points get nothing.
    for key in [("a", 0), ("a", 900), ("a", 4500), ("c", 0), ("c", 900), ("d", 0), ("d", 1800)]:
        assert got[key] is None
