"""Column functions: time parsing, exact rounding and report text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.functions import numbers, time


def _one(spark, col, data, schema="x string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col.alias("y")).collect()]


def test_parse_instant_forms(spark):
    texts = [
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01T10:00:00+01:00",
        "2024-03-01T10:00:00.5-02:30",
        "2024-03-01 10:00:00.123456",
        "2024-02-30 10:00:00",
        "24/03/2024 10:15",
        "not-a-time",
        "",
        None,
        "2024-03-01",
        "2024-03-01 10:00:00.1234567",
        " 2024-03-01 10:00:00",
    ]
    got = _one(spark, F.unix_micros(time.parse_instant(F.col("x"))), [(t,) for t in texts])
    base = 1709287200 * 1_000_000
    assert got[:6] == [base, base, base, base - 3600 * 1_000_000, base + 9000 * 1_000_000 + 500_000, base + 123456]
    assert got[6:] == [None] * 8


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, F.unix_micros(time.parse_instant(F.col("x"))), [("2024-03-01 10:00:00",), ("2024-03-01T10:00:00Z",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1709287200 * 1_000_000] * 2


def test_number_text(spark):
    texts = [" 68.4 ", "68,4", "NaN", "Infinity", "-1", "1e2", "5d", "--", "", None, "\t7\n", ".5", "1e400"]
    assert _one(spark, numbers.finite_number(F.col("x")), [(t,) for t in texts]) == [
        68.4, None, None, None, -1.0, 100.0, None, None, None, None, 7.0, 0.5, None,
    ]


def test_presence_truncates_toward_zero(spark):
    assert _one(spark, numbers.presence_count(F.col("x")), [("1.7",), ("-1.7",), ("2",), ("x",)]) == [1, -1, 2, None]
    largest = 2**63 - 1
    assert _one(spark, numbers.presence_count(F.col("x")), [("1e19",), ("-1e300",), ("1e999",)]) == [largest, -largest, None]


@pytest.mark.parametrize(
    "fahrenheit, n, expected",
    [
        ("68", 1, 20.0),
        ("70.5", 1, 21.39),
        ("138.5", 2, 20.69),  # sum of 68 and 70.5
        ("31.775", 1, -0.13),  # -0.125 exactly: half away from zero
        ("68.009", 1, 20.01),  # 20.005 exactly
        ("68.008", 1, 20.0),
        ("68.0089999", 1, 20.0),
        ("68.008999999999", 1, 20.0),
    ],
)
def test_celsius_rounding_is_exact(spark, fahrenheit, n, expected):
    df = spark.createDataFrame([(fahrenheit, n)], "f string, n long")
    got = df.select(numbers.celsius_rounded(F.col("f").cast(numbers.FAHRENHEIT_TYPE), F.col("n"))).first()[0]
    assert got == expected


def test_round_ratio_brute_force(spark):
    from fractions import Fraction

    pairs = [(a, b) for a in range(-40, 41) for b in (1, 2, 3, 4, 7, 8, 16)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(numbers.round_ratio(F.col("a"), F.col("b"))).collect()]
    for (a, b), g in zip(pairs, got):
        q = Fraction(a, b)
        want = int(abs(q) + Fraction(1, 2)) * (1 if q >= 0 else -1)
        assert g == want, (a, b, g, want)


def test_utc_label_and_dates(spark):
    ts = dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(time.utc_label(F.col("t")), time.utc_date(F.col("t")), time.utc_hour_of_day(F.col("t")), time.utc_iso_weekday(F.col("t"))).first()
    assert tuple(row) == ("2024-03-31 23:59:59", dt.date(2024, 3, 31), 23, 7)


def test_report_range_validates_before_any_job():
    with pytest.raises(ValueError):
        time.report_range("2024-03-28", "2024-03-04")
    with pytest.raises(ValueError):
        time.report_range("2024-3-4", "2024-03-28")
    with pytest.raises(ValueError):
        time.report_range("2024-02-30", "2024-03-28")
    assert time.report_range("2024-03-30", "2024-04-01", "Europe/Berlin") == (1711753200 * 10**6, 1711922400 * 10**6)
