"""Instants as UTC microseconds, independent of the session time zone.

Every bucket, day and label here is computed from ``unix_micros`` with integer
arithmetic, so a job gives the same answer whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE_US = 60 * MICROS
HOUR_US = 3600 * MICROS
DAY_US = 86400 * MICROS

# Reading times as gateways send them: date, space or T, time, an optional
# fraction of up to six digits and an optional zone.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Report labels: local wall-clock text without a zone.
LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "Universal"}


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def parse_instant(text: Column) -> Column:
    """Read a reading time as an instant; anything else, including impossible
    dates such as 2024-02-30, gives null. Text without a zone is UTC.

    One pattern match validates the form, see ``valid_instant`` for the rest."""
    return F.when(text.rlike(INSTANT_PATTERN), valid_instant(text))


def valid_instant(text: Column) -> Column:
    """``parse_instant`` for text whose form is known to be valid, without the
    pattern match, which takes longer than the rest.

    Spark's cast reads both the space and the ``T`` separator. Under a UTC
    session, text without a zone is cast as it is; otherwise a ``Z`` is added so
    the session zone plays no part. Both plans give the same instants; the first
    skips a zone lookup per row."""
    if _session_is_utc():
        return text.try_cast("timestamp")
    zoned = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def parse_utc_label(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; other text gives null."""
    return F.when(text.rlike(LABEL_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, step_us: int, origin_us: int = 0) -> Column:
    """Start of the ``step_us`` bucket holding ``ts``, buckets counted from
    ``origin_us``."""
    offset = F.unix_micros(ts) - F.lit(origin_us)
    start = offset - F.pmod(offset, F.lit(step_us))
    return F.timestamp_micros(start + F.lit(origin_us))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, HOUR_US)


def local_hour(tz: str):
    """Bucket function: start of the wall-clock hour of ``tz`` holding an
    instant. Each instant is floored by its own UTC offset, so the two
    02:00 hours of a day when clocks go back stay apart and a +05:30 zone
    gets hours starting at :30 UTC."""

    def bucket(ts: Column) -> Column:
        us = F.unix_micros(ts)
        offset = F.unix_micros(F.from_utc_timestamp(ts, tz)) - us
        return F.timestamp_micros(us - F.pmod(us + offset, F.lit(HOUR_US)))

    return bucket


def utc_day_start(ts: Column) -> Column:
    return floor_to(ts, DAY_US)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def utc_iso_weekday(ts: Column) -> Column:
    """ISO weekday of the UTC date, 1 for Monday to 7 for Sunday."""
    days = (F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(DAY_US))) / F.lit(DAY_US)
    # 1970-01-01 was a Thursday, ISO weekday 4.
    return (F.pmod(days.cast("long") + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return ((diff - F.pmod(diff, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def utc_label(ts: Column) -> Column:
    """Render an instant as UTC ``yyyy-MM-dd HH:mm:ss`` (fractions dropped)."""
    us = F.unix_micros(ts)
    day_part = F.pmod(us, F.lit(DAY_US))
    days = ((us - day_part) / F.lit(DAY_US)).cast("int")
    secs = (day_part / F.lit(MICROS)).cast("long")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        two((secs / 3600).cast("long")),
        F.lit(":"),
        two(F.pmod((secs / 60).cast("long"), F.lit(60))),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def check_date(text: str, name: str) -> dt.date:
    """Validate an ISO ``yyyy-MM-dd`` parameter before any data is read."""
    if not isinstance(text, str) or not ISO_DATE.match(text):
        raise ValueError(f"{name} must be an ISO yyyy-MM-dd date, got {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar date: {text!r}") from exc


def midnight_micros(day: dt.date, tz: str = "UTC") -> int:
    """Instant of local midnight of ``day`` in ``tz``, as epoch microseconds."""
    local = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))
    return int(round(local.timestamp())) * MICROS


def report_range(date_from: str, date_to: str, tz: str = "UTC") -> tuple[int, int]:
    """Validated ``[start, end)`` of a report, in epoch microseconds."""
    start_day = check_date(date_from, "date_from")
    end_day = check_date(date_to, "date_to")
    if start_day >= end_day:
        raise ValueError(f"date_from {date_from} must be before date_to {date_to}")
    return midnight_micros(start_day, tz), midnight_micros(end_day, tz)


def in_range(ts: Column, start_us: int, end_us: int) -> Column:
    """``start <= ts < end``, false for null.

    ``ts`` is referenced once: when it is a parsed column, Catalyst copies its
    expression into every reference of a pushed-down filter, so one
    reference keeps the parse to one evaluation per row."""
    offset = F.unix_micros(ts) - F.lit(start_us)
    return F.coalesce(F.floor(offset / F.lit(end_us - start_us)) == 0, F.lit(False))
