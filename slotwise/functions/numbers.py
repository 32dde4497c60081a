"""Reading values: numeric text, Celsius conversion and exact rounding.

Sensors send text. A value counts as a number when, without surrounding white
space, it is plain decimal notation with an optional exponent; comma decimals,
``NaN``, ``Infinity`` and error texts do not count. Means and rounding use
exact decimal arithmetic, so a half-cent tie never depends on floating-point
noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space stripped around a value before it is read as a number.
WHITE_SPACE = " \t\n\r\f\u000b"

# Fahrenheit readings are held exactly as decimals, with all digits that sensors
# send and a double tells apart.
FAHRENHEIT_TYPE = "decimal(26,12)"

# Hundredths of a degree are whole numbers of 64 bits up to here, and far beyond.
EXACT_LIMIT = 1e13

# Temperatures further from zero are sensor faults. Below, sums of hundredths
# fit into 64 bits; beyond, means are worked out in double precision.
WHOLE_LIMIT = 1e7

_LONG_MAX = (1 << 63) - 1


def number_text(value: Column) -> Column:
    """The value without surrounding white space, or null unless it is a number."""
    stripped = F.trim(value, F.lit(WHITE_SPACE))
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped)


def finite_number(value: Column) -> Column:
    """The value as a finite double, or null. Number text never reads as
    ``NaN``; only an exponent beyond the double range gives infinity."""
    d = number_text(value).try_cast("double")
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def fahrenheit_exact(value: Column) -> Column:
    """A temperature reading as an exact decimal, or null when it is not a
    finite number that fits. Number text is finite exactly when the decimal
    cast succeeds, since ``NaN`` and ``Infinity`` are not number text."""
    return number_text(value).try_cast(FAHRENHEIT_TYPE)


def celsius(fahrenheit: Column) -> Column:
    """(F - 32) / 1.8 in double precision."""
    return (fahrenheit.cast("double") - F.lit(32.0)) / F.lit(1.8)


def presence_count(value: Column) -> Column:
    """A presence reading truncated toward zero, or null. A number too large
    for 64 bits stays at the largest or smallest such integer."""
    number = finite_number(value)
    limit = F.when(number > 0, F.lit(_LONG_MAX)).when(number < 0, F.lit(-_LONG_MAX))
    return F.coalesce(number.try_cast("long"), limit)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer quotient of two integer or decimal columns, truncated
    toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly,
    for a decimal or integer ``num`` and a positive ``den``."""
    whole = int_div(F.abs(num) * F.lit(2) + den, den * F.lit(2))
    return F.when(num < 0, -whole).otherwise(whole)


def floor_ratio(num: Column, den: Column) -> Column:
    """``floor(num / den)`` exactly, for integers and a positive ``den``."""
    return int_div(num - F.pmod(num, den), den)


def celsius_hundredths(fahrenheit_sum: Column, count: Column) -> Column:
    """Mean Celsius value of ``count`` readings whose exact Fahrenheit values
    sum to ``fahrenheit_sum``, in hundredths of a degree, rounded half away
    from zero. The mean is 5 (S - 32 n) / (9 n); in hundredths that is
    500 (S - 32 n) / (9 n). Both sides are taken in millionths, because decimal
    arithmetic keeps no more than six places of large numbers."""
    n = count.cast("decimal(20,0)")
    num = (fahrenheit_sum * F.lit(1_000_000) - n * F.lit(32_000_000)) * F.lit(500)
    return F.when(count > 0, round_ratio(num, n * F.lit(9_000_000)))


def celsius_rounded(fahrenheit_sum: Column, count: Column, double_sum: Column | None = None) -> Column:
    """Mean Celsius value rounded half away from zero to 2 places, as a double;
    null when ``count`` is 0.

    The mean is exact up to ``EXACT_LIMIT``. Beyond it, or where the exact sum
    is null because a value did not fit, it comes from ``double_sum``."""
    total = fahrenheit_sum.cast("double") if double_sum is None else double_sum
    exact = (celsius_hundredths(fahrenheit_sum, count) / F.lit(100.0)).cast("double")
    fits = F.abs(fahrenheit_sum.cast("double")) < count * F.lit(EXACT_LIMIT)
    return F.when(count > 0, F.when(fits, exact).otherwise(F.round(celsius(total / count), 2)))


def celsius_of(fahrenheit: Column) -> Column:
    """One finite reading in Celsius, rounded as a mean of one would be."""
    return celsius_rounded(fahrenheit.try_cast(FAHRENHEIT_TYPE), F.lit(1), fahrenheit)


def hundredths(x: Column) -> Column:
    """A double that is a whole number of hundredths, as that integer; null
    from ``WHOLE_LIMIT`` on."""
    return F.when(F.abs(x) < F.lit(WHOLE_LIMIT), F.round(x * F.lit(100.0)).try_cast("long"))


def capped_sum(x: Column) -> Column:
    """Aggregate: the sum of a 64-bit integer column. A sum that does not fit
    stays at the largest or smallest such integer."""
    limit = F.when(F.avg(x) < 0, F.lit(-_LONG_MAX)).otherwise(F.lit(_LONG_MAX))
    return F.when(F.count(x) > 0, F.coalesce(F.try_sum(x), limit))


def rounded(x: Column, places: int) -> Column:
    """Round a double half away from zero via its decimal text, so the result
    does not depend on binary noise seven places further on. A double too
    large for that has no such places and stays as it is."""
    return F.coalesce(F.round(x.try_cast(f"decimal(38,{places + 7})"), places).cast("double"), x)


def round2(x: Column) -> Column:
    """A double rounded half away from zero to 2 places."""
    return rounded(x, 2)
