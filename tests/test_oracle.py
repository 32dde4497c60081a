"""Every exact query against an independent DuckDB statement of it, on the
regular tables and on the small set with nulls, repeats and repeated keys."""

import os

import pytest

from slotwise.plans import (
    audits,
    audits_sql,
)
from tests.conftest import data_root
from tests.oracle import duck, duck_rows, spark_rows

_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck(folder)
    return _cons[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_battery_lines_match_duckdb(spark, tables):
    """Sums of doubles depend on their order, so the lines agree up to noise."""
    folder = os.path.join(data_root(), tables)
    _, found = spark_rows(audits.battery_forecast(spark, folder))
    _, expected = duck_rows(_con(folder), audits_sql.BATTERY_FORECAST_SQL)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    for a, b in zip(found, expected):
        assert a[4:] == pytest.approx(b[4:], rel=1e-9)
