"""DuckDB statements of the slot, hourly and daily reports, for checking the
Spark jobs (see ``sql_common``)."""

from slotwise.plans.sql_common import CLEAN_CHANNELS_CTE, TYPED_READINGS_CTE, measures_cte, rounded_celsius

_START = 1709510400000000  # 2024-03-04 00:00:00 UTC
_END = 1711584000000000  # 2024-03-28 00:00:00 UTC
_SLOT = 900000000


def slot_stats_cte(start_us: int, end_us: int) -> str:
    return f"""
slot_stats AS (
  SELECT {start_us} + (ts_us - {start_us}) // {_SLOT} * {_SLOT} AS slot_us, location_id AS Location,
    {rounded_celsius("min(f12)", "1")} AS TempMin,
    {rounded_celsius("max(f12)", "1")} AS TempMax,
    {rounded_celsius("sum(f12)", "count(f12)")} AS TempAvg,
    count(f12) AS TempCnt,
    CAST(coalesce(sum(presence), 0) AS BIGINT) AS PresenceCnt,
    count(presence) AS PresenceN
  FROM measures GROUP BY ALL
)"""


def slot_report_sql(locations_sql: str, start_us: int = _START, end_us: int = _END) -> str:
    """Dense slot report over the locations that ``locations_sql`` selects."""
    return f"""
WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}, {measures_cte(start_us, end_us)}, {slot_stats_cte(start_us, end_us)},
locs AS ({locations_sql}),
grid AS (SELECT s.generate_series AS slot_us, l.Location FROM generate_series({start_us}, {end_us - _SLOT}, {_SLOT}) s, locs l)
SELECT make_timestamptz(g.slot_us) AS TimeSlotStart, g.Location, TempMin, TempMax, TempAvg,
  coalesce(TempCnt, 0) AS TempCnt, coalesce(PresenceCnt, 0) > 0 AS Presence, coalesce(PresenceCnt, 0) AS PresenceCnt
FROM grid g LEFT JOIN slot_stats s ON g.slot_us = s.slot_us AND g.Location = s.Location
"""


DEFAULT_ROOMS_SQL = "SELECT * FROM (VALUES ('Room 0'), ('Room 1'), ('Room 2')) v(Location)"
ALL_ROOMS_SQL = "SELECT DISTINCT location_id AS Location FROM rooms WHERE location_id IS NOT NULL"

SLOT_REPORT_SQL = slot_report_sql(DEFAULT_ROOMS_SQL)
SLOT_REPORT_ALL_ROOMS_SQL = slot_report_sql(ALL_ROOMS_SQL)
# Europe/Berlin midnights of 2024-03-30 and 2024-04-01.
SLOT_REPORT_LOCAL_TIME_SQL = slot_report_sql(DEFAULT_ROOMS_SQL, 1711753200000000, 1711922400000000)

SPARSE_SLOT_STATS_SQL = f"""
WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}, {measures_cte(_START, _END)}, {slot_stats_cte(_START, _END)}
SELECT make_timestamptz(slot_us) AS TimeSlotStart, Location, TempMin, TempMax, TempAvg, TempCnt,
  PresenceCnt > 0 AS Presence, PresenceCnt
FROM slot_stats WHERE Location IS NOT NULL AND (TempCnt > 0 OR PresenceN > 0)
"""


def _rollup_sql(slot_sql: str, bucket_us: int, rounding: str) -> str:
    if rounding == "stepwise":
        mean = """list_reduce(
        list(struct_pack(a := TempAvg, m := TempCnt) ORDER BY slot_us) FILTER (WHERE TempCnt > 0),
        lambda acc, x: struct_pack(a := floor((acc.a * acc.m + x.a * x.m) / (acc.m + x.m) * 100 + 0.5) / 100,
                                m := acc.m + x.m)).a"""
    else:
        mean = """CAST(floor((2 * sum(CAST(round(TempAvg * 100) AS BIGINT) * TempCnt) FILTER (WHERE TempCnt > 0)
                  + sum(TempCnt) FILTER (WHERE TempCnt > 0))
                 / (2 * sum(TempCnt) FILTER (WHERE TempCnt > 0))) AS DOUBLE) / 100.0"""
    return f"""
WITH slots AS ({slot_sql}),
s AS (SELECT *, epoch_us(TimeSlotStart) AS slot_us FROM slots)
SELECT make_timestamptz(slot_us // {bucket_us} * {bucket_us}) AS TimeSlotStart, Location,
  min(TempMin) FILTER (WHERE TempCnt > 0) AS TempMin,
  max(TempMax) FILTER (WHERE TempCnt > 0) AS TempMax,
  CASE WHEN sum(TempCnt) > 0 THEN {mean} END AS TempAvg,
  CAST(sum(TempCnt) AS BIGINT) AS TempCnt,
  sum(PresenceCnt) > 0 AS Presence,
  CAST(sum(PresenceCnt) AS BIGINT) AS PresenceCnt
FROM s GROUP BY 1, 2
"""


HOURLY_REPORT_SQL = _rollup_sql(SLOT_REPORT_SQL, 3600000000, "stepwise")
HOURLY_REPORT_ONCE_ROUNDING_SQL = _rollup_sql(SLOT_REPORT_SQL, 3600000000, "once")
DAILY_REPORT_SQL = _rollup_sql(SLOT_REPORT_ALL_ROOMS_SQL, 86400000000, "once")
