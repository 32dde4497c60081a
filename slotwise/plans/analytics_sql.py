"""DuckDB statements of the exact analytics (see ``sql_common``). The
approximate and sampling jobs have none: their results are checked against
their stated error bounds instead."""

from slotwise.plans.reports_sql import DAILY_REPORT_SQL, SLOT_REPORT_ALL_ROOMS_SQL
from slotwise.plans.sql_common import CLEAN_CHANNELS_CTE, TYPED_READINGS_CTE, fdiv, measures_cte, rounded_celsius, utc_date_sql

_R0, _R1 = 1709510400000000, 1711584000000000  # 2024-03-04, 2024-03-28 UTC
_HOUR = 3600000000

_ROOM_MEASURES = f"""WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}, {measures_cte(_R0, _R1)},
rm AS (SELECT m.*, m.location_id AS Location, r.site, r.floor FROM measures m JOIN rooms r ON m.location_id = r.location_id)"""

_RANGE_MEASURES = f"WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}, {measures_cte(_R0, _R1)}"

_SLOTS = f"WITH rep AS ({SLOT_REPORT_ALL_ROOMS_SQL}), s AS (SELECT *, epoch_us(TimeSlotStart) AS us FROM rep)"

HEAVY_HITTER_SENSORS_SQL = """
SELECT sensor_id, count(*) AS rows, count(*) / (SELECT count(*) FROM readings) AS share FROM readings
WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) / (SELECT count(*) FROM readings) >= 0.01
"""

ROOM_TEMPERATURE_ANOMALIES_SQL = f"""
{_SLOTS},
k AS (SELECT *, CAST(round(TempAvg * 100) AS HUGEINT) AS k, (us % 86400000000) // {_HOUR} AS hod FROM s WHERE TempCnt > 0),
st AS (SELECT Location, hod, CAST(count(*) AS HUGEINT) AS n, sum(k) AS s1, sum(k * k) AS s2 FROM k GROUP BY ALL)
SELECT Location, TimeSlotStart, TempAvg, CAST(n * k - s1 AS DOUBLE) / sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE)) AS zscore
FROM k JOIN st USING (Location, hod)
WHERE n * s2 - s1 * s1 > 0 AND (n * k - s1) * (n * k - s1) > 9 * (n * s2 - s1 * s1)
"""

_HOURS = f"""{_SLOTS},
h AS (SELECT Location, us // {_HOUR} * {_HOUR} AS hour_us, sum(PresenceCnt) > 0 AS occ FROM s GROUP BY ALL)"""

OCCUPANCY_HOURS_SQL = f"""
{_HOURS}
SELECT Location, {utc_date_sql("hour_us")} AS day, count(*) FILTER (WHERE occ) AS occupied_hours,
  make_timestamptz(min(hour_us) FILTER (WHERE occ)) AS first_hour, make_timestamptz(max(hour_us) FILTER (WHERE occ)) AS last_hour
FROM h GROUP BY ALL
"""

OCCUPANCY_WEEK_PROFILE_SQL = f"""
{_HOURS}
SELECT Location, CAST(isodow(make_timestamptz(hour_us) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
  CAST((hour_us % 86400000000) // {_HOUR} AS INTEGER) AS hour,
  count(*) AS hours, count(*) FILTER (WHERE occ) AS occupied, count(*) FILTER (WHERE occ) / count(*) AS share
FROM h GROUP BY ALL
"""

READING_GAPS_SQL = f"""
WITH {TYPED_READINGS_CTE},
t AS (SELECT sensor_id, channel_id, ts_us, lag(ts_us) OVER (PARTITION BY sensor_id, channel_id ORDER BY ts_us) AS prev
      FROM typed WHERE ts_us >= {_R0} AND ts_us < {_R1})
SELECT sensor_id, channel_id, make_timestamptz(prev) AS gap_start, make_timestamptz(ts_us) AS gap_end,
  {fdiv("ts_us - prev", 1000000)} AS gap_seconds
FROM t WHERE ts_us - prev > 3600000000
"""

SLOT_COMPLETENESS_SQL = f"""
{_SLOTS}
SELECT Location, count(*) FILTER (WHERE TempCnt > 0) AS filled_slots, count(*) AS total_slots,
  count(*) FILTER (WHERE TempCnt > 0) / count(*) AS ratio
FROM s GROUP BY Location
"""

SENSOR_UPTIME_SQL = f"""
WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE},
a AS (SELECT sensor_id, channel_id, count(DISTINCT (ts_us - {_R0}) // 900000000) AS n FROM typed
      WHERE ts_us >= {_R0} AND ts_us < {_R1} GROUP BY ALL)
SELECT c.sensor_id, c.channel_id, c.channel_type, coalesce(a.n, 0) AS active_slots, coalesce(a.n, 0) / 2304 AS uptime
FROM clean_channels c LEFT JOIN a USING (sensor_id, channel_id)
"""

TOP_WARM_ROOMS_DAILY_SQL = f"""
WITH d AS ({DAILY_REPORT_SQL}),
r AS (SELECT CAST(TimeSlotStart AT TIME ZONE 'UTC' AS DATE) AS day, Location, TempAvg,
        row_number() OVER (PARTITION BY CAST(TimeSlotStart AT TIME ZONE 'UTC' AS DATE) ORDER BY TempAvg DESC, Location) AS rank
      FROM d WHERE TempAvg IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, Location, TempAvg FROM r WHERE rank <= 5
"""

ROOM_HOUR_PROFILE_PIVOT_SQL = (
    f"""
{_ROOM_MEASURES},
ph AS (SELECT Location, (ts_us % 86400000000) // {_HOUR} AS hod, {rounded_celsius("sum(f12)", "count(f12)")} AS m
       FROM rm WHERE f12 IS NOT NULL GROUP BY ALL)
SELECT Location, """
    + ", ".join(f"max(m) FILTER (WHERE hod = {h}) AS h{h:02d}" for h in range(24))
    + """
FROM ph GROUP BY Location
"""
)

ROLLING_HOUR_TEMPERATURE_SQL = f"""
{_SLOTS},
w AS (SELECT Location, TimeSlotStart,
        sum(CASE WHEN TempCnt > 0 THEN CAST(round(TempAvg * 100) AS HUGEINT) * TempCnt END)
          OVER (PARTITION BY Location ORDER BY us ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS x,
        sum(TempCnt) OVER (PARTITION BY Location ORDER BY us ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n
      FROM s)
SELECT Location, TimeSlotStart,
  CASE WHEN n > 0 THEN CAST(sign(x) * ((2 * abs(x) + n) // (2 * n)) AS DOUBLE) / 100.0 END AS rolling_avg,
  CAST(n AS BIGINT) AS window_cnt
FROM w
"""

PRESENCE_SESSIONS_SQL = f"""
{_SLOTS},
o AS (SELECT *, us // 900000000 - row_number() OVER (PARTITION BY Location ORDER BY us) AS run FROM s WHERE Presence)
SELECT Location, min(TimeSlotStart) AS session_start, max(TimeSlotStart) + INTERVAL 15 MINUTE AS session_end,
  count(*) AS slots, CAST(sum(PresenceCnt) AS BIGINT) AS presence_total
FROM o GROUP BY Location, run
"""

ASOF_TEMPERATURE_FOR_PRESENCE_SQL = f"""
{_RANGE_MEASURES},
p AS (SELECT sensor_id, ts_us, location_id FROM measures WHERE channel_type = 'presence' AND presence > 0),
t AS (SELECT sensor_id AS ts_sensor, ts_us AS t_us, location_id, {rounded_celsius("f12", "1")} AS temp_c
      FROM measures WHERE channel_type = 'temperature' AND f12 IS NOT NULL),
ranked AS (
  SELECT p.sensor_id, p.ts_us, p.location_id, t.t_us, t.ts_sensor, t.temp_c,
    row_number() OVER (PARTITION BY p.sensor_id, p.ts_us, p.location_id ORDER BY t.t_us DESC NULLS LAST, t.ts_sensor) AS rn
  FROM p LEFT JOIN t ON t.location_id = p.location_id AND t.t_us <= p.ts_us AND t.t_us >= p.ts_us - 1800000000
)
SELECT sensor_id, make_timestamptz(ts_us) AS ts, location_id AS Location, make_timestamptz(t_us) AS temp_ts,
  ts_sensor AS temp_sensor_id, temp_c
FROM ranked WHERE rn = 1
"""

SITE_FLOOR_ROLLUP_SQL = f"""
{_ROOM_MEASURES},
pr AS (SELECT site, floor, Location, sum(f12) AS s12, count(f12) AS n FROM rm WHERE f12 IS NOT NULL GROUP BY ALL),
g AS (SELECT site, floor, sum(s12) AS s12, sum(n) AS n, count(*) AS rooms, GROUPING(site, floor) AS gid
      FROM pr GROUP BY ROLLUP (site, floor))
SELECT CASE gid WHEN 0 THEN 'floor' WHEN 1 THEN 'site' ELSE 'all' END AS level, site, floor,
  {rounded_celsius("s12", "n")} AS temp_avg, CAST(n AS BIGINT) AS temp_cnt, rooms
FROM g
"""

SITE_DAILY_REPORT_SQL = f"""
{_ROOM_MEASURES},
d AS (SELECT *, {utc_date_sql("ts_us")} AS day FROM rm),
pr AS (SELECT site, day, Location, sum(f12) AS s12, count(f12) AS n, min(f12) AS lo, max(f12) AS hi, sum(presence) AS p
       FROM d GROUP BY ALL),
ps AS (SELECT site, day, sum(s12) AS s12, sum(n) AS n, min(lo) AS lo, max(hi) AS hi, coalesce(sum(p), 0) AS p,
         count(*) FILTER (WHERE p > 0) AS occ FROM pr GROUP BY ALL),
grid AS (SELECT DISTINCT r.site, CAST(make_timestamptz({_R0}) AS DATE) + CAST(g.generate_series AS INTEGER) AS day
         FROM rooms r, generate_series(0, 23) g)
SELECT grid.site, grid.day, {rounded_celsius("lo", "1")} AS TempMin, {rounded_celsius("hi", "1")} AS TempMax,
  {rounded_celsius("s12", "coalesce(n, 0)")} AS TempAvg, CAST(coalesce(n, 0) AS BIGINT) AS TempCnt,
  CAST(coalesce(p, 0) AS BIGINT) AS PresenceCnt, CAST(coalesce(occ, 0) AS BIGINT) AS occupied_rooms
FROM grid LEFT JOIN ps USING (site, day)
"""

COMFORT_VIOLATIONS_SQL = f"""
{_SLOTS},
b AS (SELECT *, CAST(round(TempAvg * 100) AS BIGINT) AS k FROM s
      WHERE Presence AND TempAvg IS NOT NULL AND (round(TempAvg * 100) < 2000 OR round(TempAvg * 100) > 2400))
SELECT Location, {utc_date_sql("us")} AS day, count(*) AS slots, min(TimeSlotStart) AS first_slot,
  arg_max(TempAvg, struct_pack(d := CASE WHEN k < 2000 THEN 2000 - k ELSE k - 2400 END, t := -us)) AS worst
FROM b GROUP BY ALL
"""

SENSOR_SPREAD_PER_SLOT_SQL = f"""
{_RANGE_MEASURES},
ps AS (SELECT {_R0} + (ts_us - {_R0}) // 900000000 * 900000000 AS slot_us, location_id AS Location, sensor_id,
         sum(f12) AS s12, CAST(count(f12) AS HUGEINT) AS n FROM measures WHERE f12 IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL),
sl AS (SELECT slot_us, Location, count(*) AS sensors,
         arg_max(struct_pack(s := s12, n := n), CAST(s12 AS DOUBLE) / CAST(n AS DOUBLE)) AS hi,
         arg_min(struct_pack(s := s12, n := n), CAST(s12 AS DOUBLE) / CAST(n AS DOUBLE)) AS lo
       FROM ps GROUP BY ALL),
x AS (SELECT *, hi.s * lo.n - lo.s * hi.n AS cr, 9 * hi.n * lo.n * 1000000000000 AS den FROM sl)
SELECT make_timestamptz(slot_us) AS TimeSlotStart, Location, sensors,
  CAST(sign(cr) * ((2 * abs(500 * cr) + den) // (2 * den)) AS DOUBLE) / 100.0 AS spread
FROM x WHERE sensors >= 2 AND 5 * cr > den
"""

TEMP_PRESENCE_CORRELATION_SQL = f"""
{_SLOTS},
k AS (SELECT Location, CAST(round(TempAvg * 100) AS HUGEINT) AS k, CAST(PresenceCnt AS HUGEINT) AS p FROM s WHERE TempCnt > 0),
g AS (SELECT Location, count(*) AS slots, CAST(count(*) AS HUGEINT) AS n, sum(k) AS sk, sum(p) AS sp,
        sum(k * k) AS skk, sum(p * p) AS spp, sum(k * p) AS skp FROM k GROUP BY Location)
SELECT Location, slots,
  CASE WHEN slots >= 2 AND n * skk - sk * sk > 0 AND n * spp - sp * sp > 0 THEN
    CAST(n * skp - sk * sp AS DOUBLE) / (sqrt(CAST(n * skk - sk * sk AS DOUBLE)) * sqrt(CAST(n * spp - sp * sp AS DOUBLE)))
  END AS correlation
FROM g
"""

EXACT_ROOM_MEDIAN_DAILY_SQL = f"""
{_ROOM_MEASURES},
d AS (SELECT Location, {utc_date_sql("ts_us")} AS day, f12 FROM rm WHERE f12 IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY Location, day ORDER BY f12) AS rn, count(*) OVER (PARTITION BY Location, day) AS n FROM d),
m AS (SELECT Location, day, any_value(n) AS temp_cnt,
        min(f12) FILTER (WHERE rn = (n + 1) // 2) AS lo, min(f12) FILTER (WHERE rn = n // 2 + 1) AS hi FROM r GROUP BY ALL)
SELECT Location, day, temp_cnt,
  {rounded_celsius("(lo + hi)", "2")} AS median
FROM m
"""

SENSOR_CALIBRATION_OFFSETS_SQL = f"""
{_RANGE_MEASURES},
means AS (
  SELECT ts_us // 900000000 AS slot, location_id AS Location, sensor_id,
    (CAST(sum(f12) AS DOUBLE) / 1000000000000 / count(f12) - 32) / 1.8 AS t
  FROM measures WHERE f12 IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
),
deviations AS (
  SELECT a.sensor_id, a.Location, any_value(a.t) - avg(b.t) AS d
  FROM means a JOIN means b ON a.slot = b.slot AND a.Location = b.Location AND a.sensor_id <> b.sensor_id
  GROUP BY a.slot, a.Location, a.sensor_id
)
SELECT sensor_id, Location, count(*) AS slots,
  CAST(round(CAST(median(d) AS DECIMAL(38,12)), 6) AS DOUBLE) AS "offset"
FROM deviations GROUP BY sensor_id, Location
"""
