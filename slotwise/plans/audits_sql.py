"""DuckDB statements of the audits (see ``sql_common``)."""

from slotwise.plans.sql_common import (
    CLEAN_CHANNELS_CTE,
    NUMBER_TEXT,
    PARSED_READINGS_CTE,
    TYPED_READINGS_CTE,
    fdiv,
    measures_cte,
    utc_date_sql,
)

_R0, _R1 = 1709510400000000, 1711584000000000  # 2024-03-04, 2024-03-28 UTC
_S0, _S1 = 1709251200000000, 1711929600000000  # 2024-03-01, 2024-04-01 UTC
_LAST_DAY = 1711843200000000  # 2024-03-31 UTC
_BASE = f"WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}"

DUPLICATE_READING_CONFLICTS_SQL = f"""
WITH {PARSED_READINGS_CTE},
u AS (SELECT * FROM parsed WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL AND ts_us IS NOT NULL),
k AS (SELECT sensor_id, channel_id, ts_us, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS vals,
        count(*) AS rows FROM u GROUP BY ALL)
SELECT sensor_id, channel_id, make_timestamptz(ts_us) AS ts, vals AS "values", rows, vals[1] AS kept
FROM k WHERE len(vals) >= 2
"""

ORPHAN_READINGS_SQL = f"""
{_BASE},
v AS (SELECT sensor_id, channel_id, count(*) AS readings, min(ts_us) AS f, max(ts_us) AS l FROM typed GROUP BY ALL)
SELECT v.sensor_id, v.channel_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = v.sensor_id) THEN 'unknown_sensor'
       WHEN NOT EXISTS (SELECT 1 FROM channels c WHERE c.sensor_id = v.sensor_id AND c.channel_id = v.channel_id)
         THEN 'unknown_channel'
       ELSE 'unlisted_type' END AS reason,
  readings, make_timestamptz(f) AS first_ts, make_timestamptz(l) AS last_ts
FROM v ANTI JOIN clean_channels c USING (sensor_id, channel_id)
"""

SILENT_CHANNELS_SQL = f"""
{_BASE},
a AS (SELECT sensor_id, channel_id, max(ts_us) AS l,
        count(*) FILTER (WHERE ts_us >= {_R0} AND ts_us < {_R1}) AS n FROM typed GROUP BY ALL)
SELECT c.sensor_id, c.channel_id, c.channel_type, c.location_id, make_timestamptz(a.l) AS last_ts
FROM clean_channels c LEFT JOIN a USING (sensor_id, channel_id) WHERE coalesce(a.n, 0) = 0
"""

ROOMS_WITHOUT_SENSORS_SQL = f"""
WITH {CLEAN_CHANNELS_CTE}
SELECT location_id, site, floor FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM clean_channels c WHERE c.location_id = r.location_id)
"""

CATALOGUE_CONFLICTS_SQL = f"""
WITH {CLEAN_CHANNELS_CTE},
l AS (SELECT sensor_id, channel_id, channel_type, trim(location_id, ' ') AS location_id FROM channels
      WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL),
k AS (SELECT sensor_id, channel_id,
        count(DISTINCT (coalesce(channel_type, chr(1)) || chr(0) || coalesce(location_id, chr(1)))) AS pairs,
        list_sort(list(DISTINCT channel_type) FILTER (WHERE channel_type IS NOT NULL)) AS types,
        list_sort(list(DISTINCT location_id) FILTER (WHERE location_id IS NOT NULL)) AS locations,
        count(*) AS lines
      FROM l GROUP BY ALL)
SELECT k.sensor_id, k.channel_id, types, locations, lines, c.channel_type AS kept_type, c.location_id AS kept_location
FROM k LEFT JOIN clean_channels c USING (sensor_id, channel_id) WHERE pairs >= 2
"""

UNKNOWN_CHANNEL_TYPES_SQL = """
SELECT channel_type, count(*) AS lines, count(DISTINCT sensor_id) AS sensors FROM channels
WHERE channel_type IS NULL OR channel_type NOT IN ('temperature', 'battery', 'presence')
GROUP BY channel_type
"""

CLOCK_SKEW_READINGS_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT sensor_id, count(*) AS rows, max({fdiv("ts_us - epoch_us(received_at)", 1000000)}) AS max_ahead_seconds
FROM typed WHERE ts_us > epoch_us(received_at) GROUP BY sensor_id
"""

LATE_ARRIVAL_STATS_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT {utc_date_sql("ts_us")} AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(received_at) - ts_us > 3600000000) AS late_rows,
  max({fdiv("epoch_us(received_at) - ts_us", 1000000)}) AS max_delay_seconds
FROM typed GROUP BY 1
"""

SENSOR_LAST_SEEN_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT sensor_id, channel_id, count(*) AS readings, make_timestamptz(max(ts_us)) AS last_ts, (list(value ORDER BY ts_us DESC))[1] AS last_value
FROM typed WHERE ts_us >= {_S0} AND ts_us < {_S1} GROUP BY ALL
"""

STALE_SENSORS_SQL = f"""
{_BASE},
l AS (SELECT sensor_id, channel_id, max(ts_us) AS l FROM typed WHERE ts_us >= {_S0} AND ts_us < {_S1} GROUP BY ALL)
SELECT c.*, make_timestamptz(l.l) AS last_ts FROM clean_channels c LEFT JOIN l USING (sensor_id, channel_id)
WHERE l.l IS NULL OR l.l < {_LAST_DAY}
"""

BATTERY_LOW_SQL = f"""
{_BASE},
b AS (SELECT sensor_id, channel_id, ts_us, CAST({NUMBER_TEXT} AS DOUBLE) AS battery FROM typed
      WHERE ts_us >= {_S0} AND ts_us < {_S1}),
l AS (SELECT sensor_id, channel_id, max(ts_us) AS l, arg_max(battery, ts_us) AS battery FROM b
      WHERE battery IS NOT NULL GROUP BY ALL)
SELECT c.sensor_id, c.channel_id, c.location_id, make_timestamptz(l.l) AS last_ts, l.battery
FROM clean_channels c JOIN l USING (sensor_id, channel_id)
WHERE c.channel_type = 'battery' AND l.battery < 20
"""

INGEST_AUDIT_BY_FILE_SQL = f"""
WITH {PARSED_READINGS_CTE},
f AS (SELECT *, sensor_id IS NOT NULL AND channel_id IS NOT NULL AND ts_us IS NOT NULL AS ok FROM parsed)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS quarantined,
  count(DISTINCT CASE WHEN ok THEN sensor_id || chr(0) || channel_id || chr(0) || CAST(ts_us AS VARCHAR) END) AS distinct_keys,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM f GROUP BY source_file
"""

READINGS_VOLUME_BY_SENSOR_DAY_SQL = f"""
WITH {PARSED_READINGS_CTE},
d AS (SELECT sensor_id, {utc_date_sql("ts_us")} AS day, count(*) AS rows
      FROM parsed WHERE ts_us >= {_S0} AND ts_us < {_S1} GROUP BY ALL)
SELECT sensor_id, day, rows, rows / sum(rows) OVER (PARTITION BY day) AS share FROM d
"""

TEMPERATURE_FAULTS_SQL = f"""
{_BASE}, {measures_cte()}
SELECT sensor_id, channel_id, make_timestamptz(ts_us) AS ts, value, celsius, location_id AS Location
FROM measures WHERE f12 IS NOT NULL AND (celsius < -30 OR celsius > 60)
"""

SENSOR_CHANNEL_INVENTORY_SQL = f"""
WITH {CLEAN_CHANNELS_CTE}
SELECT sensor_id, count(*) AS channels, list_sort(list(DISTINCT channel_type)) AS channel_types,
  list_sort(list(DISTINCT location_id) FILTER (WHERE location_id IS NOT NULL)) AS locations
FROM clean_channels GROUP BY sensor_id
"""

BATTERY_FORECAST_SQL = f"""
{_BASE},
charge AS (
  SELECT t.sensor_id, t.channel_id, c.location_id, (t.ts_us - {_S1}) / 86400000000 AS day,
    CAST({NUMBER_TEXT} AS DOUBLE) AS battery
  FROM typed t JOIN clean_channels c USING (sensor_id, channel_id)
  WHERE c.channel_type = 'battery' AND t.ts_us >= {_S0} AND t.ts_us < {_S1}
),
sums AS (
  SELECT sensor_id, channel_id, location_id, count(*) AS readings, avg(day) AS x, avg(battery) AS y,
    covar_pop(battery, day) / var_pop(day) AS slope
  FROM charge WHERE battery BETWEEN 0 AND 100 GROUP BY ALL HAVING count(*) > 1
)
SELECT sensor_id, channel_id, location_id, readings, slope AS change_per_day,
  CASE WHEN slope <= -0.01 THEN x + (20 - y) / slope END AS days_left
FROM sums
"""

READING_FATES_SQL = f"""
{_BASE},
fates AS (
  SELECT sensor_id, channel_id, CASE WHEN sensor_id IS NULL THEN 'no_sensor' WHEN channel_id IS NULL THEN 'no_channel'
    ELSE 'bad_time' END AS fate
  FROM parsed WHERE sensor_id IS NULL OR channel_id IS NULL OR ts_us IS NULL
  UNION ALL
  SELECT sensor_id, channel_id, 'repeat' FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, channel_id, ts_us) AS copy
    FROM parsed WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL AND ts_us IS NOT NULL) WHERE copy > 1
  UNION ALL
  SELECT t.sensor_id, t.channel_id, CASE
    WHEN ts_us < {_R0} OR ts_us >= {_R1} THEN 'out_of_range'
    WHEN c.channel_type IS NULL THEN 'not_catalogued'
    WHEN c.channel_type = 'battery' THEN 'battery'
    WHEN c.location_id IS NULL OR c.location_id NOT IN ('Room 0', 'Room 1', 'Room 2') THEN 'other_location'
    WHEN {NUMBER_TEXT} IS NULL THEN 'bad_value' ELSE 'counted' END
  FROM typed t LEFT JOIN clean_channels c ON t.sensor_id = c.sensor_id AND t.channel_id = c.channel_id
)
SELECT sensor_id, channel_id, fate, count(*) AS rows FROM fates GROUP BY ALL
"""
