"""DuckDB statements of the ingest jobs (see ``sql_common``)."""

from slotwise.plans.sql_common import CLEAN_CHANNELS_CTE, PARSED_READINGS_CTE, TYPED_READINGS_CTE, measures_cte

INGEST_READINGS_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT sensor_id, channel_id, make_timestamptz(ts_us) AS ts, value, received_at FROM typed
"""

QUARANTINE_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT sensor_id, channel_id, time_stamp, value, source_file, received_at,
  CASE WHEN sensor_id IS NULL THEN 'no_sensor' WHEN channel_id IS NULL THEN 'no_channel' ELSE 'bad_time' END AS reason
FROM parsed WHERE sensor_id IS NULL OR channel_id IS NULL OR ts_us IS NULL
"""

INGEST_CHANNELS_SQL = f"""
WITH {CLEAN_CHANNELS_CTE}
SELECT * FROM clean_channels
"""

QUARANTINE_CHANNELS_SQL = f"""
WITH lines AS (
  SELECT sensor_id, channel_id, channel_type, trim(location_id, ' ') AS location_id,
    CASE WHEN sensor_id IS NULL OR channel_id IS NULL THEN 'no_key'
         WHEN channel_type IS NULL OR channel_type NOT IN ('temperature', 'battery', 'presence') THEN 'bad_type' END AS verdict
  FROM channels
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, channel_id ORDER BY channel_type, location_id NULLS FIRST) AS rn
  FROM lines WHERE verdict IS NULL
)
SELECT sensor_id, channel_id, channel_type, location_id, verdict AS reason FROM lines WHERE verdict IS NOT NULL
UNION ALL
SELECT sensor_id, channel_id, channel_type, location_id, 'duplicate' FROM ranked WHERE rn > 1
"""

TYPED_MEASUREMENTS_SQL = f"""
WITH {TYPED_READINGS_CTE}, {CLEAN_CHANNELS_CTE}, {measures_cte()}
SELECT sensor_id, channel_id, make_timestamptz(ts_us) AS ts, location_id AS Location, channel_type, celsius, presence
FROM measures WHERE f12 IS NOT NULL OR presence IS NOT NULL
"""
