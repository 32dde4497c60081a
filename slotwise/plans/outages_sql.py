"""DuckDB statement of the groups of sensors that fail together."""

from slotwise.plans.sql_common import TYPED_READINGS_CTE

_START = 1711929600000000  # 2024-04-01 00:00:00 UTC
_SLOTS = 28 * 96
_END = _START + _SLOTS * 900000000

# Common moments of several sensors are an intersection of their own moments, so
# intersecting until nothing new comes gives those of every group.
SENSORS_SILENT_TOGETHER_SQL = f"""
WITH RECURSIVE {TYPED_READINGS_CTE.replace("FROM readings r", "FROM steady_readings r")},
heard AS (
  SELECT DISTINCT sensor_id, (ts_us - {_START}) // 900000000 AS slot FROM typed
  WHERE ts_us >= {_START} AND ts_us < {_END}
),
failures AS (
  SELECT sensor_id, slot + 1 AS slot FROM heard h
  WHERE slot + 4 < {_SLOTS} AND NOT EXISTS (
    SELECT 1 FROM heard o WHERE o.sensor_id = h.sensor_id AND o.slot BETWEEN h.slot + 1 AND h.slot + 4)
),
own AS (SELECT sensor_id, list(slot ORDER BY slot) AS slots FROM failures GROUP BY 1 HAVING count(*) >= 3),
common(slots) AS (
  SELECT slots FROM own
  UNION
  SELECT list_sort(list_intersect(c.slots, o.slots)) FROM common c, own o WHERE len(list_intersect(c.slots, o.slots)) >= 3
)
SELECT list(sensor_id ORDER BY sensor_id) AS sensors, count(*) AS size, len(c.slots) AS times,
  make_timestamptz({_START} + c.slots[1] * CAST(900000000 AS BIGINT)) AS first_at,
  make_timestamptz({_START} + c.slots[-1] * CAST(900000000 AS BIGINT)) AS last_at
FROM common c JOIN own o ON list_has_all(o.slots, c.slots)
GROUP BY c.slots HAVING count(*) >= 2
"""
