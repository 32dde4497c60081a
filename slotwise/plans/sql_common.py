"""DuckDB statements that restate the cleaning rules, for checking the Spark
jobs against an independent engine. Each statement reads the tables as views
named ``readings``, ``channels``, ``rooms`` and ``slot_feed``.

The fragments are common table expressions; the ``*_SQL`` constants in the
plan modules put them together.
"""

# Readings with their time read as an instant (UTC epoch microseconds).
PARSED_READINGS_CTE = r"""
parsed AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(time_stamp,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN epoch_us(try_cast(CASE WHEN regexp_matches(time_stamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                     THEN time_stamp ELSE time_stamp || 'Z' END AS TIMESTAMPTZ))
    END AS ts_us
  FROM readings r
)"""

# Deduplicated readings: least value text and earliest arrival per key.
TYPED_READINGS_CTE = PARSED_READINGS_CTE + r""",
typed AS (
  SELECT sensor_id, channel_id, ts_us, min(value) AS value, min(received_at) AS received_at
  FROM parsed
  WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL AND ts_us IS NOT NULL
  GROUP BY sensor_id, channel_id, ts_us
)"""

# The cleaned catalogue.
CLEAN_CHANNELS_CTE = r"""
cat_lines AS (
  SELECT sensor_id, channel_id, channel_type, trim(location_id, ' ') AS location_id
  FROM channels
  WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL
    AND channel_type IN ('temperature', 'battery', 'presence')
),
clean_channels AS (
  SELECT sensor_id, channel_id, channel_type, location_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, channel_id
                                 ORDER BY channel_type, location_id NULLS FIRST) AS rn
    FROM cat_lines) WHERE rn = 1
)"""

# A value as a finite number: number text, its double and exact decimal.
NUMBER_TEXT = r"""CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE))
  THEN trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END"""


def measures_cte(start_us: int | None = None, end_us: int | None = None) -> str:
    """Temperature (Fahrenheit times 10^12 as an integer, and Celsius) and
    presence of typed readings joined to the catalogue, optionally in a range."""
    where = "" if start_us is None else f"WHERE t.ts_us >= {start_us} AND t.ts_us < {end_us}"
    return rf"""
numbered AS (
  SELECT t.*, c.channel_type, c.location_id, {NUMBER_TEXT} AS num
  FROM typed t JOIN clean_channels c USING (sensor_id, channel_id)
  {where}
),
measures AS (
  SELECT sensor_id, channel_id, ts_us, value, received_at, channel_type, location_id,
    CASE WHEN channel_type = 'temperature' THEN CAST(TRY_CAST(num AS DECIMAL(24,12)) * CAST(1000000000000 AS DECIMAL(13,0)) AS HUGEINT) END AS f12,
    CASE WHEN channel_type = 'temperature' THEN (CAST(num AS DOUBLE) - 32) / 1.8 END AS celsius,
    CASE WHEN channel_type = 'presence' THEN CAST(trunc(CAST(num AS DOUBLE)) AS BIGINT) END AS presence
  FROM numbered
  WHERE num IS NOT NULL AND channel_type IN ('temperature', 'presence')
)"""


def rounded_celsius(sum12: str, n: str) -> str:
    """Mean Celsius of readings whose ``f12`` sum to ``sum12``, rounded
    half away from zero to 2 places (exact integer arithmetic)."""
    p = f"(5 * (({sum12}) - 32000000000000 * CAST({n} AS HUGEINT)))"
    q = f"(90000000000 * CAST({n} AS HUGEINT))"
    return f"(CASE WHEN {n} > 0 THEN CAST(sign({p}) * ((2 * abs({p}) + {q}) // (2 * {q})) AS DOUBLE) / 100.0 END)"


def fdiv(a: str, b: int) -> str:
    """SQL for ``a`` divided by ``b``, rounded toward negative infinity."""
    return f"CAST(floor(CAST({a} AS DOUBLE) / {b}) AS BIGINT)"


def utc_date_sql(us: str) -> str:
    """UTC date of an instant given in epoch microseconds."""
    return f"CAST(make_timestamptz({fdiv(us, 86400000000)} * 86400000000) AS DATE)"
