"""DuckDB statements of the feed jobs."""

from slotwise.plans.reports_sql import SLOT_REPORT_ALL_ROOMS_SQL

_FIELDS = """
lines AS (SELECT DISTINCT file_name, line_no, line FROM slot_feed),
parsed AS (
  SELECT file_name, line_no, line,
    CASE WHEN trim(coalesce(line, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'empty'
         WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
         WHEN NOT regexp_full_match(coalesce(json_extract_string(line, '$.TimeSlotStart'), ''),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_cast(json_extract_string(line, '$.TimeSlotStart') || 'Z' AS TIMESTAMPTZ) IS NULL
              OR json_extract_string(line, '$.Location') IS NULL THEN 'missing_field'
    END AS reason
  FROM {source}
)"""


def _t(name: str) -> str:
    v = f"json_extract_string(line, '$.{name}')"
    return f"CASE WHEN {v} = '' THEN NULL ELSE TRY_CAST(trim({v}) AS DOUBLE) END AS {name}"


SCAN_ROWS_CTE = (
    "WITH "
    + _FIELDS.replace("{source}", "lines")
    + f""",
scan AS (
  SELECT file_name, line_no,
    CAST(json_extract_string(line, '$.TimeSlotStart') || 'Z' AS TIMESTAMPTZ) AS TimeSlotStart,
    json_extract_string(line, '$.Location') AS Location,
    {_t('TempMin')}, {_t('TempMax')}, {_t('TempAvg')},
    coalesce(TRY_CAST(trim(json_extract_string(line, '$.TempCnt')) AS BIGINT), 0) AS TempCnt,
    coalesce(TRY_CAST(trim(json_extract_string(line, '$.Presence')) AS BOOLEAN), false) AS Presence,
    coalesce(TRY_CAST(trim(json_extract_string(line, '$.PresenceCnt')) AS BIGINT), 0) AS PresenceCnt
  FROM parsed WHERE reason IS NULL
)"""
)

SCAN_SLOT_FEED_SQL = SCAN_ROWS_CTE + "\nSELECT * FROM scan"

FEED_QUARANTINE_SQL = (
    "WITH "
    + _FIELDS.replace("{source}", "slot_feed")
    + "\nSELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)

HOURLY_REPORT_FROM_FEED_SQL = (
    SCAN_ROWS_CTE
    + """,
h AS (SELECT *, epoch_us(TimeSlotStart) // 3600000000 * 3600000000 AS hour_us,
        TempCnt > 0 AND TempMin IS NOT NULL AND TempMax IS NOT NULL AND TempAvg IS NOT NULL AS has_t FROM scan)
SELECT make_timestamptz(hour_us) AS TimeSlotStart, Location,
  min(TempMin) FILTER (WHERE has_t) AS TempMin,
  max(TempMax) FILTER (WHERE has_t) AS TempMax,
  list_reduce(list(struct_pack(a := TempAvg, m := TempCnt) ORDER BY TimeSlotStart, file_name, line_no) FILTER (WHERE has_t),
    lambda acc, x: struct_pack(a := floor((acc.a * acc.m + x.a * x.m) / (acc.m + x.m) * 100 + 0.5) / 100, m := acc.m + x.m)).a
    AS TempAvg,
  CAST(sum(TempCnt) AS BIGINT) AS TempCnt,
  sum(PresenceCnt) > 0 AS Presence,
  CAST(sum(PresenceCnt) AS BIGINT) AS PresenceCnt
FROM h GROUP BY 1, 2
"""
)

FEED_DUPLICATE_SLOTS_SQL = (
    SCAN_ROWS_CTE
    + """
SELECT TimeSlotStart, Location, list_sort(list(DISTINCT file_name)) AS files, count(*) AS copies,
  count(DISTINCT (TempMin, TempMax, TempAvg, TempCnt, Presence, PresenceCnt)) = 1 AS identical
FROM scan GROUP BY 1, 2 HAVING count(DISTINCT file_name) > 1
"""
)

_VALUES = ("TempMin", "TempMax", "TempAvg", "TempCnt", "Presence", "PresenceCnt")

FEED_RECONCILIATION_SQL = f"""
{SCAN_ROWS_CTE},
feed AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _VALUES[:3])}) FROM scan
),
report AS ({SLOT_REPORT_ALL_ROOMS_SQL}),
compared AS (
  SELECT f.file_name, f.Location, f.TimeSlotStart, r.Location IS NOT NULL AS matched,
    {" OR ".join(f"f.{c} IS DISTINCT FROM r.{c}" for c in _VALUES)} AS differs, abs(f.TempAvg - r.TempAvg) AS diff
  FROM feed f LEFT JOIN report r ON f.TimeSlotStart = r.TimeSlotStart AND f.Location = r.Location
),
days AS (SELECT DISTINCT file_name, Location, CAST(TimeSlotStart AS DATE) AS day FROM compared WHERE matched),
missing AS (
  SELECT d.file_name, d.Location, count(*) AS missing
  FROM days d JOIN report r ON d.Location = r.Location AND d.day = CAST(r.TimeSlotStart AS DATE)
  WHERE NOT EXISTS (FROM feed f WHERE f.file_name = d.file_name AND f.Location = d.Location AND f.TimeSlotStart = r.TimeSlotStart)
  GROUP BY ALL
)
SELECT c.file_name, c.Location, count(*) AS rows, count(*) FILTER (WHERE NOT matched) AS unmatched,
  count(*) FILTER (WHERE matched AND differs) AS differing, coalesce(any_value(m.missing), 0) AS missing,
  max(diff) AS max_avg_diff
FROM compared c LEFT JOIN missing m ON c.file_name = m.file_name AND c.Location = m.Location GROUP BY c.file_name, c.Location
"""
