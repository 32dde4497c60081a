"""DuckDB statements of the slot temperature fills."""

from slotwise.plans.reports_sql import SLOT_REPORT_ALL_ROOMS_SQL

_POINTS = f"""WITH rep AS ({SLOT_REPORT_ALL_ROOMS_SQL}),
s AS (SELECT *, epoch_us(TimeSlotStart) // 1000000 AS sec,
        CASE WHEN TempCnt > 0 THEN CAST(round(TempAvg * 100) AS HUGEINT) END AS h FROM rep)"""

FORWARD_FILLED_SLOT_TEMPERATURE_SQL = f"""
{_POINTS},
w AS (SELECT Location, TimeSlotStart,
        row_number() OVER (PARTITION BY Location ORDER BY sec) AS pos,
        last_value(CASE WHEN h IS NOT NULL THEN TempAvg END IGNORE NULLS)
          OVER (PARTITION BY Location ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp,
        h FROM s),
p AS (SELECT *, last_value(CASE WHEN h IS NOT NULL THEN pos END IGNORE NULLS)
        OVER (PARTITION BY Location ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src FROM w)
SELECT Location, TimeSlotStart, temp, CAST(pos - src AS BIGINT) AS age_slots FROM p
"""

INTERPOLATED_SLOT_TEMPERATURE_SQL = f"""
{_POINTS},
e AS (SELECT Location, TimeSlotStart, TempAvg, sec, h,
        last_value(CASE WHEN h IS NOT NULL THEN sec END IGNORE NULLS)
          OVER (PARTITION BY Location ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s0,
        last_value(h IGNORE NULLS)
          OVER (PARTITION BY Location ORDER BY sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h0,
        first_value(CASE WHEN h IS NOT NULL THEN sec END IGNORE NULLS)
          OVER (PARTITION BY Location ORDER BY sec ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS s1,
        first_value(h IGNORE NULLS)
          OVER (PARTITION BY Location ORDER BY sec ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS h1
      FROM s),
l AS (SELECT *, h IS NULL AND s0 IS NOT NULL AND s1 IS NOT NULL AS inside,
        h0 * (s1 - s0) + (h1 - h0) * (sec - s0) AS num, s1 - s0 AS den FROM e)
SELECT Location, TimeSlotStart,
  CASE WHEN h IS NOT NULL THEN TempAvg
       WHEN inside THEN CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DOUBLE) / 100.0 END AS temp,
  inside AS filled
FROM l
"""
