"""DuckDB statements of the report maintenance jobs."""

from slotwise.plans.reports_sql import SLOT_REPORT_ALL_ROOMS_SQL

# The backfilled table equals the all-rooms slot report.
SLOT_REPORT_DAILY_BACKFILL_SQL = SLOT_REPORT_ALL_ROOMS_SQL

_CUTOFF = 1710892800000000  # 2024-03-20 00:00:00 UTC

LATE_SLOT_CORRECTIONS_SQL = f"""
WITH b AS ({SLOT_REPORT_ALL_ROOMS_SQL}),
a AS ({SLOT_REPORT_ALL_ROOMS_SQL.replace("FROM readings r", f"FROM (SELECT * FROM readings WHERE epoch_us(received_at) < {_CUTOFF}) r")})
SELECT b.* FROM b JOIN a USING (TimeSlotStart, Location)
WHERE b.TempMin IS DISTINCT FROM a.TempMin OR b.TempMax IS DISTINCT FROM a.TempMax OR b.TempAvg IS DISTINCT FROM a.TempAvg
   OR b.TempCnt IS DISTINCT FROM a.TempCnt OR b.PresenceCnt IS DISTINCT FROM a.PresenceCnt
"""
