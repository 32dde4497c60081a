"""DuckDB statements of the report files (see ``sql_common``)."""

from slotwise.plans.reports_sql import HOURLY_REPORT_SQL, SLOT_REPORT_SQL


def _temp_text(c: str) -> str:
    k = f"CAST(round({c} * 100) AS BIGINT)"
    cents = f"(abs({k}) % 100)"
    frac = f"CASE WHEN {cents} % 10 = 0 THEN CAST({cents} // 10 AS VARCHAR) ELSE lpad(CAST({cents} AS VARCHAR), 2, '0') END"
    return (
        f"""CASE WHEN {c} IS NULL THEN '""' ELSE '"' || CASE WHEN {k} < 0 THEN '-' ELSE '' END ||"""
        f""" CAST(abs({k}) // 100 AS VARCHAR) || '.' || {frac} || '"' END"""
    )


def lines_sql(report_sql: str) -> str:
    """Numbered JSON Lines text of the report ``report_sql`` selects."""
    line = (
        """'{"TimeSlotStart":"' || strftime(TimeSlotStart AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"""
        """ || '","Location":' || to_json(Location)"""
        f""" || ',"TempMin":' || {_temp_text('TempMin')} || ',"TempMax":' || {_temp_text('TempMax')}"""
        f""" || ',"TempAvg":' || {_temp_text('TempAvg')}"""
        """ || ',"TempCnt":' || CAST(TempCnt AS VARCHAR) || ',"Presence":' || CASE WHEN Presence THEN 'true' ELSE 'false' END"""
        """ || ',"PresenceCnt":' || CAST(PresenceCnt AS VARCHAR) || '}'"""
    )
    return f"""
WITH rep AS ({report_sql})
SELECT row_number() OVER (ORDER BY TimeSlotStart, Location) AS line_no, {line} AS line FROM rep
"""


SLOT_REPORT_JSON_LINES_SQL = lines_sql(SLOT_REPORT_SQL)
HOURLY_REPORT_JSON_LINES_SQL = lines_sql(HOURLY_REPORT_SQL)

REPORT_JOB_SQL = f"""
SELECT 'slot' AS report, line_no, line FROM ({SLOT_REPORT_JSON_LINES_SQL})
UNION ALL
SELECT 'hourly' AS report, line_no, line FROM ({HOURLY_REPORT_JSON_LINES_SQL})
"""

# Writing the slot report and reading it back gives the slot report.
SCAN_REPORT_JSON_SQL = SLOT_REPORT_SQL
