"""Slot reports exported by gateways as JSON Lines, one line per table row.

Lines are parsed with Spark's JSON reader into text fields, so a temperature
given as quoted text, a bare number or ``null`` all arrive the same way.
Cut-off and empty lines are set aside with a reason instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.time import parse_utc_label

FIELDS = ["TimeSlotStart", "Location", "TempMin", "TempMax", "TempAvg", "TempCnt", "Presence", "PresenceCnt"]
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FIELDS])

FEED_ROW_COLUMNS = ["file_name", "line_no", *FIELDS]


def one_object(line: Column, schema: T.StructType) -> Column:
    """The line as one complete JSON object, or null. Read as the only element
    of a list, so text after the object or a second object does not pass."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(schema), strict)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def _parsed(feed: DataFrame) -> DataFrame:
    j = one_object(F.col("line"), _TEXT_SCHEMA)
    blank = F.coalesce(F.trim(F.col("line"), F.lit(" \t\n\r\f\u000b")) == "", F.lit(True))
    parsed = feed.select("file_name", "line_no", "line", j.alias("j"), blank.alias("_blank"))
    ts = parse_utc_label(F.col("j.TimeSlotStart"))
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(F.col("j").isNull(), F.lit("not_json"))
        .when(ts.isNull() | F.col("j.Location").isNull(), F.lit("missing_field"))
    )
    return parsed.withColumn("reason", reason).withColumn("_ts", ts)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be read, with ``empty``, ``not_json`` or
    ``missing_field``; repeated rows each give a row."""
    return _parsed(feed).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def _temperature(text):
    return F.when(text == "", F.lit(None).cast("double")).otherwise(F.trim(text).try_cast("double"))


def scan_slot_feed(feed: DataFrame) -> DataFrame:
    """Typed slot rows, one per distinct (file, line number) that reads.

    Repeated rows of one file and line are copies, so they are folded by a
    grouping on that pair before parsing.
    """
    distinct_lines = feed.groupBy("file_name", "line_no").agg(F.min("line").alias("line"))
    ok = _parsed(distinct_lines).where(F.col("reason").isNull())
    return ok.select(
        "file_name",
        "line_no",
        F.col("_ts").alias("TimeSlotStart"),
        F.col("j.Location").alias("Location"),
        _temperature(F.col("j.TempMin")).alias("TempMin"),
        _temperature(F.col("j.TempMax")).alias("TempMax"),
        _temperature(F.col("j.TempAvg")).alias("TempAvg"),
        F.coalesce(F.trim(F.col("j.TempCnt")).try_cast("long"), F.lit(0)).alias("TempCnt"),
        F.coalesce(F.trim(F.col("j.Presence")).try_cast("boolean"), F.lit(False)).alias("Presence"),
        F.coalesce(F.trim(F.col("j.PresenceCnt")).try_cast("long"), F.lit(0)).alias("PresenceCnt"),
    )
