"""Schemas of the inputs and of the reports."""

from pyspark.sql import types as T

# Raw readings as landed: every field is the text the gateway sent.
READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Headerless CSV exports hold only the first four reading fields.
READINGS_CSV = T.StructType(READINGS.fields[:4])

CHANNELS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("channel_type", T.StringType()),
        T.StructField("location_id", T.StringType()),
    ]
)

ROOMS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("floor", T.IntegerType()),
    ]
)

# Typed, deduplicated readings.
TYPED_READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The same as a table that is partitioned by UTC day.
TYPED_BY_DAY = T.StructType([*TYPED_READINGS.fields, T.StructField("day", T.DateType())])

REPORT_COLUMNS = ["TimeSlotStart", "Location", "TempMin", "TempMax", "TempAvg", "TempCnt", "Presence", "PresenceCnt"]

REPORT = T.StructType(
    [
        T.StructField("TimeSlotStart", T.TimestampType()),
        T.StructField("Location", T.StringType()),
        T.StructField("TempMin", T.DoubleType()),
        T.StructField("TempMax", T.DoubleType()),
        T.StructField("TempAvg", T.DoubleType()),
        T.StructField("TempCnt", T.LongType()),
        T.StructField("Presence", T.BooleanType()),
        T.StructField("PresenceCnt", T.LongType()),
    ]
)

# A report line as written: temperatures and the slot start are text.
REPORT_WIRE = T.StructType(
    [
        T.StructField("TimeSlotStart", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("TempMin", T.StringType()),
        T.StructField("TempMax", T.StringType()),
        T.StructField("TempAvg", T.StringType()),
        T.StructField("TempCnt", T.LongType()),
        T.StructField("Presence", T.BooleanType()),
        T.StructField("PresenceCnt", T.LongType()),
    ]
)
