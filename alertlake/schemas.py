"""Spark schemas of the stored tables and derived models."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


FEED_RECORD = _s(
    ("rid", LongType()), ("data", StringType()), ("date", StringType()), ("time", StringType()),
    ("alertDate", StringType()), ("category", LongType()), ("category_desc", StringType()),
    ("matrix_id", LongType()),
)

RAW_ALERTS = StructType(FEED_RECORD.fields + [StructField("ingested_at", TimestampType(), True)])

CITIES = _s(
    ("name", StringType()), ("population", LongType()), ("location", StringType()),
    ("cityId", LongType()), ("createdAt", TimestampType()), ("updatedAt", TimestampType()),
)

STG_ALARMS = _s(
    ("alarm_id", LongType()), ("city", StringType()), ("alerted_at", TimestampType()),
    ("category", LongType()), ("category_desc", StringType()), ("matrix_id", LongType()),
    ("ingested_at", TimestampType()),
)

STG_CITIES = _s(
    ("city_id", LongType()), ("name", StringType()), ("population", LongType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()), ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

FCT_ALERTS = _s(
    ("alarm_id", LongType()), ("city", StringType()), ("category", LongType()),
    ("category_desc", StringType()), ("matrix_id", LongType()), ("alerted_at", TimestampType()),
    ("ingested_at", TimestampType()), ("alert_date", DateType()), ("alert_time", StringType()),
    ("alert_hour", LongType()), ("alert_day_of_week", LongType()), ("city_id", LongType()),
    ("population", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
)

LANDING_LINES = _s(
    ("file_path", StringType()), ("landed_at", TimestampType()), ("line_no", IntegerType()),
    ("line", StringType()),
)

REJECTED_FILES = _s(
    ("file_path", StringType()), ("lines", LongType()), ("bad_lines", LongType()),
    ("first_bad_line", IntegerType()), ("reason", StringType()),
)

RETRIED_LINES = StructType(
    [StructField("file_path", StringType()), StructField("line_no", IntegerType())] + FEED_RECORD.fields
    + [StructField("outcome", StringType())])

CARD = _s(
    ("alert_date", StringType()), ("time_start", StringType()), ("time_end", StringType()),
    ("regions", StringType()), ("cities", StringType()), ("raw_text", StringType()),
)

CHECK_RESULT = _s(
    ("table_name", StringType()), ("column_name", StringType()), ("check", StringType()),
    ("failures", LongType()),
)

PARAGRAPHS = ArrayType(StringType())
FLAG = BooleanType()
