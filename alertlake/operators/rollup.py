"""A daily rollup of the fact, from which the dashboard's figures follow.

A row counts the alerts of one local day, place text and category label by
hour. Rollups of parts of the fact add up to that of the whole, so each merge
brings only its own part. The dashboard filters read the same three columns
here as in the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampType

from ..functions import col
from ..functions.clock import utc_date_label, utc_minute_label

KEY = ("alert_date", "city", "category_desc")
HOURS = range(24)
ROLLUP = StructType([
    StructField("alert_date", DateType()), StructField("city", StringType()), StructField("category_desc", StringType()),
    StructField("alerts", LongType()), StructField("hours", ArrayType(LongType())),
    StructField("first_at", TimestampType()), StructField("last_at", TimestampType())])


def _rolled(rows: DataFrame, alerts: Column, hours: list[Column], first: Column, last: Column) -> DataFrame:
    return rows.groupBy(*KEY).agg(alerts.alias("alerts"), F.array(*hours).alias("hours"),
                                  F.min(first).alias("first_at"), F.max(last).alias("last_at"))


def daily_rollup(fact: DataFrame) -> DataFrame:
    """The rollup of ``fact``: alerts, counts of the 24 hours, and the first and last instant per day, place and label.

    NULL is a key value like any other. Alerts without an instant are in no hour.
    """
    at = F.col("alerted_at")
    return _rolled(fact, F.count("*"), [F.count_if(F.col("alert_hour") == hour) for hour in HOURS], at, at)


def combined(rollups: DataFrame) -> DataFrame:
    """Rollups of several parts, added up."""
    return _rolled(rollups, F.sum("alerts"), [F.sum(F.get("hours", hour)) for hour in HOURS], F.col("first_at"), F.col("last_at"))


def dashboard_summary(rollup: DataFrame) -> DataFrame:
    """The headline figures of the alerts in ``rollup``."""
    figures = rollup.agg(F.coalesce(F.sum("alerts"), F.lit(0)).alias("alerts"), F.count_distinct("city").alias("places"),
                         F.count_distinct("category_desc").alias("categories"),
                         F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return figures.select("alerts", "places", "categories", col(utc_date_label("first_at")).alias("since"),
                          col(utc_minute_label("last_at")).alias("latest"))


def alerts_by(rollup: DataFrame, key: str) -> DataFrame:
    """Alerts per ``category_desc`` or ``alert_date``; NULL forms no group."""
    return rollup.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("alerts").alias("alerts"))


def alerts_by_hour(rollup: DataFrame) -> DataFrame:
    hours = rollup.select(F.posexplode("hours").alias("hour", "n")).where("n > 0")
    return hours.groupBy(F.col("hour").cast("long").alias("alert_hour")).agg(F.sum("n").alias("alerts")).orderBy("alert_hour")
