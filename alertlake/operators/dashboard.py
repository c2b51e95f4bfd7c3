"""Dashboard figures over the fact: filters, headline numbers and series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions import col
from ..functions.clock import utc_date_label, utc_minute_label
from ..functions.text import literal_search, regex_search


def search_city(fact: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose city matches ``pattern`` (case-insensitive regex); empty means all."""
    p = regex_search("city", pattern)
    return fact if p is None else fact.where(col(p))


def search_city_literal(fact: DataFrame, needle: str | None) -> DataFrame:
    """Rows whose city contains ``needle`` literally, ignoring case; empty means all."""
    p = literal_search("city", needle)
    return fact if p is None else fact.where(col(p))


def search_category(fact: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose category label matches ``pattern`` (case-insensitive regex)."""
    p = regex_search("category_desc", pattern)
    return fact if p is None else fact.where(col(p))


def date_range(fact: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Rows with start <= alert_date <= end; no filter unless both ends are given."""
    if start is None or end is None:
        return fact
    return fact.where(F.col("alert_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filtered(fact: DataFrame, city: str | None = None, category: str | None = None,
             start=None, end=None) -> DataFrame:
    """The dashboard filters, combined by AND."""
    return date_range(search_category(search_city(fact, city), category), start, end)


def geocoded_only(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def headline(fact: DataFrame) -> DataFrame:
    """One row: alerts, places, categories, first_at and last_at, in one aggregate."""
    return fact.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("city").alias("places"),
        F.count_distinct("category_desc").alias("categories"),
        F.min("alerted_at").alias("first_at"),
        F.max("alerted_at").alias("last_at"),
    )


def total_alerts(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("alerts"))


def cities_affected(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("city").alias("places"))


def distinct_categories(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("category_desc").alias("categories"))


def tracking_window(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("alerted_at").alias("first_at"), F.max("alerted_at").alias("last_at"))


def tracking_labels(window: DataFrame) -> DataFrame:
    """UTC labels of a (first_at, last_at) row: date and minute, '-' when absent."""
    return window.select(col(utc_date_label("first_at")).alias("since"),
                         col(utc_minute_label("last_at")).alias("latest"))


def dashboard_summary(fact: DataFrame) -> DataFrame:
    h = headline(fact)
    return h.select("alerts", "places", "categories",
                    col(utc_date_label("first_at")).alias("since"),
                    col(utc_minute_label("last_at")).alias("latest"))


def counts_by(fact: DataFrame, key: str, name: str = "alerts") -> DataFrame:
    """Row counts per non-NULL value of ``key``; NULL keys form no group."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def alerts_by_category(fact: DataFrame) -> DataFrame:
    return counts_by(fact, "category_desc")


def alerts_by_hour(fact: DataFrame) -> DataFrame:
    return counts_by(fact, "alert_hour").orderBy("alert_hour")


def alerts_by_day(fact: DataFrame) -> DataFrame:
    return counts_by(fact, "alert_date").orderBy("alert_date")


def alerts_by_weekday(fact: DataFrame) -> DataFrame:
    """Counts per local weekday, Sunday 1 to Saturday 7, in weekday order."""
    return counts_by(fact, "alert_day_of_week").orderBy("alert_day_of_week")


def top_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent labels; ties broken by label so the result is stable."""
    return alerts_by_category(fact).orderBy(F.desc("alerts"), "category_desc").limit(k)


def ordered_series(fact: DataFrame) -> DataFrame:
    """Hourly then daily series, each in ascending key, as (series, bucket, alerts)."""
    hours = counts_by(fact, "alert_hour").select(
        F.lit("hour").alias("series"), F.col("alert_hour").cast("string").alias("bucket"), "alerts",
        F.lit(0).alias("_s"), F.col("alert_hour").alias("_k"), F.lit(None).cast("date").alias("_d"))
    days = counts_by(fact, "alert_date").select(
        F.lit("day").alias("series"), F.date_format("alert_date", "yyyy-MM-dd").alias("bucket"), "alerts",
        F.lit(1).alias("_s"), F.lit(None).cast("bigint").alias("_k"), F.col("alert_date").alias("_d"))
    return hours.unionByName(days).orderBy("_s", "_k", "_d").select("series", "bucket", "alerts")


def latest_first(fact: DataFrame) -> DataFrame:
    """All rows, newest first; NULL instants last, then by id for a stable order."""
    return fact.orderBy(F.col("alerted_at").desc_nulls_last(), F.col("alarm_id").asc_nulls_last())
