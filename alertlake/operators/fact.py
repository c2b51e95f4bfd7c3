"""The alert fact: staged alerts, local-time parts and city attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import EXCLUDED_CATEGORIES, TZ
from ..functions import col
from ..functions.clock import local_date, local_day_of_week, local_hour, local_time
from ..functions.text import base_city_name
from ..session import broadcast_if_small
from .staging import stg_alarms, stg_cities

CITY_COLUMNS = ("city_id", "population", "latitude", "longitude")


def with_base_name(df: DataFrame, source: str = "city", name: str = "base_name") -> DataFrame:
    return df.withColumn(name, col(base_city_name(source)))


def city_enrichment_join(alarms: DataFrame, cities: DataFrame) -> DataFrame:
    """Staged alerts left-joined to staged cities by exact base-name match.

    The city side is a dimension; it is broadcast once its size is checked,
    so the alert side is never shuffled. A duplicated city name doubles the
    matching alerts, as an equi join does.
    """
    right = broadcast_if_small(cities.select(F.col("name").alias("_city_name"), *CITY_COLUMNS))
    keyed = with_base_name(alarms, "city", "_base_name")
    joined = keyed.join(right, keyed["_base_name"] == right["_city_name"], "left")
    return joined.select(*alarms.columns, *CITY_COLUMNS)


def local_parts(df: DataFrame, tz: str = TZ) -> DataFrame:
    """Adds alert_date, alert_time, alert_hour and alert_day_of_week of alerted_at."""
    return df.withColumns({
        "alert_date": col(local_date("alerted_at", tz)),
        "alert_time": col(local_time("alerted_at", tz)),
        "alert_hour": col(local_hour("alerted_at", tz)),
        "alert_day_of_week": col(local_day_of_week("alerted_at", tz)),
    })


FACT_ORDER = (
    "alarm_id", "city", "category", "category_desc", "matrix_id", "alerted_at", "ingested_at",
    "alert_date", "alert_time", "alert_hour", "alert_day_of_week",
    "city_id", "population", "latitude", "longitude",
)


def fct_alerts(raw: DataFrame, cities: DataFrame, tz: str = TZ,
               excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """One row per kept raw alert and matching city (or none): the 15 fact columns."""
    enriched = city_enrichment_join(stg_alarms(raw, tz, excluded), stg_cities(cities))
    return local_parts(enriched, tz).select(*FACT_ORDER)


def unmatched_places(raw: DataFrame, cities: DataFrame, tz: str = TZ,
                     excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """Base names of staged alerts that equal no city name, with their alert counts.

    Counting happens before the anti join, so the join sees one row per name
    and a hot place is folded map-side.
    """
    names = with_base_name(stg_alarms(raw, tz, excluded)).where(F.col("base_name").isNotNull())
    counts = names.groupBy("base_name").agg(F.count(F.lit(1)).alias("alerts"))
    known = broadcast_if_small(cities.select(F.col("name").alias("base_name")).distinct())
    return counts.join(known, "base_name", "left_anti")
