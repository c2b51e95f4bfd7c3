"""Staging, the fact model and its column functions, over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import col
from ..functions.clock import (local_date, local_day_of_week, local_hour, local_time,
                               local_to_instant)
from ..functions.jsonl import encode_record
from ..functions.text import base_city_name, parse_latitude, parse_longitude
from ..operators import fact as fact_ops, staging
from ..sources.tables import read


def raw_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "raw_alerts", parse_heavy=True)


def cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "cities")


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert fact over the whole raw table and city dimension."""
    return fact_ops.fct_alerts(raw_alerts(spark, tables_dir), cities(spark, tables_dir))


def exclude_categories(spark, tables_dir):
    return staging.exclude_categories(raw_alerts(spark, tables_dir))


def stg_alarms(spark, tables_dir):
    return staging.stg_alarms(raw_alerts(spark, tables_dir))


def stg_cities(spark, tables_dir):
    return staging.stg_cities(cities(spark, tables_dir))


def fct_alerts(spark, tables_dir):
    return fact(spark, tables_dir)


def city_enrichment_join(spark, tables_dir):
    return fact_ops.city_enrichment_join(stg_alarms(spark, tables_dir), stg_cities(spark, tables_dir))


def unmatched_places(spark, tables_dir):
    return fact_ops.unmatched_places(raw_alerts(spark, tables_dir), cities(spark, tables_dir))


def base_city_names(spark, tables_dir):
    return raw_alerts(spark, tables_dir).select("rid", "data", col(base_city_name("data")).alias("base_name"))


def latitudes(spark, tables_dir):
    return cities(spark, tables_dir).select("cityId", "location",
                                            col(parse_latitude("location")).alias("latitude"))


def longitudes(spark, tables_dir):
    return cities(spark, tables_dir).select("cityId", "location",
                                            col(parse_longitude("location")).alias("longitude"))


def _instants(spark, tables_dir):
    return raw_alerts(spark, tables_dir).select(
        "rid", "alertDate", col(local_to_instant("alertDate")).alias("alerted_at"))


def local_instants(spark, tables_dir):
    return _instants(spark, tables_dir)


def local_dates(spark, tables_dir):
    return _instants(spark, tables_dir).select("rid", "alerted_at",
                                               col(local_date("alerted_at")).alias("alert_date"))


def local_times(spark, tables_dir):
    return _instants(spark, tables_dir).select("rid", "alerted_at",
                                               col(local_time("alerted_at")).alias("alert_time"))


def local_hours(spark, tables_dir):
    return _instants(spark, tables_dir).select("rid", "alerted_at",
                                               col(local_hour("alerted_at")).alias("alert_hour"))


def local_days_of_week(spark, tables_dir):
    return _instants(spark, tables_dir).select(
        "rid", "alerted_at", col(local_day_of_week("alerted_at")).alias("alert_day_of_week"))


def json_lines(spark, tables_dir):
    """Each raw record as one JSON line of its eight feed fields, nulls kept."""
    return raw_alerts(spark, tables_dir).select("rid", col(encode_record()).alias("line"))


# Expected-result SQL (DuckDB, over the tables registered as views by name) of the
# jobs above whose result plain SQL states exactly; the tests compare them.

# Leading and trailing whitespace of any script, as an RE2 pattern.
EDGE_SPACE_RE2 = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

EXCLUDE_CATEGORIES_SQL = """
SELECT * FROM raw_alerts WHERE category IS NOT NULL AND category NOT IN (13, 14)
"""

BASE_CITY_NAME_SQL = rf"""
SELECT rid, data, regexp_replace(split_part(data, ' - ', 1), '{EDGE_SPACE_RE2}', '', 'g') AS base_name
FROM raw_alerts
"""

LATITUDE_SQL = rf"""
SELECT cityId, location,
       CAST(NULLIF(regexp_replace(regexp_extract(location, '\(([^,]+),', 1), '{EDGE_SPACE_RE2}', '', 'g'), '')
            AS DOUBLE) AS latitude
FROM cities
"""

LONGITUDE_SQL = rf"""
SELECT cityId, location,
       CAST(NULLIF(regexp_replace(regexp_extract(location, '^[^,]*,\s*([^)]+)\)', 1), '{EDGE_SPACE_RE2}', '', 'g'), '')
            AS DOUBLE) AS longitude
FROM cities
"""

UNMATCHED_PLACES_SQL = rf"""
WITH staged AS (
  SELECT regexp_replace(split_part(data, ' - ', 1), '{EDGE_SPACE_RE2}', '', 'g') AS base_name
  FROM raw_alerts WHERE category IS NOT NULL AND category NOT IN (13, 14)
)
SELECT base_name, count(*) AS alerts
FROM staged s
WHERE base_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.name = s.base_name)
GROUP BY base_name
"""

# Staged alerts with their base name, joined to cities with parsed coordinates:
# the fact's rows with its local date and hour. The clock text is read in the
# alert zone and turned back into local wall time, as the fact does.
FACT_ROWS_SQL = rf"""
WITH c AS (
  SELECT name,
         CAST(NULLIF(regexp_replace(regexp_extract(location, '\(([^,]+),', 1), '{EDGE_SPACE_RE2}', '', 'g'), '')
              AS DOUBLE) AS latitude,
         CAST(NULLIF(regexp_replace(regexp_extract(location, '^[^,]*,\s*([^)]+)\)', 1), '{EDGE_SPACE_RE2}', '', 'g'), '')
              AS DOUBLE) AS longitude
  FROM cities
), a AS (
  SELECT data AS city, category_desc,
         regexp_replace(split_part(data, ' - ', 1), '{EDGE_SPACE_RE2}', '', 'g') AS base_name,
         timezone('Asia/Jerusalem', timezone('Asia/Jerusalem',
                  try_strptime(alertDate, '%Y-%m-%dT%H:%M:%S'))) AS local_wall
  FROM raw_alerts WHERE category IS NOT NULL AND category NOT IN (13, 14)
)
SELECT a.city, a.category_desc, a.base_name, CAST(a.local_wall AS DATE) AS alert_date,
       hour(a.local_wall) AS alert_hour, c.latitude, c.longitude
FROM a LEFT JOIN c ON a.base_name = c.name
"""
