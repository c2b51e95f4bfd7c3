"""Dashboard, map and sample-question jobs over the fact of a tables folder.

Dashboard filters (city and category patterns, a date range) are keyword
parameters; with none given every fact row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from ..functions import col
from ..functions.text import base_city_name
from ..operators import dashboard as d, exposure, geo, panels
from . import tables
from .modeling import FACT_ROWS_SQL, cities, fact


def _filtered(spark, tables_dir, city=None, category=None, start=None, end=None) -> DataFrame:
    return d.filtered(fact(spark, tables_dir), city, category, start, end)


def alarm_reach(spark, tables_dir):
    """Each alarm as one event: how many places, cities and residents it reached."""
    return exposure.alarm_reach(fact(spark, tables_dir))


def city_exposure(spark, tables_dir):
    """How heavily is each city hit?"""
    return exposure.city_exposure(fact(spark, tables_dir), cities(spark, tables_dir))


def cities_alerted_together(spark, tables_dir):
    """Which cities are alerted together, and how often?"""
    return exposure.cities_alerted_together(fact(spark, tables_dir))


def published_dashboard(spark, tables_dir, root=None, layers: tables.Layers = tables.Layers()):
    """Publishes the fact of the sound source rows and reads all figures of the dashboard from the stored table."""
    tables.quarantine_publish(spark, tables_dir, root, layers)
    return panels.panels(tables.stored_fact(spark, layers))


def search_city(spark, tables_dir, pattern: str = "kiryat"):
    return d.search_city(fact(spark, tables_dir), pattern)


def search_city_literal(spark, tables_dir, needle: str = "kiryat"):
    return d.search_city_literal(fact(spark, tables_dir), needle)


def search_category(spark, tables_dir, pattern: str = "rocket"):
    return d.search_category(fact(spark, tables_dir), pattern)


def date_range(spark, tables_dir, start="2026-10-01", end="2026-10-31"):
    return d.date_range(fact(spark, tables_dir), start, end)


def geocoded_only(spark, tables_dir):
    return d.geocoded_only(fact(spark, tables_dir))


def total_alerts(spark, tables_dir, **filters):
    return d.total_alerts(_filtered(spark, tables_dir, **filters))


def cities_affected(spark, tables_dir, **filters):
    return d.cities_affected(_filtered(spark, tables_dir, **filters))


def distinct_categories(spark, tables_dir, **filters):
    return d.distinct_categories(_filtered(spark, tables_dir, **filters))


def tracking_window(spark, tables_dir, **filters):
    return d.tracking_window(_filtered(spark, tables_dir, **filters))


def tracking_labels(spark, tables_dir, **filters):
    return d.tracking_labels(d.tracking_window(_filtered(spark, tables_dir, **filters)))


def dashboard_summary(spark, tables_dir, **filters):
    return d.dashboard_summary(_filtered(spark, tables_dir, **filters))


def alerts_by_category(spark, tables_dir, **filters):
    return d.alerts_by_category(_filtered(spark, tables_dir, **filters))


def alerts_by_hour(spark, tables_dir, **filters):
    return d.alerts_by_hour(_filtered(spark, tables_dir, **filters))


def alerts_by_day(spark, tables_dir, **filters):
    return d.alerts_by_day(_filtered(spark, tables_dir, **filters))


def alerts_by_weekday(spark, tables_dir, **filters):
    return d.alerts_by_weekday(_filtered(spark, tables_dir, **filters))


def top_categories(spark, tables_dir, **filters):
    return d.top_categories(_filtered(spark, tables_dir, **filters))


def ordered_series(spark, tables_dir, **filters):
    return d.ordered_series(_filtered(spark, tables_dir, **filters))


def latest_first(spark, tables_dir):
    return d.latest_first(fact(spark, tables_dir))


def _geo(spark, tables_dir):
    return geo.geo_counts(fact(spark, tables_dir))


def geo_counts(spark, tables_dir):
    return _geo(spark, tables_dir)


def map_summary(spark, tables_dir):
    return geo.map_summary(_geo(spark, tables_dir))


def marker_size(spark, tables_dir):
    return geo.marker_size(_geo(spark, tables_dir))


def map_points(spark, tables_dir):
    return geo.map_points(_geo(spark, tables_dir))


def geo_ranked(spark, tables_dir):
    return geo.geo_ranked(_geo(spark, tables_dir))


def top_city(spark, tables_dir):
    return geo.top_city(_geo(spark, tables_dir))


def top_cities(spark, tables_dir):
    return geo.top_cities(_geo(spark, tables_dir))


def map_tab(spark, tables_dir):
    return geo.map_tab(_geo(spark, tables_dir))


def alerts_last_week(spark, tables_dir, today: str | dt.date = "2026-11-20"):
    """How many alerts were there in the last week (today - 7 days to today, local dates)?"""
    t = F.lit(today).cast("date")
    f = fact(spark, tables_dir)
    return f.where(F.col("alert_date").between(F.date_sub(t, 7), t)).agg(F.count(F.lit(1)).alias("alerts"))


def most_alerted_city(spark, tables_dir):
    """Which place text had the most alerts, geocoded or not?"""
    counts = d.counts_by(fact(spark, tables_dir), "city", "alert_count")
    return counts.orderBy(F.desc("alert_count"), "city").limit(1)


def city_alerts_last_month(spark, tables_dir, place: str = "Kiryat Ovalim",
                           today: str | dt.date = "2026-11-20"):
    """How many alerts did one place (by base name) have from one calendar month ago to today?"""
    t = F.lit(today).cast("date")
    f = fact(spark, tables_dir)
    kept = f.where((col(base_city_name("city")) == F.lit(place))
                   & F.col("alert_date").between(F.add_months(t, -1), t))
    return kept.agg(F.count(F.lit(1)).alias("alerts"))


# Expected-result SQL (DuckDB) of the unfiltered dashboard and map jobs; the tests
# compare them with the jobs. The fact rows come from FACT_ROWS_SQL.

TOTAL_ALERTS_SQL = f"SELECT count(*) AS alerts FROM ({FACT_ROWS_SQL}) f"

CITIES_AFFECTED_SQL = f"SELECT count(DISTINCT city) AS places FROM ({FACT_ROWS_SQL}) f"

DISTINCT_CATEGORIES_SQL = f"SELECT count(DISTINCT category_desc) AS categories FROM ({FACT_ROWS_SQL}) f"

ALERTS_BY_CATEGORY_SQL = f"""
SELECT category_desc, count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE category_desc IS NOT NULL GROUP BY category_desc
"""

GEO_COUNTS_SQL = f"""
SELECT latitude, longitude, city, count(*) AS alert_count FROM ({FACT_ROWS_SQL}) f
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude, city
"""

MAP_SUMMARY_SQL = f"SELECT count(*) AS points, max(alert_count) AS max_count FROM ({GEO_COUNTS_SQL}) g"

TOP_CITIES_SQL = f"""
SELECT city, alert_count FROM ({GEO_COUNTS_SQL}) g
ORDER BY alert_count DESC, city, latitude, longitude LIMIT 10
"""

TOP_CITY_SQL = f"""
SELECT city, alert_count FROM ({GEO_COUNTS_SQL}) g
ORDER BY alert_count DESC, city, latitude, longitude LIMIT 1
"""

ALERTS_BY_HOUR_SQL = f"""
SELECT alert_hour, count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE alert_hour IS NOT NULL GROUP BY alert_hour
"""

ALERTS_BY_DAY_SQL = f"""
SELECT alert_date, count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE alert_date IS NOT NULL GROUP BY alert_date
"""

TOP_CATEGORIES_SQL = f"""
SELECT category_desc, count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE category_desc IS NOT NULL GROUP BY category_desc
ORDER BY alerts DESC, category_desc LIMIT 10
"""

ALERTS_LAST_WEEK_SQL = f"""
SELECT count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE alert_date BETWEEN DATE '2026-11-20' - 7 AND DATE '2026-11-20'
"""

MOST_ALERTED_CITY_SQL = f"""
SELECT city, count(*) AS alert_count FROM ({FACT_ROWS_SQL}) f
WHERE city IS NOT NULL GROUP BY city ORDER BY alert_count DESC, city LIMIT 1
"""

CITY_ALERTS_LAST_MONTH_SQL = f"""
SELECT count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE base_name = 'Kiryat Ovalim'
  AND alert_date BETWEEN CAST(DATE '2026-11-20' - INTERVAL 1 MONTH AS DATE) AND DATE '2026-11-20'
"""

ALERTS_BY_WEEKDAY_SQL = f"""
SELECT dayofweek(alert_date) + 1 AS alert_day_of_week, count(*) AS alerts FROM ({FACT_ROWS_SQL}) f
WHERE alert_date IS NOT NULL GROUP BY 1
"""
