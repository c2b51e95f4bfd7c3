"""All figures of the dashboard as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from . import geo
from .dashboard import alerts_by_day, alerts_by_hour, dashboard_summary, top_categories


def panels(fact: DataFrame) -> DataFrame:
    """All figures of the dashboard's data and map tabs as (panel, label, value).

    The dates of the panels ``since`` and ``latest`` are their labels.
    """
    def panel(rows: DataFrame, name: str, label: str, value: str = "alerts") -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), F.col(label).cast("string").alias("label"), F.col(value).alias("value"))

    summary = dashboard_summary(fact).select(F.expr(
        "stack(5, 'headline', 'alerts', alerts, 'headline', 'places', places, 'headline', 'categories', categories, "
        "'since', since, NULL, 'latest', latest, NULL) AS (panel, label, value)"))
    points = geo.geo_counts(fact)
    parts = [panel(top_categories(fact), "category", "category_desc"), panel(alerts_by_hour(fact), "hour", "alert_hour"),
             panel(alerts_by_day(fact), "day", "alert_date"),
             panel(geo.map_tab(points).withColumn("label", F.lit("points")), "map", "label", "points"),
             panel(geo.top_cities(points), "leaderboard", "city", "alert_count")]
    for part in parts:
        summary = summary.unionByName(part)
    return summary
