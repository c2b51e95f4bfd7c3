"""Map figures: alert counts per coordinate pair and place text."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .dashboard import geocoded_only

# Marker sizes span [SIZE_BASE, SIZE_BASE + SIZE_SPAN).
SIZE_BASE = 3000.0
SIZE_SPAN = 40000.0

def rank_order() -> tuple:
    """Largest count first; ties by city, then coordinates, for a total order."""
    return (F.desc("alert_count"), F.asc("city"), F.asc("latitude"), F.asc("longitude"))


def geo_counts(fact: DataFrame) -> DataFrame:
    """(latitude, longitude, city, alert_count) of geocoded rows; districts stay apart."""
    return (geocoded_only(fact).groupBy("latitude", "longitude", "city")
            .agg(F.count(F.lit(1)).alias("alert_count")))


def extremes(geo: DataFrame) -> DataFrame:
    """One row: points, lo and hi of alert_count (a global aggregate is always one row)."""
    return geo.agg(F.count(F.lit(1)).alias("points"), F.min("alert_count").alias("lo"),
                   F.max("alert_count").alias("hi"))


def map_summary(geo: DataFrame) -> DataFrame:
    return extremes(geo).select("points", F.col("hi").alias("max_count"))


def marker_size(geo: DataFrame) -> DataFrame:
    """Each point's count scaled between the global extremes.

    The extremes are one aggregate row joined back by broadcast, so the points
    are never gathered into a single partition as an empty window would do.
    """
    ext = F.broadcast(extremes(geo).select("lo", "hi"))
    size = ((F.col("alert_count") - F.col("lo")).cast("double")
            / (F.col("hi") - F.col("lo") + 1).cast("double") * SIZE_SPAN + SIZE_BASE)
    return geo.crossJoin(ext).select("latitude", "longitude", "city", "alert_count", size.alias("size"))


def map_points(geo: DataFrame) -> DataFrame:
    return marker_size(geo).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                   "city", "alert_count", "size")


def geo_ranked(geo: DataFrame) -> DataFrame:
    return geo.orderBy(*rank_order())


def top_cities(geo: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboard of the k largest points (a top-k, planned as TakeOrderedAndProject)."""
    return geo.orderBy(*rank_order()).limit(k).select("city", "alert_count")


def top_city(geo: DataFrame) -> DataFrame:
    return top_cities(geo, 1)


def map_tab(geo: DataFrame) -> DataFrame:
    """One row: points, and city and count of a largest point (NULLs without points)."""
    top = geo.agg(F.count(F.lit(1)).alias("points"),
                  F.max(F.struct(F.col("alert_count"), F.col("city"))).alias("_top"))
    return top.select("points", F.col("_top.city").alias("top_city"),
                      F.col("_top.alert_count").alias("top_count"))
