"""How far alarms reach and how heavily cities are hit, from the alert fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def alarm_reach(fact: DataFrame) -> DataFrame:
    """One row per alarm, that is all alerts of one instant and category.

    Counts its distinct place texts and cities, and the residents of these
    cities, each city once. Repeated alerts are folded before the second
    shuffle, so the alerts of one large salvo do not meet in one task.
    """
    place = F.struct(F.col("city").alias("place"), F.lit(None).cast("long").alias("city_id"),
                     F.lit(None).cast("long").alias("population"))
    city = F.struct(F.lit(None).cast("string").alias("place"), "city_id", "population")
    named = fact.where(F.col("alerted_at").isNotNull()).select("alerted_at", "category", F.inline(F.array(place, city)))
    distinct = named.groupBy("alerted_at", "category", "place", "city_id").agg(F.max("population").alias("population"))
    return distinct.groupBy("alerted_at", "category").agg(
        F.count("place").alias("places"), F.count("city_id").alias("cities"),
        F.coalesce(F.sum("population"), F.lit(0)).cast("long").alias("residents"))


def city_exposure(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city with its alerts, days with alerts, latest alert day and alerts per 1,000 residents.

    Cities without alerts are listed too; the rate is NULL without a known
    population. Alerts are counted per day first, which spreads a city that
    has very many.
    """
    days = fact.where(F.col("city_id").isNotNull()).groupBy("city_id", "alert_date").agg(F.count("*").alias("n"))
    hits = days.groupBy("city_id").agg(F.sum("n").alias("alerts"), F.count("alert_date").alias("alert_days"),
                                       F.max("alert_date").alias("last_alert_date"))
    alerts = F.coalesce("alerts", F.lit(0)).cast("long")
    rate = F.when(F.col("population") != 0, alerts.cast("double") * 1000 / F.col("population"))
    return cities.withColumnRenamed("cityId", "city_id").join(hits, "city_id", "left").select(
        "city_id", "name", "population", alerts.alias("alerts"),
        F.coalesce("alert_days", F.lit(0)).cast("long").alias("alert_days"), "last_alert_date",
        rate.alias("alerts_per_1000"))


def cities_alerted_together(fact: DataFrame) -> DataFrame:
    """Each pair of cities that alarms reached together, with how many, and how far their alarms coincide.

    ``either`` counts the alarms that reached one of the two or both. Alarms
    that reached the very same cities are counted first, so pairs are made once
    per set of cities, of which each alarm has at most as many as there are.
    """
    reached = fact.where("alerted_at IS NOT NULL AND city_id IS NOT NULL")
    alarms = reached.groupBy("alerted_at", "category").agg(F.sort_array(F.collect_set("city_id")).alias("cities"))
    sets = alarms.groupBy("cities").agg(F.count("*").alias("n"))
    later = lambda i: F.slice("cities", i + 2, F.size("cities"))
    pairs = F.flatten(F.transform("cities", lambda a, i: F.transform(
        later(i), lambda b: F.struct(a.alias("city_a"), b.alias("city_b")))))
    together = sets.select("n", F.inline(pairs)).groupBy("city_a", "city_b").agg(F.sum("n").alias("together"))
    hits = sets.select("n", F.explode("cities").alias("city")).groupBy("city").agg(F.sum("n").alias("hits"))
    of = lambda side: hits.select(F.col("city").alias(f"city_{side}"), F.col("hits").alias(f"hits_{side}"))
    either = F.col("hits_a") + F.col("hits_b") - F.col("together")
    return together.join(of("a"), "city_a").join(of("b"), "city_b").select(
        "city_a", "city_b", "together", either.alias("either"), (F.col("together") / either).alias("overlap"))
