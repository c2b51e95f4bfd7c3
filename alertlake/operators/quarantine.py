"""Source rows that would fail the data checks, set apart with the reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..config import EXCLUDED_CATEGORIES, TZ
from ..functions import col
from ..functions.clock import local_to_instant
from ..functions.text import parse_latitude, parse_longitude
from .staging import category_filter

REQUIRED = ("rid", "data", "alertDate", "category", "category_desc")
FAILED = "failed"
ROW = "_row"


def _names(faults: dict[str, Column]) -> Column:
    """The names of the faults that hold, in order."""
    return F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))


def numbered_alerts(raw: DataFrame, tz: str = TZ, excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """Raw alerts with the names of their faults and a row number.

    The numbers depend on how the input is read: store the result before it is
    used more than once.
    """
    unread = col(f"{category_filter(excluded)} AND {local_to_instant('alertDate', tz)} IS NULL")
    faults = {name: F.col(name).isNull() for name in REQUIRED} | {"alerted_at": unread}
    return raw.withColumns({FAILED: _names(faults), ROW: F.monotonically_increasing_id()})


def marked_alerts(numbered: DataFrame) -> DataFrame:
    """``numbered`` alerts, of which only one without faults stays for each rid.

    It is the earliest ingested, then the one with the smallest place text,
    clock text, category and label; the others fail as ``repeated``. The row to keep is an aggregate joined back by
    row number, so a rid repeated very often is never gathered in one task.
    """
    sound = numbered.where(F.size(FAILED) == 0)
    first = sound.groupBy("rid").agg(F.min(F.struct("ingested_at", "data", "alertDate", "category", "category_desc", ROW)).alias("first"))
    kept = first.select(F.col(f"first.{ROW}").alias(ROW), F.lit(True).alias("_kept"))
    repeated = (F.size(FAILED) == 0) & F.col("_kept").isNull()
    return (numbered.join(kept, ROW, "left")
            .withColumn(FAILED, F.when(repeated, F.array(F.lit("repeated"))).otherwise(F.col(FAILED))).drop(ROW, "_kept"))


def marked_cities(cities: DataFrame) -> DataFrame:
    """Cities with the names of the coordinates they lack."""
    return cities.withColumn(FAILED, _names({"latitude": col(parse_latitude("location")).isNull(),
                                             "longitude": col(parse_longitude("location")).isNull()}))


def sound(marked: DataFrame) -> DataFrame:
    """The rows without faults, as they were."""
    return marked.where(F.size(FAILED) == 0).drop(FAILED)


def failing_rows(alerts: DataFrame, cities: DataFrame) -> DataFrame:
    """Marked rows with faults: table_name, id, name and the names of the faults."""
    def of(marked: DataFrame, table: str, key: str, name: str) -> DataFrame:
        return marked.where(F.size(FAILED) > 0).select(
            F.lit(table).alias("table_name"), F.col(key).alias("id"), F.col(name).alias("name"), FAILED)

    return of(alerts, "raw_alerts", "rid", "data").unionByName(of(cities, "cities", "cityId", "name"))
