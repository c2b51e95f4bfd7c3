"""Column functions on small made-up rows, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlake.functions import col
from alertlake.functions.clock import (landing_key, local_date, local_day_of_week, local_hour,
                                       local_time, local_to_instant, utc_date_label,
                                       utc_minute_label)
from alertlake.functions.text import base_city_name, parse_latitude, parse_longitude

UTC = dt.timezone.utc


def _one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"x {type_}")
    return df.select(col(expr).alias("y")).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("Alder - North", "Alder"),
    ("  Alder  - South", "Alder"),
    ("Bat-Yam", "Bat-Yam"),
    ("\tTel Aviv   - East - Upper", "Tel Aviv"),
    ("Yehud - Monoson", "Yehud"),
    ("", ""),
    (None, None),
])
def test_base_city_name(spark, text, expected):
    assert _one(spark, base_city_name("x"), text) == expected


@pytest.mark.parametrize("location,lat,lon", [
    ("(31.5, 34.75)", 31.5, 34.75),
    ("( 32 ,  35.125 )", 32.0, 35.125),
    ("(n/a)", None, None),
    (None, None, None),
])
def test_coordinates(spark, location, lat, lon):
    assert _one(spark, parse_latitude("x"), location) == lat
    assert _one(spark, parse_longitude("x"), location) == lon


def test_non_numeric_coordinate_is_an_error(spark):
    with pytest.raises(Exception, match="non-numeric"):
        _one(spark, parse_latitude("x"), "(north, 34.7)")


def _micros(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    return df.select(F.unix_micros(col(local_to_instant("x")))).first()[0]


def _utc_micros(*parts):
    return int(dt.datetime(*parts, tzinfo=UTC).timestamp() * 1_000_000)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_local_clock_text_reads_the_same_instant_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert _micros(spark, "2026-01-10T12:00:00") == _utc_micros(2026, 1, 10, 10, 0)
        assert _micros(spark, "2026-07-01T12:00:00") == _utc_micros(2026, 7, 1, 9, 0)
        # A skipped spring time reads with the offset in force before the gap.
        assert _micros(spark, "2026-03-27T02:30:00") == _utc_micros(2026, 3, 27, 0, 30)
        assert _micros(spark, "not a time") is None
        assert _micros(spark, None) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_parts_of_an_instant(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(_utc_micros(2026, 1, 10, 22, 30, 5),)], "m bigint") \
            .select(F.timestamp_micros("m").alias("t"))
        row = df.select(col(local_date("t")).alias("d"), col(local_time("t")).alias("tm"),
                        col(local_hour("t")).alias("h"), col(local_day_of_week("t")).alias("w"),
                        col(landing_key("t")).alias("k"), col(utc_date_label("t")).alias("l1"),
                        col(utc_minute_label("t")).alias("l2")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 1, 11)
    assert row.tm == "00:30:05"
    assert row.h == 0
    assert row.w == 1  # Sunday
    assert row.k == "alerts/2026/01/11/0030.json"
    assert row.l1 == "2026-01-10"
    assert row.l2 == "2026-01-10 22:30"


def test_labels_of_no_instant(spark):
    df = spark.createDataFrame([(None,)], "t timestamp")
    row = df.select(col(utc_date_label("t")), col(utc_minute_label("t"))).first()
    assert tuple(row) == ("-", "-")


def test_summer_time_round_trip(spark):
    df = spark.createDataFrame([("2026-10-24T23:59:59",), ("2026-07-15T08:00:00",)], "x string")
    out = df.select(col(local_time(local_to_instant("x"))).alias("t")).collect()
    assert [r.t for r in out] == ["23:59:59", "08:00:00"]
