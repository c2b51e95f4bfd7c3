"""Physical plans of the main jobs, map sizes, and the gated fact publish."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlake.operators import geo
from alertlake.plans import dashboard, modeling, tables
from alertlake.schemas import CITIES, RAW_ALERTS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_broadcasts_cities_and_stays_in_the_jvm(spark, sf_small):
    plan = plan_of(modeling.fct_alerts(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(dashboard.geo_counts(spark, sf_small))
    raw_scan = [line for line in plan.splitlines() if "raw_alerts" in line and "FileScan" in line][0]
    assert "ingested_at" not in raw_scan and "alertDate" not in raw_scan.split("ReadSchema")[1]
    assert "IsNotNull(category)" in raw_scan


def test_leaderboard_is_a_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_of(dashboard.top_cities(spark, sf_small))


def test_marker_sizes(spark):
    pts = spark.createDataFrame([(1.0, 2.0, "a", 5), (1.0, 2.0, "b", 10), (3.0, 4.0, "c", 20)],
                                "latitude double, longitude double, city string, alert_count long")
    sizes = {r.city: r.size for r in geo.marker_size(pts).collect()}
    assert sizes["a"] == 3000.0
    assert sizes["c"] == pytest.approx(15 / 16 * 40000 + 3000)
    same = pts.withColumn("alert_count", F.lit(7).cast("long"))
    assert {r.size for r in geo.marker_size(same).collect()} == {3000.0}
    assert geo.map_tab(pts.limit(0)).first().points == 0


T = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rids):
    return spark.createDataFrame(
        [(r, "Alder - North", "01.05.2026", "10:00:00", "2026-05-01T10:00:00", 1, "Rocket fire", 3, T)
         for r in rids], RAW_ALERTS)


def test_partitioned_fact_is_replaced_in_place(spark, tmp_path):
    cities = spark.createDataFrame([("Alder", 100, "(31.5, 34.75)", 1, T, T)], CITIES)
    layers = tables.Layers("p_raw", "p_staging", "p_analysis")
    root = str(tmp_path / "warehouse")
    for rids in ([1, 2], [3], [4, 5]):
        partitioned = rids != [4, 5]
        tables.publish_fact_from(spark, _raw(spark, rids), cities, root, layers, partition_by_date=partitioned)
        stored = tables.stored_fact(spark, layers)
        assert sorted(r.alarm_id for r in stored.collect()) == rids
        assert dict(stored.dtypes)["alert_date"] == "date"
        assert ("PartitionFilters: [isnotnull(alert_date" in plan_of(stored.where("alert_date = '2026-05-01'"))) == partitioned


def test_failed_gate_keeps_the_previous_fact(spark, tmp_path):
    cities = spark.createDataFrame([("Alder", 100, "(31.5, 34.75)", 1, T, T)], CITIES)
    layers = tables.Layers("t_raw", "t_staging", "t_analysis")
    root = str(tmp_path / "warehouse")
    first = tables.publish_fact_from(spark, _raw(spark, [1, 2]), cities, root, layers)
    assert first.published
    stored = tables.stored_fact(spark, layers)
    assert sorted(r.alarm_id for r in stored.collect()) == [1, 2]
    assert {(r.city_id, r.latitude, r.alert_hour) for r in stored.collect()} == {(1, 31.5, 10)}
    second = tables.publish_fact_from(spark, _raw(spark, [1, 1, 3]), cities, root, layers)
    assert not second.published
    assert {(f["table_name"], f["check"]) for f in second.failures} == \
        {("raw_alerts", "unique"), ("stg_alarms__alarms", "unique")}
    assert sorted(r.alarm_id for r in tables.stored_fact(spark, layers).collect()) == [1, 2]
