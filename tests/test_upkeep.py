"""Tables kept up to date merge by merge, compaction and retries, on made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alertlake.operators import dashboard as d, landing as L
from alertlake.operators.fact import fct_alerts
from alertlake.plans import ingest, quality as plans, tables
from alertlake.sources.raw_store import ID_RANGE, RawStore
from helpers import duckdb_rows
from tables_folder import raw_rows, record, write_tables
from alertlake.schemas import RAW_ALERTS


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(spark, tmp_path)


@pytest.fixture
def store(spark, folder, tmp_path):
    return ingest.store_for(spark, folder, str(tmp_path / "log"))


def test_compaction_keeps_every_row_in_fewer_files(spark, folder, store, tmp_path):
    ingest.merge_each_file(spark, folder, store)
    before, files = rows(store.read()), lambda: store.merges().select(F.input_file_name()).distinct().count()
    many = files()
    assert store.compact() == 3 and store.compact() == 0
    assert rows(store.read()) == before and files() == 1 < many
    # A settled merge that is replayed changes nothing, and further merges go on.
    settled = store.merged.merges()[0]
    store.append(store.read_merge(settled), settled)
    assert rows(store.read()) == before
    mid = store.append(spark.createDataFrame(raw_rows([77]), RAW_ALERTS))
    assert len(rows(store.read())) == len(before) + 1 and store.read_merge(mid).count() == 1
    assert store.read(exclude_merge=settled).count() < store.read().count()
    tables.register_raw(spark, folder, str(tmp_path / "w"), tables.Layers("c_raw", "c_stg", "c_an"), store.log)
    assert rows(spark.table("c_raw.raw_alerts")) == rows(store.read())


def test_a_compaction_that_stops_halfway_changes_nothing(spark, folder, store):
    ingest.merge_each_file(spark, folder, store)
    before = rows(store.read())
    store.merged.read().write.parquet(store._compacted(1))  # rows without a record
    assert rows(store.read()) == before and store.compact() == 3 and rows(store.read()) == before


def test_only_the_ranges_of_a_batch_are_read(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.createDataFrame(raw_rows([1, 2, 5 * ID_RANGE, 9 * ID_RANGE + 3, None]), RAW_ALERTS).write.parquet(base)
    store = RawStore(spark, base, str(tmp_path / "log"))
    store.index_ids()
    mid = store.append(spark.createDataFrame(raw_rows([7]), RAW_ALERTS))
    store.index_ids()
    batch = spark.createDataFrame(raw_rows([2, 3, None]), RAW_ALERTS)
    near = store.ids_near(batch)
    assert rows(near) == [(1,), (2,), (7,)] and rows(store.ids_near(batch, mid)) == [(1,), (2,)]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "id_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert rows(L.unseen(batch, near).select("rid")) == rows(L.unseen(batch, store.read()).select("rid"))


def test_merges_are_listed_without_reading_their_rows(spark, store):
    assert store.merged.merges() == []
    for merge in (30, -7, 4):
        store.append(spark.createDataFrame(raw_rows([merge]), RAW_ALERTS), merge)
    store.append(spark.createDataFrame([], RAW_ALERTS), 5)  # a merge without rows
    store.index_ids()
    spark.sparkContext.setJobGroup("merges", "list the merges")
    assert store.merged.merges() == [-7, 4, 30] and set(store.ids.merges()) >= {-7, 4, 30}
    spark.sparkContext.setJobGroup("after", "go on")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("merges")


def test_gate_history_ends_at_the_totals(spark, sf_small):
    history = plans.gate_history(spark, sf_small)
    last = history.agg(F.max("merged_at")).first()[0]
    got = rows(history.where(F.col("merged_at") == F.lit(last)).select("table_name", "column_name", "check", "failures"))
    assert got == sorted(duckdb_rows(plans.GATE_TOTALS_SQL, sf_small, ["raw_alerts", "cities"]), key=repr)
