"""What must hold when jobs run again: merges, the stored fact, late files, strict JSON."""

from __future__ import annotations

import os
import time

import pytest

from alertlake.functions import col
from alertlake.functions.jsonl import is_array, is_object, parse
from alertlake.operators.adhoc import is_one_query
from alertlake.plans import ingest


@pytest.mark.parametrize("text, kind", [
    ('{"rid":1}', "object"), ("[1,2]", "array"), ("[]", "array"), ('{"rid":1} xyz', None), ('{"rid":1}{"rid":2}', None),
    ("[1,2] tail", None), ('{"a":1},{"b":2}', None), ("1],[2", None), ("", None)])
def test_only_one_json_value_passes(spark, text, kind):
    v = parse("x")
    row = spark.createDataFrame([(text,)], "x string").select(col(is_object(v)), col(is_array(v))).first()
    assert tuple(row) == (kind == "object", kind == "array")


def test_second_backfill_adds_only_rows_without_id(spark, data_dir, tmp_path):
    run = lambda: ingest.landing_backfill(spark, str(data_dir / "sf0.001"), f"{tmp_path}/log")
    first = run().where("rid IS NOT NULL").count()
    time.sleep(0.01)
    assert run().where("rid IS NOT NULL").count() == first


@pytest.mark.parametrize("text, fine", [
    ("SELECT 1; -- done", True), ("SELECT ';' AS x ;", True), ("WITH a AS (SELECT 1) SELECT * FROM a", True),
    ("SELECT 1; SELECT 2", False), ("WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a", False), ("DROP TABLE t;", False)])
def test_exactly_one_query(spark, text, fine):
    assert is_one_query(spark, text) == fine
