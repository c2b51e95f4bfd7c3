"""Jobs over a folder of tables: loads that fail one by one, and answers bound to their source."""

from __future__ import annotations

import pytest

from alertlake.operators import adhoc as guard
from alertlake.plans import adhoc, ingest, tables
from tables_folder import FILES, write_tables

BROKEN = {"alerts/2026/11/01/1200.json": (4, 1, 3, "not_object"), "alerts/2026/11/02/0000.json": (3, 1, 0, "wrong_kind")}


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(spark, tmp_path)


def test_a_bad_file_leaves_the_others_alone(spark, folder, tmp_path):
    rejects = str(tmp_path / "rejects")
    got = {(r.file_path, r.line_no): r.rid for r in ingest.ndjson_scan(spark, folder, rejects).collect()}
    good = {path: lines for path, lines in FILES.items() if path not in BROKEN}
    assert set(got) == {(path, i) for path, lines in good.items() for i, line in enumerate(lines) if line}
    assert got["alerts/2026/11/01/0600.json", 2] == 6 and got["alerts/2026/11/02/0600.json", 1] is None

    ingest.landing_backfill(spark, folder, rejects_dir=rejects)  # the same files fail again
    store = ingest.rejects_for(spark, rejects)
    assert {r.file_path: (r.lines, r.bad_lines, r.first_bad_line, r.reason) for r in store.files().collect()} == BROKEN
    kept = {(r.file_path, r.line_no, r.line) for r in store.lines().collect()}
    assert kept == {(path, i, line) for path in BROKEN for i, line in enumerate(FILES[path])}
    assert store.lines().count() == len(kept)


def test_no_rejected_file(spark, tmp_path):
    folder = write_tables(spark, tmp_path, files={"alerts/2026/11/01/1800.json": [None]})
    assert ingest.landing_failed_files(spark, folder).count() == 0
    assert ingest.ndjson_scan(spark, folder).count() == 0


def test_each_folder_gets_its_own_answer(spark, tmp_path):
    small, large = (write_tables(spark, tmp_path / name, rids) for name, rids in (("a", [1, 2]), ("b", [1, 2, 3, 4])))
    layers = tables.Layers()
    assert adhoc.adhoc_sql(spark, small).first().n == 2
    tables.mart_full_refresh(spark, large, str(tmp_path / "warehouse"))
    assert adhoc.adhoc_sql(spark, small, request_id=1).first().n == 2
    assert adhoc.adhoc_sql(spark, large).first().n == 4
    assert tables.stored_fact(spark, layers).count() == 4  # the published fact is as it was
    with pytest.raises(ValueError):
        adhoc.adhoc_sql(spark, large, request_id=2)


def test_the_published_fact_serves_its_own_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path)
    tables.mart_full_refresh(spark, folder, str(tmp_path / "warehouse"))
    raw, cities = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("raw_alerts", "cities"))
    assert "/build-" in tables.fact_of(spark, raw, cities).inputFiles()[0]


def test_only_names_of_the_fact_are_replaced():
    name = guard.FACT_TABLE_NAME
    text = f"SELECT '{name}', {name}.city FROM `p-1.{name}` JOIN {name} f -- {name}\n/* {name} */"
    assert guard.over_view(text, "v") == f"SELECT '{name}', v.city FROM v JOIN v f -- {name}\n/* {name} */"
