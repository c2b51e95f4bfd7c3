"""Insert-only merge, strict landing loads and the ingest stream, on made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertlake.operators import landing as L
from alertlake.schemas import RAW_ALERTS

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def rec(rid, data="Alder", cat=1, desc="Rocket fire", extra=""):
    r = "null" if rid is None else str(rid)
    return (f'{{"rid": {r}, "data": "{data}", "date": "01.11.2026", "time": "10:00:00", '
            f'"alertDate": "2026-11-01T10:00:00", "category": {cat}, "category_desc": "{desc}", '
            f'"matrix_id": 5{extra}}}')


# Made-up landing files: a revision of rid 5 in file b, a rid twice in one file,
# a NULL rid, a file with a broken line, a quoted rid, and an empty file.
FILES = {
    "alerts/2026/11/01/0000.json": [rec(1), rec(5)],
    "alerts/2026/11/01/0600.json": [rec(5, desc="Revised"), rec(6), rec(6), rec(None)],
    "alerts/2026/11/01/1200.json": [rec(7), '{"rid": 8, "data": "Al'],
    "alerts/2026/11/01/1800.json": [None],
    "alerts/2026/11/02/0000.json": ['{"rid": "9", "data": "Quoted"}'],
    "alerts/2026/11/02/0600.json": [rec(10, extra=', "zone_label": "x"'), rec(None)],
}


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lines(spark):
    rows = [(path, T0, i, line) for path, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, line_no int, line string")


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(1, "Alder", None, None, "2026-10-01T00:00:00", 1, "Rocket fire", 5, T0)],
                                 RAW_ALERTS)


def test_rejected_files(lines):
    got = {r.file_path: (r.lines, r.bad_lines, r.first_bad_line)
           for r in L.failed_files(L.decoded(lines)).collect()}
    assert got == {"alerts/2026/11/01/1200.json": (2, 1, 1), "alerts/2026/11/02/0000.json": (1, 1, 0)}


def test_strict_scan_fails_on_a_bad_line(lines):
    with pytest.raises(Exception, match="malformed landing record"):
        L.strict_scan(lines).collect()
    good = lines.where(~F.col("file_path").isin("alerts/2026/11/01/1200.json", "alerts/2026/11/02/0000.json"))
    rows = L.strict_scan(good).collect()
    assert len(rows) == 8 and {r.matrix_id for r in rows} == {5}


def test_unknown_keys_are_listed(lines):
    got = [(r.file_path, r.line_no, r.extra_keys) for r in L.strict_keys(lines).collect()]
    assert got == [("alerts/2026/11/02/0600.json", 0, ["zone_label"])]


def test_merge_inserts_unseen_and_null_rids_only(spark, lines, target):
    batch = L.loaded_rows(L.decoded(lines))
    merged = L.insert_only_merge(target, batch, T0)
    rids = sorted((r.rid for r in merged.collect()), key=lambda x: (x is None, x))
    # rid 5 twice (two files in one batch), 6 twice (same file), NULL twice.
    assert rids == [1, 5, 5, 6, 6, 10, None, None]


def test_file_by_file_rule(spark, lines, target):
    got = sorted(((r.file_path[-12:], r.line_no, r.rid, r.category_desc)
                  for r in L.backfill_rows(target, L.decoded(lines)).collect()), key=repr)
    assert got == sorted([("01/0000.json", 1, 5, "Rocket fire"), ("02/0600.json", 0, 10, "Rocket fire"),
                   ("02/0600.json", 1, None, "Rocket fire"), ("01/0600.json", 1, 6, "Rocket fire"),
                   ("01/0600.json", 2, 6, "Rocket fire"), ("01/0600.json", 3, None, "Rocket fire")],
                         key=repr)
    once = L.backfill_rows(target, L.decoded(lines), once=True).where(F.col("rid") == 6).count()
    assert once == 1


def test_lines_are_shuffled_once_to_merge_them(spark, lines, target, tmp_path):
    stored = {}
    for name, df in {"rows": L.decoded(lines).drop("line"), "rejected": L.failed_files(L.decoded(lines)), "target": target}.items():
        df.write.parquet(str(tmp_path / name))
        stored[name] = spark.read.parquet(str(tmp_path / name))
    loaded = L.loaded_rows(stored["rows"], stored["rejected"])
    assert rows_of(loaded) == rows_of(L.loaded_rows(stored["rows"]))
    assert "Exchange hashpartitioning" not in plan_of(loaded)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables that are too large to broadcast
    try:
        taken = L.first_source_rows(loaded.localCheckpoint(), stored["target"], ["file_path"], small_batch=False)
        # The rows, the first source of each id, those of them that are new, and the ids of the target.
        assert plan_of(taken).count("Exchange hashpartitioning") == 4
        assert rows_of(taken.select("file_path", "line_no")) == rows_of(
            L.backfill_rows(target, L.decoded(lines)).select("file_path", "line_no"))
    finally:
        spark.conf.set(threshold, before)


def test_a_hundred_sources_of_one_id_and_null_ids(spark, target):
    """An id in every file is taken from the first, NULL ids from all, whatever the way to compare them."""
    made = spark.range(200).selectExpr("format_string('alerts/%03d.json', id DIV 2) AS file_path", "CAST(id % 2 AS INT) AS line_no",
                                       "IF(id % 2 = 0, 5L, NULL) AS rid")
    for small in (None, True, False):
        got = L.first_source_rows(made, target, ["file_path"], small).collect()
        assert sorted(r.file_path for r in got if r.rid is None) == [f"alerts/{n:03d}.json" for n in range(100)]
        assert [(r.file_path, r.line_no) for r in got if r.rid == 5] == [("alerts/000.json", 0)]


def test_replaying_a_merge_changes_nothing_for_known_rids(spark, lines, target):
    first = L.insert_only_merge(target, L.loaded_rows(L.decoded(lines)), T0).cache()
    again = L.insert_only_merge(first, L.loaded_rows(L.decoded(lines)).where(F.col("rid").isNotNull()), T0)
    assert again.count() == first.count()


def test_backfill_equals_file_by_file_replay(spark, data_dir):
    """The one-pass backfill equals merging the loaded files one at a time, in order."""
    from alertlake.sources.tables import read
    tables_dir = str(data_dir / "sf0.001")
    lines, raw = read(spark, tables_dir, "landing_lines"), read(spark, tables_dir, "raw_alerts")
    loaded = L.loaded_rows(L.decoded(lines)).select("file_path", "line_no", "rid").toPandas()
    seen = {r for r in raw.select("rid").toPandas()["rid"].dropna().astype(int)}
    expected = []
    for path, rows in sorted(loaded.groupby("file_path"), key=lambda kv: kv[0]):
        batch_new = set()
        for line_no, rid in zip(rows["line_no"], rows["rid"]):
            if rid != rid or rid is None:
                expected.append((path, int(line_no), None))
            elif int(rid) not in seen:
                expected.append((path, int(line_no), int(rid)))
                batch_new.add(int(rid))
        seen |= batch_new
    got = [(r.file_path, r.line_no, r.rid) for r in
           L.backfill_rows(raw, L.decoded(lines)).select("file_path", "line_no", "rid").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
