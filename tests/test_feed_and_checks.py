"""Feed snapshots and data checks on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

from alertlake.operators import feed

UTC = dt.timezone.utc


def _snapshots(spark):
    # Made-up feed responses: a repeat, a quoted rid, an extra key, an empty array
    # and a truncated body; snapshots 3 and 4 share a capture minute.
    a = {"rid": 1, "data": "Alder", "date": "01.12.2026", "time": "10:00:00",
         "alertDate": "2026-12-01T10:00:00", "category": 1, "category_desc": "Rocket fire", "matrix_id": None}
    rows = [
        (1, dt.datetime(2026, 12, 1, 8, 0, 5, tzinfo=UTC), json.dumps([a, a])),
        (2, dt.datetime(2026, 12, 1, 14, 0, 0, tzinfo=UTC), json.dumps([dict(a, rid="2")])),
        (3, dt.datetime(2026, 12, 1, 20, 0, 10, tzinfo=UTC), json.dumps([dict(a, rid=3, zone="x")])),
        (4, dt.datetime(2026, 12, 1, 20, 0, 40, tzinfo=UTC), "[]"),
        (5, dt.datetime(2026, 12, 2, 2, 0, 0, tzinfo=UTC), '[{"rid": 5, "data": "Al'),
    ]
    return spark.createDataFrame(rows, "snapshot_id long, captured_at timestamp, payload string")


def test_feed_rows(spark):
    got = sorted((r.snapshot_id, r.pos, r.rid, r.bad) for r in feed.feed_rows(_snapshots(spark)).collect())
    assert got == [(1, 0, 1, False), (1, 1, 1, False), (2, 0, None, True), (3, 0, 3, False)]


def test_landing_keys_use_the_local_minute(spark):
    keyed = feed.with_landing_key(_snapshots(spark)).select("snapshot_id", "landing_key")
    keys = dict(map(tuple, keyed.collect()))
    assert keys[1] == "alerts/2026/12/01/1000.json"
    assert keys[3] == keys[4] == "alerts/2026/12/01/2200.json"


def test_landing_files_keep_the_later_capture_per_key(spark):
    texts = feed.landing_texts(_snapshots(spark)).collect()
    by_path = {r.landing_key: r.value.split("\n") for r in texts}
    assert len(by_path) == len(texts)
    assert by_path["alerts/2026/12/01/2200.json"] == [""]
    assert len(by_path["alerts/2026/12/01/1000.json"]) == 2
    assert json.loads(by_path["alerts/2026/12/01/1000.json"][0])["matrix_id"] is None
    assert "alerts/2026/12/02/0400.json" not in by_path


def test_rejected_snapshots(spark):
    got = {r.snapshot_id: r.reason for r in feed.rejected_snapshots(_snapshots(spark)).collect()}
    assert got == {2: "element 0 breaks the schema", 5: "not a JSON array"}


T = dt.datetime(2026, 5, 1, tzinfo=UTC)
