"""A small folder of made-up tables that jobs can run on."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import SparkSession

from alertlake.schemas import CITIES, LANDING_LINES, RAW_ALERTS

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def record(rid, data="Alder", clock="2026-11-01T10:00:00", category=1, label="Rocket fire") -> str:
    rid = "null" if rid is None else rid
    return (f'{{"rid": {rid}, "data": "{data}", "date": "01.11.2026", "time": "10:00:00", '
            f'"alertDate": "{clock}", "category": {category}, "category_desc": "{label}", "matrix_id": 5}}')


# Made-up landing files: revised and repeated ids, an id in a rejected file only, a file that is cut
# off, a file with a quoted id, and an empty file.
FILES = {
    "alerts/2026/11/01/0000.json": [record(1), record(5)],
    "alerts/2026/11/01/0600.json": [record(5, label="Revised"), record(6), record(6), record(None)],
    "alerts/2026/11/01/1200.json": [record(7), record(6), record(None), '{"rid": 8, "data": "Al'],
    "alerts/2026/11/01/1800.json": [None],
    "alerts/2026/11/02/0000.json": ['{"rid": "9", "data": "Quoted"}', record(7, label="Later"), record(11)],
    "alerts/2026/11/02/0600.json": [record(10, clock="2026-10-03T23:30:00"), record(None)],
}


def raw_rows(rids, city="Alder"):
    return [(rid, city, None, None, "2026-10-01T08:00:00", 1, "Rocket fire", 5, T0) for rid in rids]


def write_tables(spark: SparkSession, folder: Path, rids=(1, 2), files=None) -> str:
    """Writes raw_alerts (with these ids), landing_lines, cities and sql_requests; returns the folder."""
    files = FILES if files is None else files
    lines = [(path, T0, i, line) for path, own in files.items() for i, line in enumerate(own)]
    cities = [("Alder", 1000, "(31.5, 34.75)", 100001, T0, T0)]
    ask = "SELECT count(*) AS n FROM analysis_dataset.fct_alerts"
    requests = [(1, T0, "How many alerts?", ask), (2, T0, "Hello", None)]
    for name, rows, schema in (("raw_alerts", raw_rows(rids), RAW_ALERTS), ("landing_lines", lines, LANDING_LINES),
                               ("cities", cities, CITIES), ("sql_requests", requests,
                                "request_id long, asked_at timestamp, question string, reply string")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
