"""Captured feed responses: decoding, landing keys and direct ingestion.

A response body is a JSON array of alert objects. It is parsed once into a
VARIANT and exploded with its positions; every element keeps its own keys
and values, so it can be landed unchanged or read into the eight typed
fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import FEED_FIELDS, TZ
from ..functions import col
from ..functions.clock import landing_key
from ..functions.jsonl import field_value, is_array, parse, record_ok
from .landing import first_source_rows


def with_landing_key(snapshots: DataFrame, tz: str = TZ) -> DataFrame:
    """Adds landing_key, ``alerts/yyyy/MM/dd/HHmm.json`` of the local capture minute."""
    return snapshots.withColumn("landing_key", col(landing_key("captured_at", tz)))


def _parsed(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose payload is a valid JSON array, with the array as ``_elements``."""
    v = snapshots.withColumn("_v", col(parse("payload")))
    return (v.where(col(is_array("_v")))
            .withColumn("_elements", F.expr("try_variant_get(_v, '$', 'array<variant>')"))
            .drop("_v"))


def elements(snapshots: DataFrame) -> DataFrame:
    """One row per element of every valid payload: the snapshot columns but the
    payload, ``pos`` from 0 and the element as VARIANT ``element``; an empty
    array gives no row."""
    p = _parsed(snapshots)
    keep = [c for c in snapshots.columns if c != "payload"]
    return p.select(*keep, F.posexplode("_elements").alias("pos", "element"))


def typed(rows: DataFrame, v: str = "element") -> DataFrame:
    """Adds the eight typed fields and ``bad`` (an element breaking the schema)."""
    fields = {n: col(field_value(v, n)) for n in FEED_FIELDS}
    return rows.withColumns({**fields, "bad": ~col(record_ok(v))})


def feed_rows(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, pos, the eight typed fields and bad, per payload element."""
    return (typed(elements(snapshots))
            .select("snapshot_id", F.col("pos").cast("int").alias("pos"), *FEED_FIELDS, "bad"))


def latest_per_key(snapshots: DataFrame, tz: str = TZ) -> DataFrame:
    """Valid-array snapshots with their landing key, keeping per key only the
    latest capture (the larger snapshot_id on equal instants).

    The winner of each key is a small aggregate of (captured_at, snapshot_id),
    joined back by snapshot_id, so the large payloads are never shuffled.
    """
    keyed = with_landing_key(_parsed(snapshots), tz)
    winners = (keyed.groupBy("landing_key")
               .agg(F.max(F.struct("captured_at", "snapshot_id")).alias("_w"))
               .select(F.col("_w.snapshot_id").alias("snapshot_id")))
    return keyed.join(winners, "snapshot_id", "left_semi")


def landing_texts(snapshots: DataFrame, tz: str = TZ) -> DataFrame:
    """The landing files of the snapshots: landing_key and value, one JSON line per element.

    A response already holds all lines of its file, so they are never dealt out
    and gathered again.
    """
    lines = F.transform("_elements", lambda element: F.to_json(element))
    return latest_per_key(snapshots, tz).select("landing_key", F.array_join(lines, "\n").alias("value"))


def decoded(snapshots: DataFrame) -> DataFrame:
    """Every payload element with its typed fields, and one row for a payload without any.

    ``fault`` tells why a row rejects its snapshot: the payload is no JSON
    array, or the element breaks the schema. The payload is parsed once; store
    the result where it is used more than once.
    """
    parsed = snapshots.withColumn("_v", col(parse("payload"))).withColumn(
        "_elements", F.expr("try_variant_get(_v, '$', 'array<variant>')")).withColumn("_array", F.col("_elements").isNotNull())
    rows = parsed.select("snapshot_id", "captured_at", "_array", F.posexplode_outer("_elements").alias("pos", "element"))
    fault = F.when(~F.col("_array"), "not a JSON array").when(
        F.col("pos").isNotNull() & F.col("bad"), F.concat(F.lit("element "), F.col("pos"), F.lit(" breaks the schema")))
    return typed(rows).select("snapshot_id", "captured_at", "pos", *FEED_FIELDS, fault.alias("fault"))


def rejected(rows: DataFrame) -> DataFrame:
    """Of decoded rows, the snapshots rejected whole: (snapshot_id, captured_at, reason)."""
    first = rows.where("fault IS NOT NULL").groupBy("snapshot_id", "captured_at").agg(F.min(F.struct("pos", "fault")).alias("_first"))
    return first.select("snapshot_id", "captured_at", F.col("_first.fault").alias("reason"))


def rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots rejected whole: (snapshot_id, captured_at, reason)."""
    return rejected(decoded(snapshots))


def new_alerts(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Of decoded rows, those that a snapshot-by-snapshot merge inserts into ``target``, in capture order."""
    accepted = rows.where("pos IS NOT NULL").join(rejected(rows), "snapshot_id", "left_anti").drop("fault")
    return first_source_rows(accepted, target, ["captured_at", "snapshot_id"], small_batch=False)
