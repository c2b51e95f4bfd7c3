"""Layered tables: raw tables, staging views and the published alert fact.

The fact is always rebuilt whole from the raw layer and published only
behind the 27 data checks; a failing gate keeps the previous fact.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..config import ANALYSIS_LAYER, EXCLUDED_CATEGORIES, RAW_LAYER, STAGING_LAYER, TZ
from ..operators import fact as fact_ops, feed, quality, quarantine, staging
from ..schemas import FCT_ALERTS
from ..session import fresh_dir, shared_root, written
from ..sources import landing_files, warehouse as wh
from ..sources.raw_store import RawStore
from ..sources.tables import read
from .ingest import merge_snapshots, store_for

log = logging.getLogger(__name__)

FACT = "fct_alerts"
QUARANTINE = "quarantine"
STG_ALARMS_VIEW = "stg_alarms__alarms"
STG_CITIES_VIEW = "stg_cities__cities"


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """The warehouse folder: ``root`` if given, else ``warehouse`` under the shared folder."""
    return root or f"{shared_root(spark)}/warehouse"


@dataclass
class Layers:
    """Names of the three layers (blanks around a name are trimmed)."""
    raw: str | None = RAW_LAYER
    staging: str | None = STAGING_LAYER
    analysis: str | None = ANALYSIS_LAYER

    def fq(self, which: str, name: str) -> str:
        return wh.qualified(getattr(self, which), name)


@dataclass
class PublishResult:
    published: bool
    table: str
    failures: list[dict] = field(default_factory=list)


def register_raw(spark: SparkSession, tables_dir: str, root: str | None = None,
                 layers: Layers = Layers(), log_dir: str | None = None) -> None:
    """Registers raw_alerts and the cities seed of ``tables_dir`` in the raw layer.

    With ``log_dir``, the folder that merges append to, raw_alerts also holds
    the merged rows, so staging, checks and the fact see them.
    """
    root = warehouse_root(spark, root)
    base = tables_dir.rstrip("/")
    merged = RawStore(spark, None, log_dir) if log_dir else None
    more = merged.parts() if merged and merged.has_merges() else []
    wh.register_parquet(spark, root, layers.raw, "raw_alerts", f"{base}/raw_alerts.parquet", *more)
    wh.register_parquet(spark, root, layers.raw, "cities", f"{base}/cities.parquet")


def publish_staging(spark: SparkSession, root: str | None = None, layers: Layers = Layers(),
                    tz: str = TZ, excluded=EXCLUDED_CATEGORIES) -> None:
    """(Re)creates the two staging views over the raw layer."""
    root = warehouse_root(spark, root)
    wh.replace_view(spark, root, layers.staging, STG_ALARMS_VIEW, staging.model_sql(
        staging.stg_alarms_columns(tz), layers.fq("raw", "raw_alerts"), staging.category_filter(excluded)))
    wh.replace_view(spark, root, layers.staging, STG_CITIES_VIEW, staging.model_sql(
        staging.stg_cities_columns(), layers.fq("raw", "cities")))


def build_fact(spark: SparkSession, layers: Layers = Layers(), tz: str = TZ,
               excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """The fact over the raw layer's current tables."""
    return fact_ops.fct_alerts(spark.table(layers.fq("raw", "raw_alerts")),
                               spark.table(layers.fq("raw", "cities")), tz, excluded)


def gate(spark: SparkSession, layers: Layers = Layers(), tz: str = TZ,
         excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """The 27 checks over the raw layer's current tables."""
    return quality.quality_gate(spark.table(layers.fq("raw", "raw_alerts")),
                                spark.table(layers.fq("raw", "cities")), tz, excluded)


def publish_fact(spark: SparkSession, root: str | None = None, layers: Layers = Layers(),
                 checked: bool = True, partition_by_date: bool = False, tz: str = TZ,
                 excluded=EXCLUDED_CATEGORIES) -> PublishResult:
    """Rebuilds the fact from the raw layer's tables and replaces the stored table whole."""
    return publish_fact_from(spark, spark.table(layers.fq("raw", "raw_alerts")),
                             spark.table(layers.fq("raw", "cities")), root, layers, checked,
                             partition_by_date, tz, excluded)


def publish_fact_from(spark: SparkSession, raw: DataFrame, cities: DataFrame,
                      root: str | None = None, layers: Layers = Layers(), checked: bool = True,
                      partition_by_date: bool = False, tz: str = TZ,
                      excluded=EXCLUDED_CATEGORIES, results: DataFrame | None = None) -> PublishResult:
    """Rebuilds the fact from ``raw`` and ``cities`` and replaces the stored table whole.

    With ``checked`` the 27 checks run first and any failure keeps the
    previous fact; the failing checks are logged and returned. ``results`` are
    those of checks that have run already.
    """
    root = warehouse_root(spark, root)
    table = layers.fq("analysis", FACT)
    if checked:
        failures = quality.failures_of(quality.quality_gate(raw, cities, tz, excluded) if results is None else results)
        if failures:
            log.warning("fact %s not rebuilt; %d checks failed: %s", table, len(failures), failures)
            return PublishResult(False, table, failures)
    rows = fact_ops.fct_alerts(raw, cities, tz, excluded)
    wh.publish_table(spark, root, layers.analysis, FACT, rows,
                     ("alert_date",) if partition_by_date else (), wh.fingerprint(raw, cities))
    return PublishResult(True, table)


def stored_fact(spark: SparkSession, layers: Layers = Layers()) -> DataFrame:
    """The published fact, or an empty fact when none was published yet."""
    return wh.table_or_empty(spark, layers.fq("analysis", FACT), FCT_ALERTS).select(
        *[f.name for f in FCT_ALERTS.fields])


def fact_of(spark: SparkSession, raw: DataFrame, cities: DataFrame, layers: Layers = Layers()) -> DataFrame:
    """The fact over exactly these tables: the published one if it was built from their files, else a new build.

    A new build is stored in the shared folder and not published.
    """
    if wh.built_from(spark, layers.fq("analysis", FACT), wh.fingerprint(raw, cities)):
        return stored_fact(spark, layers)
    return written(fact_ops.fct_alerts(raw, cities), "fact")


def staging_views(spark, tables_dir, root: str | None = None, layers: Layers = Layers(), log_dir: str | None = None):
    """Publishes raw tables, staging views and the fact; one row per relation with its row count."""
    register_raw(spark, tables_dir, root, layers, log_dir)
    publish_staging(spark, root, layers)
    publish_fact(spark, root, layers, checked=False)
    return wh.row_counts(spark, [
        (layers.raw, "raw_alerts", "table"), (layers.raw, "cities", "table"),
        (layers.staging, STG_ALARMS_VIEW, "view"), (layers.staging, STG_CITIES_VIEW, "view"),
        (layers.analysis, FACT, "table"),
    ])


def mart_full_refresh(spark, tables_dir, root: str | None = None, layers: Layers = Layers(), log_dir: str | None = None):
    """Replaces the stored fact with a fresh build and returns it as read back."""
    register_raw(spark, tables_dir, root, layers, log_dir)
    publish_fact(spark, root, layers, checked=False)
    return stored_fact(spark, layers)


def fact_build(spark, tables_dir, root: str | None = None, layers: Layers = Layers(),
               partition_by_date: bool = False, log_dir: str | None = None):
    """The gated rebuild: returns the built fact rows, published only if all checks pass.

    ``log_dir`` is the folder that merges append to; its rows enter the fact.
    """
    register_raw(spark, tables_dir, root, layers, log_dir)
    publish_staging(spark, root, layers)
    result = publish_fact(spark, root, layers, checked=True, partition_by_date=partition_by_date)
    return stored_fact(spark, layers) if result.published else build_fact(spark, layers)


def feed_to_fact(spark, tables_dir, root: str | None = None, layers: Layers = Layers(),
                 log_dir: str | None = None, work_dir: str | None = None):
    """Captured feed responses all the way to the fact, whose rows are returned.

    Valid responses are landed as NDJSON files under ``work_dir``/landing,
    rejected ones reported with their reason under ``work_dir``/rejected, and new
    alerts appended to ``log_dir`` (both fresh folders by default). The fact over
    all stored and merged alerts is published only if all checks pass.
    """
    snapshots = read(spark, tables_dir, "feed_snapshots", parse_heavy=True)
    work = work_dir or fresh_dir(spark, "feed-ingest")
    landing_files.write_files(feed.landing_texts(snapshots), f"{work}/landing")
    log_dir = log_dir or f"{work}/raw-appends"
    merge_snapshots(snapshots, store_for(spark, tables_dir, log_dir), f"{work}/rejected")
    return fact_build(spark, tables_dir, root, layers, log_dir=log_dir)


def quarantine_publish(spark, tables_dir, root: str | None = None, layers: Layers = Layers()):
    """Sets failing source rows apart and publishes the fact of the rest; returns the failing rows.

    They are stored as table ``quarantine`` of the analysis layer; the source
    tables stay as they are.
    """
    root = warehouse_root(spark, root)
    numbered = written(quarantine.numbered_alerts(read(spark, tables_dir, "raw_alerts", parse_heavy=True)), "numbered-alerts")
    alerts = written(quarantine.marked_alerts(numbered), "marked-alerts")
    cities = quarantine.marked_cities(read(spark, tables_dir, "cities"))
    table = wh.publish_table(spark, root, layers.analysis, QUARANTINE, quarantine.failing_rows(alerts, cities))
    publish_fact_from(spark, quarantine.sound(alerts), quarantine.sound(cities), root, layers)
    return spark.table(table)


def table_scan(spark, tables_dir, name: str = f"{RAW_LAYER}.raw_alerts", root: str | None = None):
    """A table by name; a missing table reads as empty with the fact's columns."""
    register_raw(spark, tables_dir, root)
    return wh.table_or_empty(spark, name, FCT_ALERTS)
