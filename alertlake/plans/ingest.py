"""Ingest jobs over a tables folder: landing files, feed snapshots and merges.

The raw table is an append-only store: the given ``raw_alerts`` Parquet data
plus the rows later merges append under the cluster's shared folder (see
:mod:`alertlake.sources.raw_store`). Merges never rewrite stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import FEED_FIELDS, LANDING_RETENTION_DAYS, TZ
from ..operators import feed, landing
from ..session import fresh_dir, written
from ..sources import landing_files
from ..sources.merge_table import MERGE_ID
from ..sources.raw_store import RawStore
from ..sources.rejects import RejectStore
from ..sources.tables import read

MERGE_STAMP = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "landing_lines", parse_heavy=True)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines with their typed fields, parsed once and stored."""
    rows = landing.decoded(_lines(spark, tables_dir)).drop("line")
    return written(rows, "decoded-lines")


def _loaded(spark: SparkSession, tables_dir: str, rejects: RejectStore | None = None) -> tuple[DataFrame, DataFrame]:
    """The decoded landing lines and the paths of the files that fail, once these are stored apart.

    Each file is a load of its own: a failing one is stored with its reason in
    ``rejects`` (a fresh folder by default), and the others go on.
    """
    rows = _decoded(spark, tables_dir)
    return rows, (rejects or rejects_for(spark)).add(landing.failed_files(rows), _lines(spark, tables_dir))


def rejects_for(spark: SparkSession, rejects_dir: str | None = None) -> RejectStore:
    return RejectStore(spark, rejects_dir or fresh_dir(spark, "rejected-files"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "raw_alerts")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "feed_snapshots", parse_heavy=True)


def store_for(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> RawStore:
    """A raw store over the folder's raw_alerts, appending under ``log_dir`` (a fresh folder by default)."""
    return RawStore(spark, f"{tables_dir.rstrip('/')}/raw_alerts.parquet",
                    log_dir or fresh_dir(spark, "raw-appends"))


def landing_failed_files(spark, tables_dir, rejects_dir=None):
    """Sets the landing files that fail apart, with their lines, and reports them as stored."""
    store = rejects_for(spark, rejects_dir)
    lines = _lines(spark, tables_dir)
    store.add(landing.failed_files(landing.decoded(lines)), lines)
    return store.files().select("file_path", "lines", "bad_lines", "first_bad_line")


def landing_manifest(spark, tables_dir):
    """What the ingest did, or would do, with each landing file."""
    return landing.ingest_manifest(_raw(spark, tables_dir), _decoded(spark, tables_dir))


def landing_strict_keys(spark, tables_dir):
    return landing.strict_keys(_lines(spark, tables_dir))


def ndjson_scan(spark, tables_dir, rejects_dir=None):
    """Every line of the landing files that load, typed; failed loads are stored as error records."""
    rows = landing.loaded_rows(*_loaded(spark, tables_dir, rejects_for(spark, rejects_dir)))
    return rows.select("file_path", "line_no", *FEED_FIELDS)


def landing_retention(spark, tables_dir, as_of=dt.datetime(2027, 3, 1, tzinfo=dt.timezone.utc),
                      days: int = LANDING_RETENTION_DAYS):
    return landing.landing_retention(_lines(spark, tables_dir), as_of, days)


def new_alerts_anti_join(spark, tables_dir):
    """Rows of the loadable landing files whose rid is NULL or not yet stored."""
    batch = landing.loaded_rows(_decoded(spark, tables_dir)).drop("landed_at")
    return landing.unseen(batch, _raw(spark, tables_dir)).select("file_path", "line_no", *FEED_FIELDS)


def _merged(spark, tables_dir, new_rows: Callable[[DataFrame], DataFrame], stamp=None, log_dir=None) -> DataFrame:
    """Appends ``new_rows(stored table)`` to the raw store as one merge and returns the stored table."""
    store = store_for(spark, tables_dir, log_dir)
    store.append(landing.stamped(new_rows(store.read()), stamp))
    return store.read()


def insert_only_merge(spark, tables_dir, stamp: dt.datetime | None = None, log_dir=None):
    """Merges the last landing file (read strictly) into the raw table."""
    batch = landing.strict_scan(landing.last_file(_lines(spark, tables_dir)))
    return _merged(spark, tables_dir, lambda stored: landing.unseen(batch, stored), stamp, log_dir)


def ingestion_stamp(spark, tables_dir, stamp: dt.datetime = MERGE_STAMP, log_dir=None):
    """The merge of :func:`insert_only_merge` with a given merge instant."""
    return insert_only_merge(spark, tables_dir, stamp, log_dir)


def merge_landing(spark: SparkSession, tables_dir: str, store: RawStore, rejects: RejectStore | None = None) -> int:
    """Merges every loadable landing file, in file_path order, as one merge and returns its id."""
    rows, rejected = _loaded(spark, tables_dir, rejects)
    return store.append(landing.stamped(landing.backfill_rows(store.read(), rows, rejected=rejected)))


def merge_each_file(spark: SparkSession, tables_dir: str, store: RawStore) -> DataFrame:
    """Like :func:`merge_landing`, with a merge for each file; returns the decoded lines."""
    rows, rejected = _loaded(spark, tables_dir)
    inserted = landing.backfill_rows(store.read(), rows, rejected=rejected)
    store.append_each(inserted.select(*FEED_FIELDS, F.current_timestamp().alias("ingested_at"),
                                      landing.file_number().alias(MERGE_ID)))
    return rows


def landing_backfill(spark, tables_dir, log_dir=None, rejects_dir=None):
    """Every loadable landing file merged in file_path order; returns the resulting raw table.

    Rejected files are stored with their reason under ``rejects_dir``.
    """
    store = store_for(spark, tables_dir, log_dir)
    merge_landing(spark, tables_dir, store, rejects_for(spark, rejects_dir))
    return store.read()


def in_batch_dedup_merge(spark, tables_dir, log_dir=None):
    """Like :func:`landing_backfill`, but a new rid is inserted once (its first line)."""
    rows = _decoded(spark, tables_dir)
    return _merged(spark, tables_dir, lambda stored: landing.backfill_rows(stored, rows, once=True), None, log_dir)


def ignored_revisions(spark, tables_dir):
    return landing.ignored_revisions(_raw(spark, tables_dir), _decoded(spark, tables_dir))


def feed_rows(spark, tables_dir):
    return feed.feed_rows(_snapshots(spark, tables_dir))


def landing_key(spark, tables_dir, tz: str = TZ):
    return feed.with_landing_key(_snapshots(spark, tables_dir), tz).select(
        "snapshot_id", "captured_at", "landing_key")


def rejected_snapshots(spark, tables_dir):
    return feed.rejected_snapshots(_snapshots(spark, tables_dir))


def merge_snapshots(snapshots: DataFrame, store: RawStore, rejects_dir: str) -> None:
    """Merges the accepted snapshots in capture order; the rejected ones are stored with their reason in ``rejects_dir``."""
    rows = written(feed.decoded(snapshots), "decoded-snapshots")
    feed.rejected(rows).write.mode("append").parquet(rejects_dir)
    store.append(landing.stamped(feed.new_alerts(store.read(), rows)))


def snapshot_ingest(spark, tables_dir, log_dir=None, rejects_dir=None):
    """Accepted snapshots merged in capture order; returns the resulting raw table."""
    store = store_for(spark, tables_dir, log_dir)
    merge_snapshots(_snapshots(spark, tables_dir), store, rejects_dir or fresh_dir(spark, "rejected-snapshots"))
    return store.read()


def feed_to_landing(spark, tables_dir, root: str | None = None, tz: str = TZ):
    """Lands every valid snapshot as one NDJSON file and returns the landed lines read back."""
    target = root or fresh_dir(spark, "landing")
    landing_files.write_files(feed.landing_texts(_snapshots(spark, tables_dir), tz), target)
    return landing_files.read_landing_files(spark, target).where(F.col("line").isNotNull())


def landing_sink(spark, tables_dir, root: str | None = None, tz: str = TZ):
    """Lands every valid snapshot and reports each written file with its record count."""
    target = root or fresh_dir(spark, "landing")
    landing_files.write_files(feed.landing_texts(_snapshots(spark, tables_dir), tz), target)
    return landing_files.landing_report(landing_files.read_landing_files(spark, target))


# Expected-result SQL (DuckDB) of the landing reports. A line is bad unless it is a
# JSON object whose integer fields are integers or null and whose text fields
# are strings or null (missing fields pass, other keys are ignored).
_LINE_CHECK_SQL = """
SELECT file_path, line_no, line, landed_at,
  line IS NOT NULL AND NOT coalesce(
    json_valid(line) AND json_type(line) = 'OBJECT'
    AND coalesce(json_type(line, '$.rid'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(line, '$.category'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(line, '$.matrix_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(line, '$.data'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.date'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.time'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.alertDate'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.category_desc'), 'NULL') IN ('NULL', 'VARCHAR'), false) AS bad
FROM landing_lines
"""

LANDING_FAILED_FILES_SQL = f"""
SELECT file_path, count(line) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       CAST(min(line_no) FILTER (WHERE bad) AS INTEGER) AS first_bad_line
FROM ({_LINE_CHECK_SQL}) l
GROUP BY file_path HAVING count(*) FILTER (WHERE bad) > 0
"""

LANDING_STRICT_KEYS_SQL = """
SELECT file_path, line_no,
       list_sort(list_distinct(list_filter(json_keys(line), lambda k: k NOT IN
         ('rid', 'data', 'date', 'time', 'alertDate', 'category', 'category_desc', 'matrix_id')))) AS extra_keys
FROM landing_lines
WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND len(list_filter(json_keys(line), lambda k: k NOT IN
         ('rid', 'data', 'date', 'time', 'alertDate', 'category', 'category_desc', 'matrix_id'))) > 0
"""

NEW_ALERTS_SQL = f"""
WITH l AS ({_LINE_CHECK_SQL}),
rejected AS (SELECT file_path FROM l GROUP BY file_path HAVING bool_or(bad)),
loaded AS (
  SELECT file_path, line_no,
         CAST(json_extract(line, '$.rid') AS BIGINT) AS rid,
         json_extract_string(line, '$.data') AS data,
         json_extract_string(line, '$.date') AS date,
         json_extract_string(line, '$.time') AS time,
         json_extract_string(line, '$.alertDate') AS alertDate,
         CAST(json_extract(line, '$.category') AS BIGINT) AS category,
         json_extract_string(line, '$.category_desc') AS category_desc,
         CAST(json_extract(line, '$.matrix_id') AS BIGINT) AS matrix_id
  FROM l WHERE line IS NOT NULL AND file_path NOT IN (SELECT file_path FROM rejected)
)
SELECT * FROM loaded
WHERE rid IS NULL OR rid NOT IN (SELECT rid FROM raw_alerts WHERE rid IS NOT NULL)
"""
