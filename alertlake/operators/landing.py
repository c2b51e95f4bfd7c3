"""Landing lines: decoding, strict file rejection and the insert-only merge.

A landing file is a set of NDJSON lines sharing one ``file_path``; a NULL
line marks an empty file. A file loads only when every line is a JSON
object whose eight known fields have the right kind; otherwise the whole
file is rejected. Loaded rows enter the raw table by ``rid``: a row is new
when its rid is NULL or seen neither in the table nor in an earlier source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..config import FEED_FIELDS, INTEGER_FIELDS, LANDING_RETENTION_DAYS
from ..functions import col
from ..functions.jsonl import extra_keys, followed, is_object, kind_ok, only_value, parse, record
from ..session import bounded

RAW_COLUMNS = FEED_FIELDS + ("ingested_at",)

# Columns compared by the revision report, in report order.
REVISED_COLUMNS = ("data", "alertDate", "category", "category_desc", "matrix_id")


def decoded(lines: DataFrame, text: str = "line") -> DataFrame:
    """Adds ``valid``, ``fault`` and the eight typed fields of each JSON line.

    ``valid`` is true for an object whose known fields are missing, null or of
    their kind, and NULL for a NULL line. ``fault`` tells why a line fails:
    ``not_object`` if it is not one JSON object, ``wrong_kind`` if a field has
    the wrong kind. A wrong-kind field reads as NULL.

    Each step is a column that the next one reads, so a line is parsed once and
    the kind of a field is looked up once, however often they are used.
    """
    steps = lines.withColumn("_pair", col(followed(text))).withColumn("_v", col(only_value("_pair")))
    steps = steps.withColumn("_r", col(record("_v")))
    steps = steps.withColumns({f"_kind_{n}": col(f"schema_of_variant(_r.{n})") for n in FEED_FIELDS})
    steps = steps.withColumns({f"_ok_{n}": col(kind_ok(f"_kind_{n}", n)) for n in FEED_FIELDS})
    steps = steps.withColumn("_ok", col(" AND ".join(["_r IS NOT NULL", *(f"_ok_{n}" for n in FEED_FIELDS)])))
    fields = {n: F.when(F.col(f"_ok_{n}"), F.col(f"_r.{n}").try_cast("bigint" if n in INTEGER_FIELDS else "string"))
              for n in FEED_FIELDS}
    given = F.col(text).isNotNull()
    fault = F.when(given, F.when(F.col("_r").isNull(), "not_object").when(~F.col("_ok"), "wrong_kind"))
    kept = [name for name in lines.columns if name not in ("valid", "fault", *FEED_FIELDS)]
    return steps.select(*kept, F.when(given, F.col("_ok")).alias("valid"), fault.alias("fault"),
                        *[value.alias(n) for n, value in fields.items()])


def file_manifest(rows: DataFrame) -> DataFrame:
    """One row per landing file: landed_at, lines, bad_lines, first_bad_line and reason.

    ``rows`` are :func:`decoded` lines. ``reason`` is the fault of the first bad
    line, for which the file is rejected. Aggregated map-side, so only one row
    per file and task is shuffled.
    """
    files = rows.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("valid").alias("lines"),
        F.count("fault").alias("bad_lines"),
        F.min(F.when(F.col("fault").isNotNull(), F.struct("line_no", "fault"))).alias("_first"),
    )
    return files.select("file_path", "landed_at", "lines", "bad_lines",
                        F.col("_first.line_no").alias("first_bad_line"), F.col("_first.fault").alias("reason"))


def failed_files(rows: DataFrame) -> DataFrame:
    """Of decoded lines, the rejected files with their line count, bad line count, first bad line and reason."""
    return file_manifest(rows).where("bad_lines > 0").drop("landed_at")


def loaded_rows(rows: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Typed rows of every non-NULL line of the files that load, with file_path, line_no and landed_at.

    ``rows`` are :func:`decoded` lines. ``rejected`` are their :func:`failed_files`
    as stored: Spark then knows the size of this short list before it runs, and
    broadcasts it instead of shuffling all lines by file. Without it, the lines
    are read twice, so store them first where decoding costs more than reading.
    """
    if rejected is None:
        rejected = rows.where(~F.col("valid")).select("file_path").distinct()
    return (rows.where(F.col("valid")).join(rejected.select("file_path"), "file_path", "left_anti")
            .select("file_path", "line_no", "landed_at", *FEED_FIELDS))


def strict_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every non-NULL line; evaluating a malformed line raises an error."""
    d = decoded(lines).where(F.col("line").isNotNull())
    failure = F.raise_error(F.concat(F.lit("malformed landing record at "), F.col("file_path"),
                                     F.lit(":"), F.col("line_no").cast("string")))
    checked = d.withColumn("_ok", F.when(F.col("valid"), F.lit(True)).otherwise(failure))
    return checked.where(F.col("_ok")).select("file_path", "line_no", *FEED_FIELDS)


def strict_keys(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with top-level keys outside the eight known fields."""
    objects = lines.withColumn("_v", col(parse("line"))).where(col(is_object("_v")))
    return (objects.select("file_path", "line_no", col(extra_keys("line")).alias("extra_keys"))
            .where(F.size("extra_keys") > 0))


def last_file(lines: DataFrame) -> DataFrame:
    """The lines of the landing file with the largest file_path.

    The path is found first (one value), so the file filter reaches the scan
    and checks that follow only see that file's lines.
    """
    newest = lines.agg(F.max("file_path")).first()[0]
    return lines.where(F.col("file_path") == F.lit(newest))


def unseen(batch: DataFrame, target: DataFrame, small_batch: bool | None = None, nulls: bool = True) -> DataFrame:
    """Batch rows whose rid is NULL or matches no target rid; repeats kept.

    For a small batch (a micro-batch or one file), history is semi-joined to
    the batch's rids by broadcast, so the large target is scanned (rid only)
    but never shuffled. Otherwise both sides shuffle on rid, which also lays
    the rows out for any later work keyed by rid. ``small_batch`` None means
    the batch's distinct rids are counted (up to the broadcast bound) to decide.
    With ``nulls`` False, the batch has no NULL rid and is not searched for any.
    """
    keys = batch.where(F.col("rid").isNotNull()).select("rid").distinct()
    stored = target.where(F.col("rid").isNotNull()).select("rid")
    if small_batch is None:
        small_batch = bounded(keys)
    if small_batch:
        seen = stored.join(F.broadcast(keys), "rid", "left_semi").distinct()
        return batch.join(F.broadcast(seen), "rid", "left_anti")
    # NULL ids match nothing; kept out of the shuffle, they do not meet in one task.
    new = batch.where(F.col("rid").isNotNull()).join(stored, "rid", "left_anti")
    return new.unionByName(batch.where(F.col("rid").isNull())) if nulls else new


def first_source_rows(rows: DataFrame, target: DataFrame, order: list[str],
                      small_batch: bool | None = None) -> DataFrame:
    """Rows to insert when sources are merged one by one in ``order``.

    A non-NULL rid is inserted from the first source holding it, unless the
    target already has it: all rows of the rid whose ``order`` values are the
    least. When ``order`` identifies a row (file_path, line_no), that is one
    row per rid. NULL-rid rows are all inserted.
    """
    return marked_new(rows, target, order, small_batch).where("is_new").drop("is_new")


def marked_new(rows: DataFrame, target: DataFrame, order: list[str],
               small_batch: bool | None = None) -> DataFrame:
    """``rows`` with ``is_new``: whether the merge of :func:`first_source_rows` inserts the row.

    The first source of each rid is found by a partial (map-side) aggregate,
    and only these, one short row per rid, are compared with the target. The
    rows themselves then meet them on rid and source, so neither a rid seen in
    very many sources nor the NULL rids pile up in one task.
    """
    firsts = (rows.where(F.col("rid").isNotNull()).groupBy("rid")
              .agg(F.min(F.struct(*order)).alias("_first")).select("rid", "_first.*"))
    new = unseen(firsts, target, small_batch, nulls=False).withColumn("_new", F.lit(True))
    is_new = F.col("rid").isNull() | F.col("_new").isNotNull()
    return rows.join(new, ["rid", *order], "left").select(*rows.columns, is_new.alias("is_new"))


def stamped(rows: DataFrame, stamp: dt.datetime | None = None) -> DataFrame:
    """The nine raw columns, ingested_at set to one merge instant (now by default)."""
    at = stamp or dt.datetime.now(dt.timezone.utc)
    return rows.select(*FEED_FIELDS, F.lit(at).cast("timestamp").alias("ingested_at"))


def insert_only_merge(target: DataFrame, batch: DataFrame,
                      stamp: dt.datetime | None = None) -> DataFrame:
    """Target rows unchanged plus batch rows with a NULL or unseen rid, no DISTINCT."""
    return target.select(*RAW_COLUMNS).unionByName(stamped(unseen(batch, target), stamp))


def backfill_rows(target: DataFrame, rows: DataFrame, once: bool = False,
                  rejected: DataFrame | None = None) -> DataFrame:
    """Of decoded lines, those that a file-by-file merge in file_path order inserts."""
    return first_source_rows(loaded_rows(rows, rejected), target, ["file_path", "line_no"] if once
                             else ["file_path"], small_batch=False)


def retry_outcomes(target: DataFrame, rows: DataFrame) -> DataFrame:
    """What becomes of each decoded line when rejected files load without their failing lines, in file_path order.

    ``outcome`` is ``failing`` for a line left out, ``inserted`` for one whose
    rid is NULL or new, and else ``known``.
    """
    fields = [F.when(F.col("valid"), F.col(name)).alias(name) for name in FEED_FIELDS]
    marked = marked_new(rows.select("file_path", "line_no", "valid", *fields), target, ["file_path"], small_batch=False)
    outcome = F.when(~F.col("valid"), "failing").when(F.col("is_new"), "inserted").otherwise("known")
    return marked.select("file_path", "line_no", *FEED_FIELDS, outcome.alias("outcome"))


def file_number(file_path: str = "file_path") -> Column:
    """The digits of a landing file's path as a number, which grows with the time of the poll; 1 without digits."""
    return F.coalesce(F.expr(f"try_cast(regexp_replace({file_path}, '[^0-9]', '') AS BIGINT)"), F.lit(1))


def ingest_manifest(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Of decoded lines, each landing file, loaded or rejected and why, and the rows a merge of all takes from it."""
    taken = backfill_rows(target, rows).groupBy("file_path").agg(F.count("*").alias("n"))
    return file_manifest(rows).join(taken, "file_path", "left").select(
        "file_path", "landed_at", "lines",
        F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"), "reason",
        F.coalesce("n", F.lit(0)).cast("long").alias("inserted"))


def ignored_revisions(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Of decoded lines, the loaded rows of later files whose values differ from the kept version of their rid.

    The kept version is the stored row (the smallest, should a rid be stored
    twice), else the row of the earliest loaded file with the smallest line_no.
    """
    loaded = loaded_rows(rows).where(F.col("rid").isNotNull())
    values = [F.col(c) for c in REVISED_COLUMNS]
    first = loaded.groupBy("rid").agg(F.min(F.struct(
        F.col("file_path"), F.col("line_no"), *values)).alias("_f"))
    keys = first.select("rid")
    stored = (target.join(keys, "rid", "left_semi")
              .groupBy("rid").agg(F.min(F.struct(*values)).alias("_s")))
    kept = first.join(stored, "rid", "left")
    joined = loaded.join(kept, "rid")
    since = F.when(F.col("_s").isNull(), F.col("_f.file_path"))
    later = joined.where(since.isNull() | (F.col("file_path") > since))
    was = {c: F.when(F.col("_s").isNotNull(), F.col(f"_s.{c}")).otherwise(F.col(f"_f.{c}"))
           for c in REVISED_COLUMNS}
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(was[c]), F.lit(c))
                                 for c in REVISED_COLUMNS]), lambda x: x.isNotNull())
    return (later.select("rid", "file_path", "line_no", changed.alias("changed"))
            .where(F.size("changed") > 0))


def landing_retention(lines: DataFrame, as_of: dt.datetime,
                      days: int = LANDING_RETENTION_DAYS) -> DataFrame:
    """Each landing file with landed_at, its line count and whether it expired by as_of."""
    files = lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"),
                                           F.count("line").alias("lines"))
    limit = F.lit(as_of).cast("timestamp")
    expired = F.col("landed_at") + F.make_dt_interval(F.lit(days)) <= limit
    return files.select("file_path", "landed_at", "lines", expired.alias("expired"))
