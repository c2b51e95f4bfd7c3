"""Ad-hoc SQL jobs over logged requests: vetting, running and question intent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import adhoc
from ..sources.tables import read
from . import tables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sql_requests")


def sql_guard(spark, tables_dir):
    """Every logged reply vetted by the guard: (request_id, sql, allowed, reason)."""
    return adhoc.sql_guard(spark, _requests(spark, tables_dir))


def question_intent(spark, tables_dir):
    """Every logged question classified as greeting, invalid or answerable."""
    return adhoc.question_intent(_requests(spark, tables_dir))


def adhoc_sql(spark, tables_dir, request_id: int | None = None):
    """Runs one vetted request over the fact of the folder's tables and returns the query's rows.

    The published fact serves if it was built from these very tables; otherwise
    the fact is built for this call, and the published one stays as it is.

    With ``request_id`` that request runs (ValueError if the guard refuses
    it). Otherwise the most recent allowed request whose SQL also resolves in
    Spark runs; replies written for another SQL dialect are passed over.
    """
    fact = tables.fact_of(spark, read(spark, tables_dir, "raw_alerts", parse_heavy=True),
                          read(spark, tables_dir, "cities"))
    requests = _requests(spark, tables_dir).where(F.col("reply").isNotNull())
    if request_id is not None:
        row = adhoc.text_checks(requests.where(F.col("request_id") == F.lit(request_id))).select("sql").first()
        if row is None:
            raise ValueError(f"request {request_id} has no SQL reply")
        return adhoc.run_vetted(spark, row[0], fact)
    asked = requests.select("request_id", "asked_at")
    candidates = (adhoc.text_checks(requests).where("reason IS NULL").join(asked, "request_id")
                  .groupBy("sql").agg(F.max("asked_at").alias("last_asked")))
    # Newest first, each parsed only when its turn comes.
    for (text,) in candidates.orderBy(F.desc("last_asked"), "sql").select("sql").toLocalIterator():
        if adhoc.runnable(spark, text, fact):
            return adhoc.run_vetted(spark, text, fact)
    raise ValueError("no allowed request can run over the fact table")
