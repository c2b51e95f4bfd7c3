"""The ad-hoc SQL guard, vetted runs and question intent on made-up requests."""

from __future__ import annotations

import pytest

from alertlake.operators import adhoc

FACT = "analysis_dataset.fct_alerts"

# Made-up replies of a text-to-SQL helper, one per guard outcome.
REPLIES = [
    (1, f"```sql\nSELECT count(*) FROM {FACT}\n```", True, None),
    (2, f"\n\n  select city from {FACT} limit 3;", True, None),
    (3, f"```\nWITH x AS (SELECT * FROM {FACT}) SELECT * FROM x\n```", True, None),
    (4, f"DELETE FROM {FACT}", False, "not_select"),
    (5, "SELECT * FROM other_table", False, "no_fact_table"),
    (6, "SELECT * FROM ANALYSIS_DATASET.FCT_ALERTS", False, "no_fact_table"),
    (7, f"WITH x AS (SELECT 1) INSERT INTO {FACT} SELECT * FROM x", False, "not_a_query"),
    (8, f"SELECT 1 FROM {FACT}; DROP TABLE {FACT}", False, "not_a_query"),
    (9, f"SELECT 1 -- {FACT}", True, None),
    (10, f"SELECT * FROM ({FACT}", False, "not_a_query"),
    (11, None, None, None),
]


@pytest.fixture
def requests(spark):
    return spark.createDataFrame([(i, "q", r) for i, r, _, _ in REPLIES],
                                 "request_id long, question string, reply string")


def test_guard_outcomes(spark, requests):
    got = {r.request_id: (r.allowed, r.reason) for r in adhoc.sql_guard(spark, requests).collect()}
    assert got == {i: (a, why) for i, r, a, why in REPLIES if r is not None}


def test_fences_are_removed(spark, requests):
    got = {r.request_id: r.sql for r in adhoc.text_checks(requests).collect()}
    assert got[1] == f"SELECT count(*) FROM {FACT}"
    assert got[2] == f"select city from {FACT} limit 3;"


def test_vetted_query_runs_and_writes_are_refused(spark):
    fact = spark.createDataFrame([("Alder",), ("Alder",), ("Tel",)], "city string")
    spark.sql("CREATE DATABASE IF NOT EXISTS analysis_dataset")
    fact.createOrReplaceTempView("unused")
    text = f"SELECT city, count(*) AS n FROM `demo-1.{FACT}` GROUP BY city ORDER BY n DESC"
    rows = adhoc.run_vetted(spark, text, fact).collect()
    assert [(r.city, r.n) for r in rows] == [("Alder", 2), ("Tel", 1)]
    with pytest.raises(ValueError):
        adhoc.run_vetted(spark, f"WITH x AS (SELECT 1) INSERT INTO {FACT} SELECT * FROM x", fact)
    with pytest.raises(ValueError):
        adhoc.run_vetted(spark, f"DROP TABLE {FACT}", fact)


def test_question_intent(spark):
    qs = spark.createDataFrame([(1, "Hello there!"), (2, "Tell me a joke"),
                                (3, "How many alerts were there last week?"),
                                (4, "Good morning, which city had the most sirens?"),
                                (5, "thanks")], "request_id long, question string")
    got = {r.request_id: r.intent for r in adhoc.question_intent(qs).collect()}
    assert got == {1: "greeting", 2: "invalid", 3: "answerable", 4: "answerable", 5: "greeting"}


def test_intent_agrees_with_logged_replies(spark, sf_small):
    """Questions that got SQL are answerable; the others are not (held-out agreement)."""
    requests = spark.read.parquet(f"{sf_small}/sql_requests.parquet")
    rows = adhoc.question_intent(requests).join(requests.select("request_id", "reply"), "request_id").collect()
    agree = sum((r.intent == "answerable") == (r.reply is not None) for r in rows)
    assert agree / len(rows) >= 0.95
