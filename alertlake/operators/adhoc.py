"""Ad-hoc SQL over the fact table: the guard, running a vetted query, question intent.

The guard has three tests, applied in order to the reply text once Markdown
fences are removed: it must start with SELECT or WITH, it must name
``analysis_dataset.fct_alerts`` (a plain, case-sensitive text test), and
Spark's own parser must accept it as exactly one query. The first two are
column expressions. The third needs Spark's parser, which lives in the
driver: each distinct text that passed the first two tests is parsed once
(nothing is run), in blocks of bounded size, and the verdicts are stored and
joined back. The guard keeps writes
out but is not a sandbox: a query may still read other tables.
"""

from __future__ import annotations

import logging
import re
from itertools import islice

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ..config import FACT_TABLE_NAME
from ..functions import col, quote
from ..functions.text import strip_edges
from ..session import fresh_dir
from ..sources.tables import parquet_or_empty

log = logging.getLogger(__name__)

# A fence that opens a line ('```sql' or '```') with the whitespace after it,
# and a fence that closes a line.
OPENING_FENCE = r"(?m)^```(?:sql)?\s*"
CLOSING_FENCE = r"(?m)```$"

# The statement must begin with one of these words (any case).
QUERY_START = r"(?is)^\s*(select|with)\b"

NOT_SELECT = "not_select"
NO_FACT_TABLE = "no_fact_table"
NOT_A_QUERY = "not_a_query"


def sql_text(reply: str) -> str:
    """The reply without Markdown fences, trimmed."""
    out = f"regexp_replace({reply}, {quote(OPENING_FENCE)}, '')"
    out = f"regexp_replace({out}, {quote(CLOSING_FENCE)}, '')"
    return strip_edges(out)


def text_checks(requests: DataFrame, fact_table: str = FACT_TABLE_NAME) -> DataFrame:
    """(request_id, sql, reason) of requests with a reply; reason of the two text tests or NULL."""
    with_sql = requests.where(F.col("reply").isNotNull()).select(
        "request_id", col(sql_text("reply")).alias("sql"))
    reason = (F.when(~F.col("sql").rlike(QUERY_START), F.lit(NOT_SELECT))
              .when(F.instr(F.col("sql"), fact_table) == 0, F.lit(NO_FACT_TABLE)))
    return with_sql.withColumn("reason", reason)


# What may follow the semicolon that ends a statement.
AFTER_END = r"(?s)(\s|;|--[^\n]*(\n|$)|/\*.*?\*/)*"


def is_one_query(spark: SparkSession, text: str) -> bool:
    """True when Spark's parser reads ``text`` as exactly one query; nothing is resolved or run."""
    parser = spark._jsparkSession.sessionState().sqlParser()

    def parses(parse, sql: str) -> bool:
        try:
            parse(sql)
            return True
        except ParseException:
            return False

    if parses(parser.parseQuery, text):
        return True
    ends = [m.start() for m in re.finditer(";", text) if re.fullmatch(AFTER_END, text[m.start():])]
    return parses(parser.parsePlan, text) and any(parses(parser.parseQuery, text[:end]) for end in ends)


# Texts that the driver holds at a time.
BLOCK_TEXTS = 10_000

_VERDICTS = StructType([StructField("sql", StringType()), StructField("is_query", BooleanType())])


def sql_guard(spark: SparkSession, requests: DataFrame,
              fact_table: str = FACT_TABLE_NAME) -> DataFrame:
    """(request_id, sql, allowed, reason) for every request with a reply."""
    checked = text_checks(requests, fact_table)
    texts = checked.where(F.col("reason").isNull()).select("sql").distinct().toLocalIterator()
    folder = fresh_dir(spark, "sql-verdicts")
    while block := [(text, is_one_query(spark, text)) for (text,) in islice(texts, BLOCK_TEXTS)]:
        spark.createDataFrame(block, _VERDICTS).write.mode("append").parquet(folder)
    joined = checked.join(parquet_or_empty(spark, folder, _VERDICTS), "sql", "left")
    reason = F.coalesce(F.col("reason"),
                        F.when(~F.coalesce(F.col("is_query"), F.lit(False)), F.lit(NOT_A_QUERY)))
    return joined.select("request_id", "sql", reason.isNull().alias("allowed"),
                         reason.alias("reason"))


# What a query text may hold besides names: quoted text and comments. Then the fact table's name,
# alone, or back-quoted as a whole behind a project name.
FACT_NAMES = (r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
              r"|(?P<fact>`(?:[^`]*\.)?analysis_dataset\.fct_alerts`|(?<![\w`.])analysis_dataset\.fct_alerts\b)")


def over_view(text: str, view: str) -> str:
    """The query with every name of the fact table replaced by ``view``; quoted text and comments stay."""
    return re.sub(FACT_NAMES, lambda m: view if m["fact"] else m[0], text)


def run_vetted(spark: SparkSession, text: str, fact: DataFrame) -> DataFrame:
    """Rows of a query that passes the guard, run over ``fact``.

    The names of the fact table in the text are served by a temporary view of
    ``fact``, whatever table is published under them. Refused text raises ValueError.
    """
    if not re.match(QUERY_START, text):
        raise ValueError("only SELECT or WITH queries may run")
    if FACT_TABLE_NAME not in text:
        raise ValueError(f"the query must read {FACT_TABLE_NAME}")
    if not is_one_query(spark, text):
        raise ValueError("the text is not exactly one query")
    fact.createOrReplaceTempView("fct_alerts")
    return spark.sql(over_view(text, "fct_alerts"))


def runnable(spark: SparkSession, text: str, fact: DataFrame) -> bool:
    """True when a vetted text also resolves against the fact (it may use another dialect)."""
    try:
        run_vetted(spark, text, fact)
        return True
    except (ValueError, AnalysisException, ParseException):
        return False


# Words of questions about alerts, places, categories and time.
TOPIC = (r"(?i)\b(alerts?|alarms?|sirens?|rockets?|missiles?|drones?|attacks?|cit(y|ies)|places?|"
         r"towns?|population|categor(y|ies)|regions?|districts?|weekdays?|hours?|days?|daily|"
         r"weeks?|weekly|months?|monthly|years?|how many|most|least|latest|recent)\b")

# Openings of a greeting or of thanks.
GREETING = (r"(?i)^\W*(hi|hello|hey|hiya|howdy|shalom|greetings|good (morning|afternoon|evening|day)|"
            r"thanks|thank you|what's up|whats up)\b")

GREETING_INTENT = "greeting"
INVALID_INTENT = "invalid"
ANSWERABLE_INTENT = "answerable"


def question_intent(requests: DataFrame) -> DataFrame:
    """(request_id, question, intent): a question about the alert data is answerable,
    else a greeting is a greeting, and anything else is invalid."""
    q = F.col("question")
    intent = (F.when(q.rlike(TOPIC), F.lit(ANSWERABLE_INTENT))
              .when(q.rlike(GREETING), F.lit(GREETING_INTENT))
              .otherwise(F.lit(INVALID_INTENT)))
    return requests.select("request_id", "question", intent.alias("intent"))
