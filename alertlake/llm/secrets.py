"""Secret scan: credentials in texts, found through a trigram index.

Each rule is a regular expression. From it follows which trigrams a matching
text must contain. An index lists the documents that hold each such trigram;
intersecting its lists gives the candidates of a rule, which alone are searched
with the expression. Rules without certain trigrams search every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read
from .trigram_query import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` in which ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


KEY_WORDS = "(?i:password|passwd|secret|token|api_?key)"

# A key runs to its END line. Without one, it is the lines of base64 that follow, the last of which may be short.
# Line ends may be written out, as in JSON. Possessive repeats keep long keys from filling the stack.
LINE_END = r"(?:[\x20\t\r\n]|\\[nr])"
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    "[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----|"
    f"(?:{LINE_END}*+(?:Proc-Type|DEK-Info):[^\\r\\n\\\\]*+)*+"
    f"(?:(?:{LINE_END}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{LINE_END}++[A-Za-z0-9+/=]{{1,15}}+(?![^\\r\\n\\\\\"']))?+)?+)")

RULES = (
    Rule("assign", f"({KEY_WORDS})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("repository", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The matches of a rule as structs (start, order, kind, end), in code points.

    Matches are found from left to right without overlap. Those and the text
    between them alternate, so their lengths add up to the positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = matches if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.zip_with(F.split(text, rule.pattern, -1), matches, lambda gap, found: F.struct(
        F.length(gap).alias("gap"), F.length(found).alias("size"))), checked, lambda step, value: F.struct(
            step["gap"].alias("gap"), step["size"].alias("size"), F.length(value).alias("checked")))
    steps = F.filter(steps, lambda step: step["size"].isNotNull())
    span = "struct<start: int, order: int, kind: string, end: int>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                                 end.alias("end")))
        return F.struct(end.alias("at"), F.when(step["checked"] >= rule.least, F.concat(done["spans"], found))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, state, add, lambda done: done["spans"])


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: (trigram, doc_id) for each of ``trigrams`` that a text holds in lower case."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]),
                    lambda trigram: trigram.isNotNull())
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules with certain trigrams that may match a document."""
    demands = [(rule.kind, number, trigram, len(needed))
               for rule in rules for number, needed in enumerate(trigram_query(rule.pattern)) for trigram in sorted(needed)]
    values = ", ".join(f"('{kind}', {number}, '{trigram}', {size})" for kind, number, trigram, size in demands)
    table = documents.sparkSession.sql(f"SELECT * FROM VALUES {values} AS demands(kind, alternative, trigram, size)")
    index = postings(documents, sorted({trigram for _, _, trigram, _ in demands})).distinct()
    met = (index.join(F.broadcast(table), "trigram").groupBy("doc_id", "kind", "alternative", "size").count()
           .where(F.col("count") == F.col("size")))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` (doc_id, text and others) with the column ``spans``.

    ``spans`` lists the matches of all rules by start and rule, each with its
    kind, start and end in code points, the end exclusive; a column of that
    name is replaced. A NULL text has none. A NULL or repeated id is allowed:
    rows that share an id are searched for what any of them may hold.
    """
    found = candidates(documents.where("doc_id IS NOT NULL"), rules)
    row = F.struct(*[c for c in documents.columns if c != "spans"])
    rows = documents.select(row.alias("row"), "doc_id").join(found, "doc_id", "left")
    text = F.coalesce("row.text", F.lit(""))
    none = F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>")
    spans = []
    for order, rule in enumerate(rules):
        searched = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            searched = (F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull()) & searched
        spans.append(F.when(searched, rule_spans(text, rule, order)).otherwise(none))
    return rows.select("row.*", F.sort_array(F.concat(*spans)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted ``spans`` replaced by its kind in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(apart, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, mark).alias("text"))

    whole = F.aggregate(spans, start, cut, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold credentials, and where?

    Spans are written as kind:start:end. The checksum covers the three general
    kinds: assigned values, access keys and long hexadecimal numbers.
    """
    general = [rule.kind for rule in RULES[:3]]
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, general),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
