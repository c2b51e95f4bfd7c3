"""Quality rules: plain text statistics, and a likelihood ratio of hashed n-grams.

The n-grams of trusted documents and those of the whole corpus give two
multinomial distributions over a fixed number of buckets. A document is kept
when its n-grams are, on average, not much likelier in the corpus at large
than among the trusted documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Runs of letters and digits, or of marks.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; ``trusted_sample`` bounds the trusted documents that are used."""

    min_words: int = 50
    max_repeat_percent: int = 50
    buckets: int = 10_000
    min_ratio: float = -0.25
    trusted_sample: int = 20_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def following(values: Column) -> Column:
    """A hash of each value and the next one; of the last, a hash of itself, equal to no other."""
    return F.zip_with(values, F.slice(values, 2, F.size(values)), lambda a, b: F.xxhash64(a, b))


def covered_words(places: Column) -> Column:
    """How many words the three-word windows at sorted ``places`` cover."""
    return F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct((at + 3).alias("end"), (done["words"] + at + 3 - F.greatest(done["end"], at)).alias("words")),
        lambda done: done["words"])


def with_statistics(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """``rows`` with plain statistics of ``text`` and whether they fail the limits.

    Each step is a column of its own, so that none is computed twice.
    """
    # Equal windows are neighbours once sorted by their hash.
    same = lambda x, y: F.coalesce(x["window"] == y["window"], F.lit(False))
    repeated = F.filter("ordered", lambda w, i: same(w, F.get("ordered", i - 1)) | same(w, F.get("ordered", i + 1)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (rows
            .withColumn("words", F.filter(F.split("text", SPACES), lambda word: word != ""))
            .withColumn("lines", lines)
            .withColumn("pairs", following(F.col("words")))
            .withColumn("windows", following(F.col("pairs")))
            .withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")))
            .withColumn("ordered", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("window"), i.alias("place")))))
            .withColumn("places", F.sort_array(F.transform(repeated, lambda w: w["place"])))
            .select(*rows.columns,
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.coalesce(covered_words(F.col("places")), F.lit(0)).cast("long").alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < rules.min_words) |
                        (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """The buckets of a text's tokens and of its pairs of neighbours (the last token has none)."""
    def of(tokens: Column) -> Column:
        bucket = lambda *gram: F.pmod(F.xxhash64(*gram), F.lit(buckets)).cast("int")
        pairs = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), lambda a, b: bucket(a, b))
        return F.concat(F.transform(tokens, lambda token: bucket(token)), pairs)

    return bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKENS), F.lit(0)), of)


def bucket_ratios(documents: DataFrame, trusted: DataFrame, rules: QualityRules) -> list[float]:
    """For each bucket, the log ratio of its share among trusted documents to that in all.

    All documents count towards the corpus. Of ``trusted`` (doc_id), a sample
    of bounded size is used, chosen by hash.
    """
    sample = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.trusted_sample)
    sample = F.broadcast(sample.withColumn("trusted", F.lit(1)))
    grams = documents.join(sample, "doc_id", "left").select(
        "trusted", F.explode(ngram_buckets(F.col("text"), rules.buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
    found = {row.bucket: (row.n, row.t) for row in counts.collect()}  # at most one row per bucket
    total, target = (sum(column) for column in zip((0, 0), *found.values()))
    if not target:
        return [0.0] * rules.buckets
    scale = log((total + rules.buckets) / (target + rules.buckets))
    shares = (found.get(bucket, (0, 0)) for bucket in range(rules.buckets))
    return [round(log((t + 1) / (n + 1)) + scale, 6) for n, t in shares]


def judge(documents: DataFrame, trusted: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """``documents`` (doc_id, text and others) with the column ``quality``.

    ``quality`` is a struct: the plain statistics (n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words), base_failed, ratio (mean log ratio
    of the document's n-grams) and kept. A column of that name is replaced. A
    NULL text counts as empty, fails and is not kept. Without trusted documents
    the ratio is zero. Repeated rows and NULL ids are judged each for itself.
    """
    rules = rules or QualityRules()
    ratios = ",".join(map(str, bucket_ratios(documents.select("doc_id", "text"), trusted, rules)))
    weights = F.split(F.lit(ratios), ",").cast("array<double>")
    row = F.struct(*[c for c in documents.columns if c != "quality"]).alias("row")
    rows = documents.select(row, F.coalesce("text", F.lit("")).alias("text"))
    scored = (with_statistics(rows, rules)
              .withColumn("grams", ngram_buckets(F.col("text"), rules.buckets))
              .withColumn("ratio", F.aggregate("grams", F.lit(0.0), lambda total, b: total + F.get(weights, b))
                          / F.greatest(F.size("grams"), F.lit(1)))
              .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= rules.min_ratio)))
    return scored.select("row.*", F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "ratio", "kept").alias("quality"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids labelled as good and not toxic."""
    return read(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and by what figures?"""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(documents, trusted_documents(spark, tables_dir)).select(
        "doc_id", "quality.*")
