"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns documents of the same
columns, whatever their names; the last returns the packed pieces. Decisions
are made per row: rows that repeat an id, or have none, are judged each for
itself. A NULL text counts as empty. Empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from alertlake.llm.contamination import benchmark_matches
from alertlake.llm.near_duplicates import near_duplicates
from alertlake.llm.packing import piece_report
from alertlake.llm.text_quality import judge, trusted_documents
from alertlake.llm.secrets import find_secrets, redact
from alertlake.llm.tables import written
from alertlake.sources.tables import read


def as_rows(docs: DataFrame, doc_id: str | Column = "doc_id") -> DataFrame:
    """``docs`` as doc_id, text and ``rest``, which holds the other columns under their own names."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return docs.select(key.alias("doc_id"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``rows`` with the columns of ``docs`` again, some of them ``changed``."""
    own = {c: F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns}
    return rows.select(*[value.alias(c) for c, value in (own | changed).items()])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. An empty text does not."""
    judged = judge(as_rows(docs), trusted_documents(spark, sf_dir))
    # A plain filter would be pushed below the steps of the rules and repeat them many times over.
    kept = F.when(F.col("quality.kept"), F.array(F.struct("text", "rest")))
    return restored(judged.select(F.explode(kept).alias("doc")).select("doc.*"), docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates. Texts without words are in no group and stay."""
    # Stored, so that each row keeps its number.
    rows = written(as_rows(docs, F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicates(rows).where("NOT kept").select("doc_id")
    return restored(rows.join(copies, "doc_id", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage. Without a benchmark, all."""
    rows = as_rows(docs, F.xxhash64("text"))
    leaks = benchmark_matches(rows, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return restored(rows.join(leaks, "doc_id", "left_anti"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind and ``n_chars`` counted anew where there is one."""
    found = find_secrets(as_rows(docs)).withColumn("clean", redact(F.col("text"), F.col("spans")))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(F.col("rest.n_chars"))
    return restored(found, docs, **changed)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each part of each document in the training sequences."""
    return piece_report(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
