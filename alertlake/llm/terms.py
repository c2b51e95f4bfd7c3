"""Sums over the terms of documents, such as words, through one table of distinct terms.

The most frequent terms are sent to every task, up to a fixed number; the
rarer ones of each document are joined to the table. No join key is frequent,
and nothing that is broadcast grows with the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .tables import text_slices, written

Terms = Callable[[str], list[bytes]]

# Distinct terms a task adds up before it passes them on, and those sent to every task.
HELD_TERMS = 400_000
FREQUENT_TERMS = 200_000

SLICE_BYTES = 4_000_000


def count_terms(documents: DataFrame, terms: Terms, counted: str | None = None) -> DataFrame:
    """(term, n) over all texts of ``documents`` (doc_id, text).

    Where the column ``counted`` is given and not true, a text only lists its
    terms: one found nowhere else has an ``n`` of 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["term", "n"])

        for batch, texts in text_slices(batches, SLICE_BYTES):
            for text, counts_it in zip(texts, batch.column(2).to_pylist() if counted else repeat(True)):
                counts.update(terms(text) if counts_it else dict.fromkeys(terms(text), 0))
            if len(counts) > HELD_TERMS:
                yield rows()
                counts.clear()
        yield rows()

    columns = ["doc_id", "text", *([counted] if counted else [])]
    return (documents.select(*columns).mapInArrow(run, "term binary, n long")
            .groupBy("term").agg(F.sum("n").alias("n")))


def most_frequent(table: DataFrame, columns: list[str], limit: int, by: str = "n") -> pa.Table:
    """These ``columns`` of the rows with the largest ``by``, ``limit`` rows at most."""
    size = F.floor(F.log2(F.greatest(by, F.lit(1))) * 8)
    sizes = sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True)
    fit = int((np.cumsum([r["count"] for r in sizes]) <= limit).sum())
    chosen = table.where(size >= sizes[fit - 1]["size"]) if fit else table.limit(0)
    return chosen.select(*columns).toArrow()


def sum_over_terms(documents: DataFrame, terms: Terms, weights: DataFrame, columns: list[str]) -> DataFrame:
    """Per row of ``documents`` (doc_id, text), the sums of some ``columns`` over its terms.

    ``weights`` has a row for every term: term, n and these columns, of doubles.
    Returns doc_id, n_bytes, n_terms and the sums under the same names.
    """
    common = most_frequent(weights, ["term", *columns], FREQUENT_TERMS)
    numbers = {term: i for i, term in enumerate(common.column("term").to_pylist())}
    shared = documents.sparkSession.sparkContext.broadcast((numbers, [common.column(c).to_numpy() for c in columns]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, values = shared.value[0].get, shared.value[1]
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_slices(batches, SLICE_BYTES):
            found, times, sizes, n_terms = [], [], [], []
            for text in texts:
                counts = Counter(terms(text))
                found += counts
                times += counts.values()
                sizes.append(len(counts))
                n_terms.append(counts.total())
            at = np.fromiter(map(number, found, repeat(-1)), np.int64, len(found))
            times, text_of = np.array(times, np.int64), np.repeat(np.arange(len(texts)), sizes)
            known, rare = at >= 0, np.flatnonzero(at < 0)
            sums = [np.bincount(text_of[known], value[at[known]] * times[known], len(texts)) for value in values]
            ends = np.append(0, np.cumsum(np.bincount(text_of[rare], minlength=len(texts))))
            rest = pa.StructArray.from_arrays([pa.array([found[i] for i in rare.tolist()], pa.binary()), pa.array(times[rare])],
                                              ["term", "times"])
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(texts)), pa.int64()), batch.column(0),
                pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(n_terms, pa.int64()),
                *[pa.array(total, pa.float64()) for total in sums], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                ["row", "doc_id", "n_bytes", "n_terms", *columns, "rest"])
            row += len(texts)

    doubles = "".join(f"{c} double, " for c in columns)
    summed = written(documents.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id long, n_bytes long, n_terms long, {doubles}rest array<struct<term: binary, times: long>>"), "term-sums")
    rare = (summed.select("row", F.inline("rest")).join(weights.select("term", *columns), "term")
            .groupBy("row").agg(*[F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in columns]))
    return summed.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_bytes", "n_terms", *[(F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))).alias(c) for c in columns])
