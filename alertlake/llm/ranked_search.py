"""Ranked lexical search: the documents that match each query text best, with exact scores.

Documents are scored by their terms, rare ones weighing more and long documents
less. Each task holds the posting lists of a block of documents, sorted by
impact, and reads them from the highest impact down ("no random access"). What
it has read gives every document a lower bound of its score; the impact it has
come to gives an upper bound. Documents that can no longer come into the result
are passed over, and reading goes on until the score of each remaining one is
exact. Bounds found in one block of documents serve the next.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..sources.tables import read
from .tables import text_slices, written

# Terms are runs of digits, letters and all characters beyond ASCII.
TERMS = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

TOP = 10

# How much the length of a document counts, in hundredths, and the scale of an impact.
LENGTH_SHARE, SCALE = 75, 1_000_000_000

# Query texts answered in one pass over the documents; more are answered in further passes.
QUERIES_AT_ONCE = 1_000

# Documents whose posting lists a task holds at once, and the slices in which it reads them.
BLOCK_DOCUMENTS = 2_048
READ_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 1.0)

SLICE_BYTES = 4_000_000


def terms_of(text: str) -> list[bytes]:
    return TERMS.findall(text.encode().lower())


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) with a term: doc_id, length in terms, and counts of the known terms."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch, texts in text_slices(batches, SLICE_BYTES):
            ids, sizes, terms, times, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                if not (found := terms_of(text)):
                    continue
                counts = Counter(map(number, found))
                counts.pop(None, None)
                ids.append(doc_id)
                sizes.append(len(found))
                terms += counts.keys()
                times += counts.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
                     for values, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


class Queries:
    """Which query texts hold each term, and how often; terms are numbered."""

    def __init__(self, texts: list[str]):
        self.vocabulary: dict[bytes, int] = {}
        counts = [Counter(self.vocabulary.setdefault(term, len(self.vocabulary)) for term in terms_of(text)) for text in texts]
        entries = np.array([(term, query, n) for query, own in enumerate(counts) for term, n in own.items()], np.int64).reshape(-1, 3)
        entries = entries[np.argsort(entries[:, 0], kind="stable")]
        self.query, self.times = entries[:, 1], entries[:, 2]
        self.starts = np.searchsorted(entries[:, 0], np.arange(len(self.vocabulary) + 1))
        self.count = len(texts)


class Best:
    """The best documents of each query so far: their scores and ids, best first; places not taken score 0."""

    def __init__(self, queries: int, top: int):
        self.scores = np.zeros((queries, top), np.int64)
        self.ids = np.zeros((queries, top), np.int64)

    def least(self) -> np.ndarray:
        """What a document has to reach to come into each result; it then competes by id."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for q in np.unique(query).tolist():
            own = query == q
            all_scores, all_ids = np.append(self.scores[q], scores[own]), np.append(self.ids[q], ids[own])
            first = np.lexsort((all_ids, -all_scores))[:self.scores.shape[1]]
            self.scores[q], self.ids[q] = all_scores[first], all_ids[first]


def read_lists(queries: Queries, impacts: np.ndarray, terms: np.ndarray, docs: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Reads the posting lists of one block of documents and adds its best documents to ``best``.

    A posting is the impact of a term in a document (by its place in ``ids``).
    """
    order = np.argsort(-impacts, kind="stable")
    impacts, terms, docs = impacts[order], terms[order], docs[order]
    highest = np.zeros(len(queries.vocabulary), np.int64)
    np.maximum.at(highest, terms, impacts)
    by_query = np.repeat(highest, np.diff(queries.starts))
    lower = np.zeros((queries.count, len(ids)), np.int64)
    seen = np.zeros((queries.count, len(ids)), np.int64)
    open_ = np.ones((queries.count, len(ids)), bool)
    at = 0
    for share in READ_SHARES:
        end = math.ceil(len(impacts) * share)
        own, places = terms[at:end], docs[at:end]
        # Documents that no query needs any more are passed over.
        needed = open_.any(axis=0)[places]
        own, places, values = own[needed], places[needed], impacts[at:end][needed]
        sizes = queries.starts[own + 1] - queries.starts[own]
        entry = np.repeat(queries.starts[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        cell = queries.query[entry] * len(ids) + np.repeat(places, sizes)
        np.add.at(lower.reshape(-1), cell, np.repeat(values, sizes) * queries.times[entry])
        np.add.at(seen.reshape(-1), cell, queries.times[entry])
        at = end
        # Every posting not yet read is at most as high as the last one, and as the highest of its list.
        floor = impacts[at - 1] if at < len(impacts) else 0
        rest = np.zeros(queries.count, np.int64)
        np.add.at(rest, queries.query, np.minimum(by_query, floor) * queries.times)
        upper = lower + rest[:, None] - floor * seen
        top = best.scores.shape[1]
        within = np.partition(lower, len(ids) - top, axis=1)[:, -top] if len(ids) > top else np.zeros(queries.count, np.int64)
        open_ &= upper >= np.maximum(best.least(), within)[:, None]
    query, place = np.nonzero(open_)
    best.add(query, ids[place], lower[query, place])


def best_in_blocks(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """(query, doc_id, score): the ``top`` documents of each query among those that a task holds."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = Best(queries.count, top)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                block = batch.slice(start, BLOCK_DOCUMENTS)
                ids, sizes = (block.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                lists = block.column(2)
                docs = np.repeat(np.arange(len(block)), np.diff(lists.offsets.to_numpy()))
                terms, times = lists.flatten().to_numpy(), block.column(3).flatten().to_numpy()
                if not len(terms):
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // total
                impacts = weights[terms] * (SCALE * times // (1000 * times + 8 * length[docs]))
                read_lists(queries, impacts, terms, docs, ids, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
                                         ["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query int, doc_id long, score long")


def answers(documents: DataFrame, texts: list[str], top: int) -> DataFrame:
    """(query, rank, doc_id, score): the best documents for each of the query ``texts``, by its place."""
    queries = Queries(texts)
    counted = written(term_counts(documents, queries.vocabulary), "term-counts")
    size = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # query terms only
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    found = best_in_blocks(counted.where("doc_id IS NOT NULL"), queries, weights, *size, top)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.select("query", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Only documents that score above 0 are ranked, equal scores by ascending
    doc_id. Repeated documents are ranked each for itself, and those without an
    id count for the weights only. A repeated item is answered once. NULL and empty
    texts match nothing. Other columns are ignored.
    """
    spark, out, held = documents.sparkSession, None, []

    def answered() -> DataFrame:
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(held)], items.select(F.lit(0).alias("query"), "item_id").schema)
        return answers(documents, [text for _, text in held], top).join(F.broadcast(ids), "query").select(
            "item_id", "rank", "doc_id", "score")

    for row in items.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        held.append(row)
        if len(held) == QUERIES_AT_ONCE:
            out, held = answered() if out is None else out.unionByName(answered()), []
    if held or out is None:
        out = answered() if out is None else out.unionByName(answered())
    return out


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ten documents are closest to each benchmark item?"""
    return ranked_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
