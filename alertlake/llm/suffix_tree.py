"""Language-model scores from a probabilistic suffix tree over bytes.

A text is a row of words, each closed by a space, and an end mark. The tree
holds contexts of up to seven bytes. A context stays when it is frequent enough
and what follows it differs from what follows its shorter form, or when a
longer one that ends with it stays. A byte is scored in the longest context
that stayed, smoothed by the shorter ones: the more kinds of bytes follow a
context, the more these count.

Contexts reach back to the space before the word. For its first three bytes
they go on to the last two bytes of the word before. So a text adds up the
heads of its words, each spelt once for each such ending, and the rest of each
distinct word. All bytes that may follow a context share a probability of 1,
and so do all texts together. The tree is never in one place: contexts with the
same two last bytes meet in one task, with all windows of text that end in them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read
from .tables import written
from .terms import count_terms, most_frequent, sum_over_terms

DEPTH = 7

# How often a context occurs at least, and how much it saves over its shorter form (in nats).
LEAST_COUNT = 4
LEAST_GAIN = 4.0

# Windows that every task knows, and those whose contexts are compared at a time.
FREQUENT_WINDOWS = 1_000_000
HELD_WINDOWS = 500_000

END = b"\n"

# The bytes of a word that depend on the word before it, and what stands before the first word.
HEAD = 3
START = b"\0" + END + b" "
BEFORE = b"\0" * DEPTH


def words(text: str) -> list[bytes]:
    """Words with A to Z in lower case, and the end of the text."""
    return [*text.encode().lower().split(), END]


def words_and_heads(text: str) -> list[bytes]:
    """The words of a text and, for each, its first bytes after the last two of the word before it and the space.

    The space that closes a short word is part of its head. Only heads hold spaces.
    """
    found = words(text)
    row = START + b" ".join(found)
    spaces = np.flatnonzero(np.frombuffer(row, np.uint8) == 32)
    ends = np.minimum(spaces + 1 + HEAD, np.append(spaces[1:] + 1, len(row)))
    return found + [row[at:end] for at, end in zip((spaces - 2).tolist(), ends.tolist())]


def windows(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte that the ``terms`` stand for with the seven before it, and how many each term has.

    A head stands for its bytes of the word, a word for its later ones and the
    space that closes it. The byte itself is in the lowest eight bits, that
    before it in the highest.
    """
    rows = [term if b" " in term else b" " + term + b" " for term in terms]
    first = np.fromiter((3 if b" " in term else 1 + HEAD for term in terms), np.int64, len(terms))
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    data = np.frombuffer(BEFORE + BEFORE.join(rows), np.uint8).astype(np.uint64)
    begins = np.cumsum(sizes + DEPTH) - sizes
    counts = np.maximum(sizes - first, 0)
    own = np.repeat(begins + first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    out = data[own]
    for back in range(1, DEPTH + 1):
        out |= data[own - back] << np.uint64(8 * (DEPTH + 1 - back))
    return out.view(np.int64), counts


def count_windows(counts: DataFrame) -> DataFrame:
    """(window, n, terms) for ``counts`` (term, n): how often each window occurs, and in how many distinct terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = windows(batch.column(0).to_pylist())
            codes, distinct = pd.factorize(found)
            n = np.bincount(codes, np.repeat(batch.column(1).to_numpy(), sizes), len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n.astype(np.int64)), pa.array(np.bincount(codes))],
                                             ["window", "n", "terms"])

    return (counts.select("term", "n").mapInArrow(run, "window long, n long, terms long")
            .groupBy("window").agg(F.sum("n").alias("n"), F.sum("terms").alias("terms")))


def smoothed(n: np.ndarray, total: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The probability of a byte that follows a context ``n`` times of ``total``, given that in the shorter one."""
    return (n + kinds * shorter) / np.maximum(total + kinds, 1)


def shallow(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and the one after it, the smoothed probability of the second and its plain share."""
    pairs = counted.groupBy(F.shiftrightunsigned("window", 56).alias("before"), F.col("window").bitwiseAND(255).alias("byte")).agg(
        F.sum("n").alias("n"))
    n = np.zeros((256, 256))
    for before, byte, count in pairs.collect():  # 65,536 rows at most
        n[before, byte] = count
    alone, total = n.sum(axis=0), n.sum(axis=1, keepdims=True)
    root = smoothed(alone, alone.sum(), (alone > 0).sum(), np.full(256, 1 / 256)) if alone.any() else np.full(256, 1 / 256)
    kinds = (n > 0).sum(axis=1, keepdims=True)
    return np.where(total > 0, smoothed(n, total, kinds, root), root), n / np.maximum(total, 1)


def probabilities(window: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The probability of the last byte of each window in the longest context that stays.

    ``window`` is sorted, and holds all windows of the contexts of two bytes
    that occur in it; ``top`` is what :func:`shallow` returns.
    """
    window = window.view(np.uint64)
    byte, before = (window & np.uint64(255)).astype(np.int64), (window >> np.uint64(56)).astype(np.int64)
    p, share = (table[before, byte] for table in top)
    levels = []
    for depth in range(2, DEPTH + 1):
        context = window >> np.uint64(8 * (DEPTH + 1 - depth))
        group = np.cumsum(np.append(False, context[1:] != context[:-1]))
        codes, keys = pd.factorize(group << 8 | byte)
        follows, owner = np.bincount(codes, n, len(keys)), keys >> 8
        total, kinds = np.bincount(owner, follows), np.bincount(owner, follows > 0)
        shorter, own = np.empty(len(keys)), follows / np.maximum(total, 1)[owner]
        shorter[codes] = share
        seen = follows > 0
        gain = np.bincount(owner[seen], follows[seen] * np.log(own[seen] / shorter[seen]), len(total))
        levels.append((group, follows[codes], total, kinds, (total >= LEAST_COUNT) & (gain >= LEAST_GAIN)))
        share = own[codes]
    stays = np.zeros(len(window), bool)
    kept = []
    for group, _, total, _, differs in reversed(levels):
        stays = (differs | (np.bincount(group, stays, len(total)) > 0))[group]
        kept.append(stays)
    for (group, follows, total, kinds, _), stays in zip(levels, reversed(kept)):
        p = np.where(stays, smoothed(follows, total[group], kinds[group], p), p)
    return p


def score_windows(counted: DataFrame) -> DataFrame:
    """``counted`` windows (window, n, terms) with ``score``: the log10 probability of their last byte."""
    top = counted.sparkSession.sparkContext.broadcast(shallow(counted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def scored(rows: pa.Table) -> pa.RecordBatch:
            p = probabilities(rows.column("window").to_numpy(), rows.column("n").to_numpy(), top.value)
            return rows.append_column("score", pa.array(np.log10(p))).combine_chunks().to_batches()[0]

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= HELD_WINDOWS:
                rows = pa.Table.from_batches(held)
                pair = rows.column("window").to_numpy() >> 48
                whole = int(np.searchsorted(pair, pair[-1]))  # the last pair of bytes may go on in the next batch
                if whole:
                    yield scored(rows.slice(0, whole))
                held, size = rows.slice(whole).to_batches(), len(rows) - whole
        if size:
            yield scored(pa.Table.from_batches(held))

    return (counted.repartition(F.shiftright("window", 48)).sortWithinPartitions("window")
            .mapInArrow(run, "window long, n long, terms long, score double"))


def spell(counts: DataFrame, scored: DataFrame) -> DataFrame:
    """``counts`` (term, n) with ``score``: the log10 probability of each word, the sum over its windows."""
    common = most_frequent(scored, ["window", "score"], FREQUENT_WINDOWS, by="terms").sort_by("window")
    shared = counts.sparkSession.sparkContext.broadcast((common.column("window").to_numpy(), common.column("score").to_numpy()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            found, sizes = windows(batch.column(0).to_pylist())
            word = np.repeat(np.arange(len(batch)), sizes)
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            hit = known[at] == found if len(known) else np.zeros(len(found), bool)
            ends = np.append(0, np.cumsum(np.bincount(word[~hit], minlength=len(batch))))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(batch)), pa.int64()), *batch.columns,
                pa.array(np.bincount(word[hit], scores[at[hit]], len(batch)), pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[~hit]))], ["row", "term", "n", "score", "rest"])
            row += len(batch)

    spelt = written(counts.select("term", "n").mapInArrow(run, "row long, term binary, n long, score double, rest array<long>"), "spelt")
    rare = (spelt.select("row", F.explode("rest").alias("window")).join(scored.select("window", F.col("score").alias("more")), "window")
            .groupBy("row").agg(F.sum("more").alias("more")))
    return spelt.join(rare, "row", "left").select("term", "n", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def score_documents(documents: DataFrame, learnt: Column) -> DataFrame:
    """Scores ``documents`` (doc_id, text) by a model of those for which ``learnt`` holds.

    Returns a row per input row: doc_id, n_tokens (words and the end),
    n_known (of them in the learnt texts), train_tokens, base_score (log10
    probability by single words with add-one smoothing) and score (that by the
    suffix tree). NULL texts count as empty: only their end is scored. Where
    nothing is learnt every byte is equally likely. Repeated rows are learnt and
    scored each for itself; other columns are ignored.
    """
    rows = documents.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    counts = written(count_terms(rows, words_and_heads, "learnt"), "words")
    is_word = F.instr(F.col("term").cast("string"), " ") == 0
    n, distinct = counts.where(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scored = written(score_windows(written(count_windows(counts), "windows")), "scored-windows")
    of_word = lambda value: F.when(is_word, value).otherwise(0.0)
    weights = written(spell(counts, scored).select(
        "term", "n", "score", of_word(F.log10(F.col("n") + 1) - float(np.log10(n + distinct + 1))).alias("base_score"),
        of_word((F.col("n") > 0).cast("double")).alias("n_known")), "word-scores")
    sums = sum_over_terms(rows, words_and_heads, weights, ["n_known", "base_score", "score"])
    n_tokens = (F.col("n_terms") / 2).cast("long")  # each word has one head
    return sums.select("doc_id", n_tokens.alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
                       F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """How likely is each document by a model of the others?

    The model learns from the documents whose id does not fall in fold
    ``held_out`` of ``folds``.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    scored = score_documents(read(spark, tables_dir, "documents"), fold != held_out)
    return scored.select("doc_id", (fold == held_out).alias("held_out"), *scored.columns[1:])
