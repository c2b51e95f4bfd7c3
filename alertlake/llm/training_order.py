"""Training-order token files: shuffled sequences in binary shards of fixed stride.

Documents are tokenized and cut into sequences of one length. A keyed Feistel
permutation gives every sequence its place in the training order, and each
range of places is written as one shard, whose records all have the same size.
A trainer reads shards front to back and can resume at any record.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import fresh_dir
from ..sources.tables import read
from .byte_tokens import mixed, slices, word_tokenizer
from .tables import written

# Numbers reserved for the sequences: so many for each input partition. Beyond them the job fails.
PARTITIONS = 1 << 24
PER_PARTITION = 1 << 36

TOKEN = np.dtype("<u2")


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A one-to-one map of ``0 .. size - 1`` onto itself, chosen by ``key``.

    A Feistel network permutes the next power of four; numbers that land
    beyond ``size`` are sent on until they fall within it.
    """
    if len(numbers) and not 0 <= int(np.min(numbers)) <= int(np.max(numbers)) < size:
        raise ValueError(f"numbers to permute must lie in 0 .. {size - 1}")
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(2 * key + 1))
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def sequences(documents: DataFrame, tokenizer: str, end_of_text: int, length: int, key: int,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sequences of ``length`` tokens with their place in the training order.

    Returns place, tokens (little-endian unsigned 16-bit ids), n_tokens (below
    ``length`` only where a partition ends; the rest is padding) and doc_ids
    (whose tokens it holds). Each document is closed by ``end_of_text``. NULL and
    empty texts are that token alone; repeated rows and NULL ids are kept, an
    empty table gives no sequence, and other columns are ignored.
    """
    if end_of_text > np.iinfo(TOKEN).max:
        raise ValueError("ids beyond 65,535 do not fit the token files")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer, end_of_text).encode
        number = TaskContext.get().partitionId() * PER_PARTITION
        rest, docs, starts = np.zeros(0, TOKEN), [], np.zeros(0, np.int64)

        def rows(tokens: np.ndarray, count: int) -> pa.RecordBatch:
            nonlocal number
            if number % PER_PARTITION + count > PER_PARTITION:
                raise ValueError("a partition holds more sequences than there are numbers for it")
            places = permute(np.arange(number, number + count), PARTITIONS * PER_PARTITION, key)
            number += count
            padded = np.full(count * length, end_of_text, TOKEN)
            padded[:len(tokens)] = tokens
            sizes = np.minimum(length, len(tokens) - np.arange(count) * length)
            first = np.searchsorted(starts, np.arange(count) * length, "right") - 1
            last = np.searchsorted(starts, np.arange(count) * length + sizes, "left")
            raw = padded.tobytes()
            step = length * TOKEN.itemsize
            return pa.RecordBatch.from_arrays([
                pa.array(places), pa.array([raw[i:i + step] for i in range(0, len(raw), step)], pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.array([docs[a:b] for a, b in zip(first, last)], pa.list_(pa.int64()))],
                ["place", "tokens", "n_tokens", "doc_ids"])

        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids, at = encode(batch.column(1).slice(first, last - first))
                new = np.insert(ids.astype(TOKEN), at[1:], end_of_text)
                starts = np.append(starts, at[:-1] + np.arange(last - first) + len(rest))
                docs = docs + batch.column(0).slice(first, last - first).to_pylist()
                tokens = np.append(rest, new)
                count = len(tokens) // length
                if count:
                    yield rows(tokens[:count * length], count)
                rest = tokens[count * length:]
                used = np.searchsorted(starts, count * length, "right") - 1 if len(rest) else len(docs)
                docs, starts = docs[used:], np.maximum(starts[used:] - count * length, 0)
        if len(rest):
            yield rows(rest, 1)

    ids = documents.select(F.col(id_column).cast("long"), F.col(text_column))
    return ids.mapInArrow(run, "place long, tokens binary, n_tokens long, doc_ids array<long>")


def shard_file(folder: str, shard: int) -> str:
    return posixpath.join(folder, f"shard-{shard:06d}.bin")


def write_shards(ordered: DataFrame, folder: str, n_shards: int) -> DataFrame:
    """Writes ``sequences`` as ``n_shards`` files in ``folder``, in training order.

    A shard takes an equal range of places, and its records stand in order of
    place. The returned index has a row per sequence: slot (its number in the
    whole order, without gaps), shard, record (its number in the shard),
    n_tokens and doc_ids. A task that is run again writes the same file again,
    and a file appears under its name only when it is complete.
    """
    width = PARTITIONS * PER_PARTITION // n_shards + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, record = shard_file(root, TaskContext.get().partitionId()), 0
        unfinished = f"{name}.{TaskContext.get().taskAttemptId()}"
        with store.open_output_stream(unfinished) as out:
            for batch in batches:
                for tokens in batch.column("tokens"):
                    out.write(tokens.as_buffer())
                records = pa.array(range(record, record + len(batch)), pa.int64())
                record += len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("shard"), records, batch.column("n_tokens"), batch.column("doc_ids")],
                    ["shard", "record", "n_tokens", "doc_ids"])
        store.move(unfinished, name)

    placed = (ordered.withColumn("shard", F.expr(f"CAST(place DIV {width} AS INT)"))
              .repartitionById(n_shards, F.col("shard")).sortWithinPartitions("place"))
    index = written(placed.mapInArrow(run, "shard int, record long, n_tokens long, doc_ids array<long>"), "index")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = index.groupBy("shard").count().select(
        "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return index.join(F.broadcast(firsts), "shard").select(
        (F.col("first") + F.col("record")).alias("slot"), "shard", "record", "n_tokens", "doc_ids")


def read_records(folder: str, shard: int, first: int, count: int, length: int) -> np.ndarray:
    """``count`` records of a shard from number ``first`` on, one row of ids each."""
    store, root = fs.FileSystem.from_uri(folder)
    step = length * TOKEN.itemsize
    with store.open_input_file(shard_file(root, shard)) as file:
        data = file.read_at(count * step, first * step)
    return np.frombuffer(data, TOKEN).reshape(-1, length)


def training_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                   length: int = 1024, key: int = 20_270_108) -> DataFrame:
    """Writes all documents as training-ordered token files and returns their index.

    The files go to a new folder under the cluster's shared folder, one per
    shuffle partition.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ordered = sequences(read(spark, tables_dir, "documents"), tokenizer, 50_256, length, key)
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_shards(ordered, fresh_dir(spark, "token-files"), n_shards)
