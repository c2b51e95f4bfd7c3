"""Sharding: even, stable placement of rows through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its most preferred free slot, until
the table is full. A row is placed by hashing its key to a slot, so a shard
that joins or leaves moves few other rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ..session import fresh_dir
from ..sources.tables import read

# Slots of the lookup table: a prime, and over a hundred times the usual number of shards.
TABLE_SIZE = 65_537


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it.

    A shard prefers slots ``offset, offset + skip, ...`` modulo the prime
    ``size``, which visits each slot once.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, at least one")
    if not is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime, not below the number of shards")
    hashes = [(zlib.crc32(f"offset {s}".encode()), zlib.crc32(f"skip {s}".encode())) for s in shards]
    following = [h % size for h, _ in hashes]
    skips = [h % (size - 1) + 1 for _, h in hashes]
    owner = [-1] * size
    free = size
    while free:
        for shard, skip in enumerate(skips[:free]):
            slot = following[shard]
            while owner[slot] >= 0:
                slot = (slot + skip) % size
            owner[slot] = shard
            following[shard] = (slot + skip) % size
        free -= min(free, len(shards))
    return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled lookup table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(size).select(F.col("id").alias("slot"),
                                    F.get(names, F.get(owners, F.col("id").cast("int")).cast("int")).alias("shard"))


def place(rows: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with their ``slot`` and ``shard``, which replace columns of these names.

    Rows with equal keys share a shard, NULL being a key value like any other;
    name more columns in ``keys`` to spread a frequent value. The lookup table
    is broadcast: it has ``size`` rows, however many rows are placed.
    """
    slots = F.broadcast(slot_table(rows.sparkSession, shards, size))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("slot", "shard")]
    placed = rows.select(*kept, F.pmod(F.xxhash64(*keys), F.lit(size)).alias("slot"))
    return placed.join(slots, "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Writes ``placed`` rows to the new ``folder``, one folder ``shard=<name>`` each.

    Small shards are written as one file; large ones are divided over tasks.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 256, folder: str | None = None) -> DataFrame:
    """Writes all documents by shard and tells, from what was written, which of ``n_shards`` shards holds each."""
    folder = folder or fresh_dir(spark, "shards")
    documents = read(spark, tables_dir, "documents")
    write_shards(place(documents, ["doc_id"], [f"shard-{i:05d}" for i in range(n_shards)]), folder)
    stored = StructType([*documents.schema.fields]).add("slot", "long").add("shard", "string")
    return spark.read.schema(stored).parquet(folder).select("doc_id", "slot", "shard")
