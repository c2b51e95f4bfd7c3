"""Tables that grow merge by merge."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from .tables import parquet_or_empty

MERGE_ID = "merge_id"

# The rows that were there before the first merge. Merges are numbered by the time or below zero.
BASE_MERGE = 0


def new_merge_id() -> int:
    """The current time in microseconds, which keeps the ids of successive merges increasing."""
    return int(time.time() * 1_000_000)


class MergeTable:
    """What each merge adds to a table, in a partition of its own.

    A merge that is put again replaces its own rows and no others, so a total
    over all merges stays right when one is replayed after a failure.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, partition_by: tuple[str, ...] = ()):
        self.spark, self.folder, self.partition_by = spark, folder.rstrip("/"), partition_by
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields]).add(MERGE_ID, LongType())

    def put(self, rows: DataFrame, merge_id: int | None = None) -> None:
        """Stores ``rows`` as what ``merge_id`` adds; without one, they carry their own ``merge_id``."""
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields[:-1]]
        own = F.col(MERGE_ID) if merge_id is None else F.lit(int(merge_id))
        (rows.select(*columns, own.cast("long").alias(MERGE_ID)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MERGE_ID, *self.partition_by).parquet(self.folder))

    def read(self) -> DataFrame:
        """All rows with their ``merge_id``; none before the first merge."""
        return parquet_or_empty(self.spark, self.folder, self.schema)

    def merges(self) -> list[int]:
        """The merges that added rows, in order: one number for each, from the names of their folders."""
        folders = (re.findall(rf"/{MERGE_ID}=(-?\d+)/", path) for path in self.read().inputFiles())
        return sorted({int(numbers[-1]) for numbers in folders})
