"""The raw alert table as an append-only Parquet store.

The store is a base dataset (the stored history) plus an append log: every
merge writes the rows it inserts as its own partition ``merge_id=<n>`` of
the log. Stored rows are never rewritten. A merge that is run again with the
same id replaces only its own partition, so a replayed micro-batch leaves
its rows once. Reading the store is a union of Parquet scans; filters and
column pruning reach all of them.

Many small merges make many small files. :meth:`RawStore.compact` copies the
merges since the last compaction into few large files; readers take those
once a record of the compaction appears, which happens in one step. The files
of the merges stay where they are, for the storage's own retention rules.

An index of the stored ids, in ranges, spares a small merge the scan of all
history: it reads only the ranges that its own ids fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..schemas import RAW_ALERTS
from .merge_table import BASE_MERGE, MERGE_ID, MergeTable, new_merge_id
from .tables import parquet_or_empty

# Spark passes over folders that begin with an underscore when it lists the log.
COMPACTED, IDS = "_compacted", "_ids"
COMPACTION = StructType([StructField("compaction", LongType()), StructField("merges", ArrayType(LongType()))])

# Ids in one range of the index, and the ranges that a merge may name before it reads all of them.
RANGE, ID_RANGE, NAMED_RANGES = "id_range", 1 << 20, 1_000
INDEXED_ID = StructType([StructField("rid", LongType()), StructField(RANGE, LongType())])


class RawStore:
    """Base Parquet path(s) of stored raw alerts and the folder of merge appends."""

    def __init__(self, spark: SparkSession, base: str | list[str] | None, log: str):
        self.spark = spark
        self.base = [base] if isinstance(base, str) else list(base or [])
        self.log = log.rstrip("/")
        self.merged = MergeTable(spark, self.log, RAW_ALERTS)
        self.ids = MergeTable(spark, f"{self.log}/{IDS}", INDEXED_ID, (RANGE,))

    def has_merges(self) -> bool:
        """Whether any merge has stored rows in the log."""
        return not self.merged.read().isEmpty()

    def _compactions(self) -> list:
        """A record of each compaction: its number and the merges it holds."""
        return parquet_or_empty(self.spark, f"{self.log}/{COMPACTED}/records", COMPACTION).collect()

    def _compacted(self, number: int) -> str:
        return f"{self.log}/{COMPACTED}/rows-{number}"

    def parts(self) -> list[tuple[str, str]]:
        """The folders of merged rows, each with the condition under which its rows count."""
        done = self._compactions()
        settled = ", ".join(str(merge) for record in done for merge in record.merges)
        return [(self._compacted(record.compaction), "true") for record in done] + [
            (self.log, f"{MERGE_ID} NOT IN ({settled})" if settled else "true")]

    def merges(self) -> DataFrame:
        """Every merged row with its ``merge_id``."""
        out = None
        for folder, counts in self.parts():
            rows = parquet_or_empty(self.spark, folder, self.merged.schema).where(counts)
            out = rows if out is None else out.unionByName(rows)
        return out

    def before_merges(self) -> DataFrame:
        """The rows of the base dataset."""
        if not self.base:
            return self.spark.createDataFrame([], RAW_ALERTS)
        return self.spark.read.schema(RAW_ALERTS).parquet(*self.base).select(*RAW_ALERTS.fieldNames())

    def read(self, exclude_merge: int | None = None) -> DataFrame:
        """Every stored row (the nine raw columns); ``exclude_merge`` leaves one merge out."""
        merged = self.merges()
        if exclude_merge is not None:
            merged = merged.where(F.col(MERGE_ID) != F.lit(exclude_merge))
        merged = merged.drop(MERGE_ID)
        return self.before_merges().unionByName(merged) if self.base else merged

    def numbered(self, leave_out: list[int]) -> DataFrame:
        """The rows of all merges but some, with their ``merge_id``; those of the base have ``BASE_MERGE``."""
        rows = self.merges().where(~F.col(MERGE_ID).isin(leave_out))
        if BASE_MERGE in leave_out:
            return rows
        return rows.unionByName(self.before_merges().withColumn(MERGE_ID, F.lit(BASE_MERGE).cast("long")))

    def read_merge(self, merge_id: int) -> DataFrame:
        """The rows that one merge inserted."""
        return self.merges().where(F.col(MERGE_ID) == F.lit(merge_id)).drop(MERGE_ID)

    def append(self, rows: DataFrame, merge_id: int | None = None) -> int:
        """Writes ``rows`` (the nine raw columns) as merge ``merge_id`` and returns the id.

        Without an id, the merge is numbered by the current time in
        microseconds, which keeps ids of successive merges increasing. Once a
        merge has been compacted it is settled: running it again changes nothing.
        """
        mid = new_merge_id() if merge_id is None else int(merge_id)
        self.merged.put(rows, mid)
        return mid

    def append_each(self, rows: DataFrame) -> None:
        """Writes the rows of several merges, told apart by their ``merge_id``, each as a merge of its own."""
        self.merged.put(rows.repartition(MERGE_ID))

    def compact(self) -> int:
        """Copies the merges since the last compaction into few large files; returns how many there were.

        A compaction that stops halfway leaves no record, so readers keep to
        the files they had. Merges that arrive meanwhile wait for the next one.
        """
        settled = {merge for record in self._compactions() for merge in record.merges}
        fresh = [merge for merge in self.merged.merges() if merge not in settled]
        if fresh:
            number = new_merge_id()
            rows = self.merged.read().where(F.col(MERGE_ID).isin(fresh))
            rows.hint("rebalance").write.parquet(self._compacted(number))
            record = self.spark.createDataFrame([(number, fresh)], COMPACTION)
            record.coalesce(1).write.mode("append").parquet(f"{self.log}/{COMPACTED}/records")
        return len(fresh)

    def index_ids(self) -> None:
        """Brings the index up to date with the merges (and the base) that it lacks."""
        self._index(self.numbered(leave_out=self.ids.merges()).select("rid", MERGE_ID))

    def index_merge(self, merge_id: int) -> None:
        """Adds the ids of one merge to the index."""
        self._index(self.read_merge(merge_id).select("rid", F.lit(merge_id).alias(MERGE_ID)))

    def _index(self, rows: DataFrame) -> None:
        found = rows.where("rid IS NOT NULL").distinct().withColumn(RANGE, id_range())
        self.ids.put(found.repartition(MERGE_ID, RANGE))

    def ids_near(self, batch: DataFrame, exclude_merge: int | None = None) -> DataFrame:
        """The indexed ids (rid) in the ranges that the ids of ``batch`` fall in.

        Only the folders of these ranges are read. Feed ids grow with time, so
        a batch of recent alerts names few ranges, however long the history.
        """
        ranges = [r[0] for r in batch.where("rid IS NOT NULL").select(id_range()).distinct().limit(NAMED_RANGES + 1).collect()]
        ids = self.ids.read()
        if len(ranges) <= NAMED_RANGES:
            ids = ids.where(F.col(RANGE).isin(ranges))
        if exclude_merge is not None:
            ids = ids.where(F.col(MERGE_ID) != F.lit(exclude_merge))
        return ids.select("rid")


def id_range():
    return F.floor(F.col("rid") / ID_RANGE).alias(RANGE)
