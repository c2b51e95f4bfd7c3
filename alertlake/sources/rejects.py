"""Landing files that failed to load, kept apart from the loaded ones.

Every load writes two tables of its own under the store's folder: an error
record per failed file, and the lines of these files as they were landed, so
that they can be corrected and loaded again. Where a file failed in several
loads, its latest record and lines count. Files that were loaded again are
remembered, with what became of each of their lines.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from ..schemas import LANDING_LINES, REJECTED_FILES, RETRIED_LINES
from ..session import broadcast_if_small
from .merge_table import MergeTable
from .tables import parquet_or_empty

log = logging.getLogger(__name__)

LOAD = "load_id"


class RejectStore:
    """The folder of failed landing files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retried = MergeTable(spark, f"{self.root}/retried", RETRIED_LINES)

    def add(self, failed: DataFrame, lines: DataFrame) -> DataFrame:
        """Stores the ``failed`` files (an error record each) with their ``lines``; returns their paths as stored."""
        load_id = F.lit(int(time.time() * 1_000_000)).cast("long")
        columns = [F.col(f.name) for f in REJECTED_FILES.fields]
        path = f"{self.root}/files"
        failed.select(*columns, load_id.alias(LOAD)).write.mode("append").parquet(path)
        stored = self._stored("files", REJECTED_FILES).where(F.col(LOAD) == load_id).select("file_path")
        if n := stored.count():
            log.warning("%d landing files rejected; see %s", n, path)
            (lines.join(stored, "file_path", "left_semi").select(*LANDING_LINES.fieldNames(), load_id.alias(LOAD))
             .write.mode("append").parquet(f"{self.root}/lines"))
        return stored

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        return parquet_or_empty(self.spark, f"{self.root}/{name}", StructType([*schema.fields]).add(LOAD, "long"))

    def files(self) -> DataFrame:
        """file_path, lines, bad_lines, first_bad_line and reason of each failed file."""
        latest = Window.partitionBy("file_path").orderBy(F.desc(LOAD))
        return (self._stored("files", REJECTED_FILES).withColumn("_n", F.row_number().over(latest))
                .where("_n = 1").drop("_n", LOAD))

    def lines(self) -> DataFrame:
        """The lines of the failed files, as landed."""
        stored = self._stored("lines", LANDING_LINES)
        latest = broadcast_if_small(stored.groupBy("file_path").agg(F.max(LOAD).alias(LOAD)))
        return stored.join(latest, ["file_path", LOAD], "left_semi").drop(LOAD)
