"""Session helpers: the shared work folder, listings of many files and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from .config import BROADCAST_ROW_LIMIT

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Only a local session may run without the setting: it then gets a fresh
    folder, registered as its checkpoint directory so later calls agree. On
    a cluster a missing setting is an error, since every executor must see
    what the jobs write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="alertlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark lists many folders in a few tasks per core.

    By default each folder, up to 10,000 of them, is listed by a task of its
    own, and starting the task takes far longer than listing a small folder.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small.

    Beyond the bound the frame is returned as is and the join shuffles both
    sides (adaptive execution may still convert it at run time).
    """
    return F.broadcast(df) if bounded(df, max_rows) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over ``min_partitions`` tasks (the default parallelism) if it has at most half as many.

    A scan of a few large row groups yields few partitions, which would leave
    per-row parsing to a handful of tasks. Such input is redistributed round
    robin, one shuffle of the rows; input that already splits well, as large
    tables do, is returned as is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if 2 * df.rdd.getNumPartitions() <= target else df
