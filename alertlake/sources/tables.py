"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import spread


def read(spark: SparkSession, tables_dir: str, name: str, parse_heavy: bool = False) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    ``parse_heavy`` marks tables whose rows are parsed at length (JSON lines,
    payloads, web pages, clock texts): when their scan splits into fewer
    partitions than the cluster has cores, the rows are spread first.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if parse_heavy else df


def parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet data at ``path`` read as ``schema``, or no rows where nothing was written yet.

    Because of the limit, Spark knows beforehand that there are no rows, and plans no tasks and joins for them.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)
