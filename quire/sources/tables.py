"""Typed reads of the stored tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Tables are read with their declared schema (no
inference), so only the needed columns are scanned and a missing table reads
as an empty frame of the right type instead of failing the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quire import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; an absent table is empty."""
    schema = schema or schemas.TABLES[name]
    try:
        return spark.read.schema(schema).parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty(spark, schema)
        raise


def read_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read several Parquet datasets of one schema as one frame."""
    if not paths:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*paths)
