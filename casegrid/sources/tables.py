"""Batch readers of the landed tables in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casegrid.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table: ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None, spread: bool = False) -> DataFrame:
    """Scan one landed Parquet table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    result is a plain relation; callers select and filter afterwards.
    With ``spread`` the rows are first spread over all cores when the scan
    has fewer input splits than that (see ``spread_rows``).
    """
    schema = schema or TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return spread_rows(df) if spread else df


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages saved as one file each, named after their fetch: ``fetch_id`` and ``body``, the text unchanged.

    Files whose name does not start with a number have a null ``fetch_id``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.split(name, r"\.")[0].try_cast("bigint").alias("fetch_id"),
                        F.col("content").cast("string").alias("body"))


def spread_rows(df: DataFrame, most: int | None = None) -> DataFrame:
    """Give CPU-heavy per-row work (JSON and HTML parsing) every core.

    A table stored as a few large files (or one row group) scans as a few
    tasks, and all decoding would run in those tasks. When the scan has
    fewer splits than the session's default parallelism, rows are
    redistributed round-robin first. A large input already has more splits
    than cores, and is returned unchanged, without a shuffle.

    With ``most`` the rows are counted, and spread so that a task gets about
    that many at most. Rows that are kept in memory need this: well-packed
    files grow many times when they are read.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if most:
        wanted = max(wanted, -(-df.count() // most))
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
