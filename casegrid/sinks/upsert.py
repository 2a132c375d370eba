"""Keyed upserts into Parquet tables without a table format.

A table is a folder of Parquet files partitioned by one column. An upsert
rewrites only the partitions its rows touch: the stored rows of those
partitions and the new rows are merged, the merge is checkpointed (so the
write never reads the files it replaces), and the partitions are replaced
with dynamic partition overwrite. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casegrid.functions.ordering import latest_by_key
from casegrid.session import shared_dir


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table with its schema, or an empty DataFrame when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            # Always false, so that Spark leaves the empty table out of its plans.
            return spark.createDataFrame([], schema).where(F.lit(False))
        raise


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           partition: str, order: Sequence[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by ``keys``.

    With ``order`` the row with the greatest order wins (stored or new), so
    replaying the same updates changes nothing; without it new rows replace
    stored ones. ``partition`` must be a function of the key. Returns the
    merged rows of the touched partitions.
    """
    shared_dir(spark)
    # One value per folder of the table, which lets Spark skip all other folders.
    touched = [value for (value,) in updates.select(partition).distinct().collect()]
    stored = read_stored(spark, path, updates.schema).select(*updates.columns).where(F.col(partition).isin(touched))
    if order:
        merged = latest_by_key(stored.unionByName(updates), list(keys), list(order))
    else:
        kept = stored.join(updates.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(updates)
    merged = merged.checkpoint(eager=True)
    replace_partitions(merged, path, partition)
    return merged


def publish_partitions(spark: SparkSession, rows: DataFrame, path: str, partition: str,
                       touched: DataFrame | None = None) -> None:
    """Replace whole partitions with freshly computed rows (results of touched keys).

    ``rows`` must not be computed from the table at ``path`` itself. Partitions that ``touched``
    names and ``rows`` has no row for are emptied; their values must be plain names such as months.
    """
    emptied = []
    if touched is not None:
        # Asked before the write: a new table has nothing to empty, and Spark then reads nothing for it.
        stored = read_stored(spark, path, rows.schema)
        emptied = (stored.select(partition).distinct().join(touched, partition, "left_semi")
                   .join(rows, partition, "left_anti").collect())
    replace_partitions(rows, path, partition)
    for (value,) in emptied:
        (rows.where(F.lit(False)).drop(partition).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(f"{path}/{partition}={value}"))


def upsert_jdbc(updates: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict | None = None) -> None:
    """Upsert into a JDBC table: reduce to one row per key, stage it, then merge.

    The staging table is written by Spark's JDBC writer in batches. The
    set-based merge of the staging table into ``table`` runs as one
    statement on the database, issued with the JDBC driver from the
    driver process; the statement is ANSI ``MERGE``.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    one_per_key = updates.dropDuplicates(list(keys))
    one_per_key.write.mode("overwrite").jdbc(url, staging, properties=props)
    cols = one_per_key.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    values = ", ".join(f"s.{c}" for c in cols)
    statement = (f"MERGE INTO {table} t USING {staging} s ON {on} "
                 f"WHEN MATCHED THEN UPDATE SET {sets} "
                 f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})")
    jvm = updates.sparkSession.sparkContext._jvm
    connection = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()
