"""Keyed "newest wins", global ranking and ordered scans without hot tasks.

A window partitioned by a handful of keys (a topic partition, one hot
supply item) sends all of that key's rows to one task. These helpers keep
such work distributed: newest-wins is an aggregate with map-side combine,
a global rank is computed per range partition plus a small prefix of
partition sizes, and running scans are split into blocks whose carries
come from a small per-block aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrid.session import shared_dir


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    This is what a keyed table holds after replaying every row as an upsert
    in ``order``. It runs as ``max_by`` in a hash aggregate, so partial
    aggregation collapses repeats before the shuffle, and no group is ever
    sorted or held whole in one task.
    """
    values = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in values]),
                      F.struct(*[F.col(c) for c in order])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
            .select(*df.columns))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds a 1-based position in ``order`` over the whole DataFrame.

    Rows are range-partitioned by the order, numbered inside each range
    partition, and shifted by the total size of the earlier partitions;
    the only global step is a prefix sum over one row per partition.
    ``order`` must be a total order (append a unique key to break ties).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: the bounds come from a sample, and a second run could choose others.
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"))
    return (numbered.join(F.broadcast(starts), "_pid")
            .withColumn(name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_rn")).cast("int"))
            .drop("_pid", "_rn", "_start"))


def blocked_running(df: DataFrame, keys: Sequence[str], block: Column,
                    order: Sequence[str], value: str, how: str,
                    out: str, exclusive: bool = False) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per key in ``order``, computed in blocks.

    ``block`` must be non-decreasing along ``order`` within a key (for
    example the hour of a timestamp that leads the order, or an offset
    divided by a block size). Each block is scanned by its own window
    task; the carry into a block is the running result of all earlier
    blocks of its key, taken from a per-block aggregate that is small.
    With ``exclusive`` the current row is left out of its own result.
    """
    agg = F.sum if how == "sum" else F.max
    staged = df.withColumn("_block", block)
    per_block = (staged.groupBy(*keys, "_block").agg(agg(value).alias("_b"))
                 .withColumn("_carry", agg("_b").over(
                     Window.partitionBy(*keys).orderBy("_block")
                     .rowsBetween(Window.unboundedPreceding, -1)))
                 .drop("_b"))
    frame_end = -1 if exclusive else 0
    inside = Window.partitionBy(*keys, "_block").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    scanned = staged.withColumn("_in", agg(value).over(inside))
    joined = scanned.join(per_block, [*keys, "_block"], "left")
    if how == "sum":
        result = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        result = F.greatest(F.col("_carry"), F.col("_in"))
    return joined.withColumn(out, result).drop("_block", "_carry", "_in")
