"""The export job: a consumer group takes up the movement topic where it stopped.

A run starts at the group's stored positions and keeps them in its store, so that a restart starts
there too, whatever was committed since. The ledger of ``casegrid.streaming.ledger`` exports every
message once, and each batch that read something commits the group's new positions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from casegrid.operators import supplies as P
from casegrid.operators.offsets import PARTITION_KEY, offset_ranges
from casegrid.session import shared_dir
from casegrid.sinks.upsert import read_stored
from casegrid.sources.topics import starting_offsets
from casegrid.streaming.ledger import (RANGES, fresh_messages, next_offsets, read_parts,
                                       read_stored_batches, record_applied, trigger_options)

POSITIONS = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                        StructField("groupid", StringType()), StructField("offset", LongType())])
COMMITS = StructType([*POSITIONS.fields, StructField("committed_at", TimestampType())])
EXPORTED = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                       StructField("offset", LongType()), StructField("ts", TimestampType()),
                       StructField("name", StringType()), StructField("from", StringType()),
                       StructField("num", LongType())])


def _paths(root: str) -> dict:
    return {name: os.path.join(root, name)
            for name in ("start", "exported", "movement_rejects", "applied", "commits")}


def first_positions(spark: SparkSession, feed: DataFrame, stored: DataFrame, root: str, group: str) -> dict:
    """Where the run in ``root`` starts, as ``starting_offsets`` gives it.

    The first call decides and stores it: the group's position in ``stored`` or, for a partition
    without one, the end of what ``feed`` holds by now. Later calls return the same.
    """
    path = _paths(root)["start"]
    known = read_stored(spark, path, POSITIONS)
    if known.isEmpty():
        ends = offset_ranges(feed).select(*PARTITION_KEY, F.col("next_offset").alias("_end"))
        own = stored.where(F.col("groupid") == group).select(*PARTITION_KEY, "offset")
        (ends.join(own, PARTITION_KEY, "full")
         .select(*PARTITION_KEY, F.lit(group).alias("groupid"), F.coalesce("offset", "_end").alias("offset"))
         .write.mode("overwrite").parquet(path))
        known = read_stored(spark, path, POSITIONS)
    return starting_offsets(known, group)


def export_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, group: str) -> None:
    """Export one micro-batch's accepted movements and commit how far the group has come.

    A batch without new messages writes nothing. Every output has a folder per batch, which a
    repeated batch writes again.
    """
    shared_dir(spark)
    paths = _paths(root)
    fresh = fresh_messages(spark, P.decode_movement_messages(batch), paths["applied"], batch_id).persist()
    if not fresh.isEmpty():
        outputs = {"exported": fresh.where(F.col("reason").isNull()).select(*EXPORTED.names),
                   "movement_rejects": fresh.where(F.col("reason").isNotNull()).select(*PARTITION_KEY, "offset", "reason")}
        for name, rows in outputs.items():
            rows.write.mode("overwrite").parquet(os.path.join(paths[name], f"batch_id={batch_id}"))
        record_applied(spark, fresh, paths["applied"], batch_id, group)
        (next_offsets(spark, paths["applied"]).withColumn("committed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(os.path.join(paths["commits"], f"batch_id={batch_id}")))
    fresh.unpersist()


def start_export_job(spark: SparkSession, movements: DataFrame, root: str, checkpoint: str,
                     group: str = "audit-export", trigger: dict | None = None) -> StreamingQuery:
    """Start the export on a stream of movement messages that begins at ``first_positions``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        export_batch(batch.sparkSession, batch, batch_id, root, group)

    return (movements.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_exported(spark: SparkSession, root: str) -> DataFrame:
    """The movements that the run has exported."""
    return read_stored_batches(spark, _paths(root)["exported"], EXPORTED)


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    """The positions that the run has committed, in the form of a commit log."""
    return read_stored_batches(spark, _paths(root)["commits"], COMMITS)


def export_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition that the run has read from: where it began and stopped, and its messages.

    ``messages`` counts all that were read, ``exported`` the accepted ones. A partition that did
    not exist when the run began starts at its first message.
    """
    paths = _paths(root)
    read = (read_parts(spark, paths["applied"], RANGES).groupBy(*PARTITION_KEY)
            .agg(F.min("first_offset").alias("_first"), F.max("next_offset").alias("next_offset"),
                 F.sum(F.col("next_offset") - F.col("first_offset")).cast("bigint").alias("messages")))
    exported = read_exported(spark, root).groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("exported"))
    start = read_stored(spark, paths["start"], POSITIONS).select(*PARTITION_KEY, "offset")
    return (read.join(start, PARTITION_KEY, "left").join(exported, PARTITION_KEY, "left")
            .select(*PARTITION_KEY, F.coalesce("offset", "_first").alias("start_offset"), "next_offset", "messages",
                    F.coalesce("exported", F.lit(0).cast("bigint")).alias("exported")))
