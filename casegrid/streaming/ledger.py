"""Exactly-once bookkeeping for stream jobs whose results are sums.

Sums cannot absorb a replayed or duplicated message the way newest-wins
tables can, so these jobs store which offsets they have applied, as ranges
per topic partition. A message inside a stored range is a copy or a replay
and is skipped; one that merely arrives late lies in a gap and counts.
Ranges grow together as gaps fill, so a topic read in order keeps one row
per million offsets.

Results and ranges are kept in parts (a month, a billion offsets) of two
slots each. A batch reads the newest version older than itself of the
parts it touches and writes the other slot, so a replayed batch starts
from the same rows and writes the same result, and no third copy is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from casegrid.sinks.upsert import read_stored

#: Offsets that are compared in one group, and blocks of them in one stored part.
BLOCK = 1_000_000
BLOCKS_PER_PART = 1000

RANGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("groupid", StringType()),
    StructField("block", LongType()),
    StructField("first_offset", LongType()),
    StructField("next_offset", LongType()),
])
PART = "_part"


def trigger_options(trigger: dict | None) -> dict:
    """``trigger`` keyword arguments; default: drain what is available, then stop."""
    return trigger if trigger else {"availableNow": True}


def totals(keys: list[str], sums: list[str]) -> Callable[[DataFrame], DataFrame]:
    """How stored totals and a batch's totals become one: sums per key."""
    return lambda both: both.groupBy(PART, *keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums])


def _stored_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("_v", LongType()),
                                             StructField(PART, LongType()),
                                             StructField("_slot", IntegerType())])


def _newest(stored: DataFrame) -> DataFrame:
    """The rows of each part's newest version."""
    return stored.join(stored.groupBy(PART).agg(F.max("_v").alias("_v")), [PART, "_v"], "left_semi")


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a table kept in parts; no rows when it does not exist yet."""
    stored = read_stored(spark, path, _stored_schema(schema))
    return _newest(stored).select(*schema.names)


def read_before(spark: SparkSession, path: str, schema: StructType, batch_id: int,
                touched: DataFrame) -> DataFrame:
    """What earlier batches left in the ``touched`` parts, with the part and slot of each row."""
    # One value per folder of the table, which lets Spark skip all other folders.
    parts = [part for (part,) in touched.select(PART).distinct().collect()]
    return _newest(read_stored(spark, path, _stored_schema(schema)).where(F.col(PART).isin(parts) & (F.col("_v") < batch_id)))


def merge_parts(spark: SparkSession, delta: DataFrame, path: str, schema: StructType,
                batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a batch's rows, which name their part, into the stored rows of the same parts."""
    before = read_before(spark, path, schema, batch_id, delta)
    slots = before.groupBy(PART).agg((1 - F.max("_slot")).alias("_slot"))
    merged = merge(before.select(PART, *schema.names).unionByName(delta.select(PART, *schema.names)))
    (merged.join(slots, PART, "left")
     .select(*schema.names, F.lit(batch_id).cast("bigint").alias("_v"), PART,
             F.coalesce("_slot", F.lit(0)).alias("_slot"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART, "_slot").parquet(path))


def with_block(messages: DataFrame) -> DataFrame:
    """Adds the block of each message's offset and the part that the block is stored in."""
    block = F.floor(F.col("offset") / F.lit(BLOCK))
    return (messages.withColumn("block", block)
            .withColumn(PART, F.coalesce(F.floor(block / F.lit(BLOCKS_PER_PART)), F.lit(0))))


def fresh_messages(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Distinct messages of the batch that no earlier batch has applied.

    Messages and the stored ranges of their blocks are sorted together by offset; a message is
    old when a range that starts at or before it ends after it. A group is one block of one topic
    partition, so its size is bounded.
    """
    messages = with_block(batch).withColumn("_next", F.lit(None).cast("bigint"))
    applied = read_before(spark, path, RANGES, batch_id, messages).select(
        "topic", "partition", "block", F.col("first_offset").alias("offset"),
        F.col("next_offset").alias("_next"))
    order = (Window.partitionBy("topic", "partition", "block")
             .orderBy("offset", F.col("_next").desc_nulls_last()))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag(F.struct("offset", F.col("_next").isNull().alias("message"))).over(order)
    marked = (messages.unionByName(applied, allowMissingColumns=True)
              .withColumn("_end", F.max("_next").over(so_far)).withColumn("_previous", previous))
    copy = (F.col("_previous").isNotNull() & F.col("_previous.message")
            & F.col("_previous.offset").eqNullSafe(F.col("offset")))
    old = F.coalesce(F.col("offset") < F.col("_end"), F.lit(False))
    return marked.where(F.col("_next").isNull() & ~old & ~copy).select(*batch.columns)


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap become one."""
    order = (Window.partitionBy(PART, "topic", "partition", "groupid", "block")
             .orderBy("first_offset", "next_offset"))
    reached = F.max("next_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > F.col("_reached"), F.lit(True)).cast("int")
    number = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.withColumn("_reached", reached).withColumn("_starts", starts)
            .withColumn("_number", number)
            .groupBy(PART, "topic", "partition", "groupid", "block", "_number")
            .agg(F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset"))
            .drop("_number"))


def record_applied(spark: SparkSession, fresh: DataFrame, path: str, batch_id: int,
                   group: str) -> None:
    """Store the offsets of a batch's fresh messages as applied by ``group``."""
    ranges = with_block(fresh).select(
        PART, "topic", "partition", F.lit(group).alias("groupid"), "block",
        F.col("offset").alias("first_offset"), (F.col("offset") + 1).alias("next_offset"))
    merge_parts(spark, ranges, path, RANGES, batch_id, _joined_ranges)


def next_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The next offset per topic, partition and group, as a consumer would commit it."""
    return (read_parts(spark, path, RANGES).groupBy("topic", "partition", "groupid")
            .agg(F.max("next_offset").alias("offset")))


def read_stored_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All ``batch_id=<n>`` partitions of an append-per-batch table."""
    with_batch = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    return read_stored(spark, path, with_batch).select(*[f.name for f in schema.fields])
