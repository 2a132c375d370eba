"""Topic envelopes: message identity, readable keys and values, arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrid.functions.ordering import blocked_running

MESSAGE_ID = ["topic", "partition", "offset"]


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed copies are equal rows."""
    return feed.dropDuplicates(MESSAGE_ID)


def message_text(value: Column) -> Column:
    """Message bytes -> string, without validation."""
    return value.cast("string")


def key_as_int(key: Column) -> Column:
    """A 4-byte big-endian signed integer key; null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(key) == 4, signed.cast("int"))


def int_as_key(value: Column) -> Column:
    """An integer -> 4-byte big-endian key bytes (two's complement)."""
    unsigned = F.pmod(value.cast("bigint"), F.lit(2 ** 32))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def partition_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Adds the topic ``partition`` a keyed record goes to: key mod ``partitions``.

    ``pmod`` keeps negative keys in range; the Kafka sink honours the column.
    """
    return df.withColumn("partition", F.pmod(F.col(key), F.lit(partitions)).cast("int"))


def topic_replay(feed: DataFrame) -> DataFrame:
    """Every distinct message with its key as an integer and its value as text.

    Invalid UTF-8 byte sequences become U+FFFD so the audit text is always
    printable.
    """
    return (distinct_messages(feed)
            .select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                    key_as_int(F.col("key")).alias("key_id"),
                    F.make_valid_utf8(message_text(F.col("value"))).alias("value_text")))


def late_messages(feed: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Messages stamped earlier than some message with a smaller offset in their partition.

    The running maximum of earlier timestamps is computed per block of
    ``block_size`` offsets, so one topic partition is scanned by many tasks.
    """
    ids = (distinct_messages(feed)
           .select(*MESSAGE_ID, F.col("timestamp").alias("ts"),
                   F.unix_micros(F.col("timestamp")).alias("_us")))
    scanned = blocked_running(
        ids, keys=["topic", "partition"],
        block=F.floor(F.col("offset") / F.lit(block_size)),
        order=["offset"], value="_us", how="max", out="_before", exclusive=True)
    behind_us = F.col("_before") - F.col("_us")
    return (scanned.where(F.col("_before") > F.col("_us"))
            .select(*MESSAGE_ID, "ts",
                    F.floor(behind_us / F.lit(1000)).cast("bigint").alias("behind_ms")))


def feed_duplicates(feed: DataFrame) -> DataFrame:
    """Per topic: rows, distinct messages, landed copies, distinct and repeated values.

    Two aggregation levels, both with map-side combine: per message id
    first, then per topic, with distinct values counted from a second
    per-(topic, value hash) grouping that never ships the value bytes.
    """
    per_message = (feed.groupBy(*MESSAGE_ID)
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.first(F.sha2(F.coalesce(F.col("value"), F.lit(b"")).cast("binary"), 256)
                                ).alias("_sha"),
                        F.first(F.col("value").isNull()).alias("_null")))
    counts = per_message.groupBy("topic").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("messages"))
    values = (per_message.groupBy("topic", "_null", "_sha").agg(F.lit(1).alias("_one"))
              .groupBy("topic").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(values, "topic", "left")
            .select("topic", F.col("rows").cast("bigint").alias("rows"),
                    F.col("messages").cast("bigint").alias("messages"),
                    (F.col("rows") - F.col("messages")).cast("bigint").alias("landed_copies"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    (F.col("messages") - F.coalesce("distinct_values", F.lit(0)))
                    .cast("bigint").alias("repeated_values")))
