"""Consumer positions: offset ranges, stored commits, resume points and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.operators.messages import MESSAGE_ID, distinct_messages
from casegrid.sources.topics import from_offsets, starting_offsets

PARTITION_KEY = ["topic", "partition"]
COMMIT_KEY = ["topic", "partition", "groupid"]


def offset_ranges(feed: DataFrame) -> DataFrame:
    """Per topic partition: first offset, next offset and number of distinct messages.

    Landed copies collapse in a first grouping by message id; both levels
    combine map-side, and only offsets (never values) are shuffled.
    """
    offsets = feed.select(*PARTITION_KEY, "offset").distinct()
    return (offsets.groupBy(*PARTITION_KEY)
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).cast("bigint").alias("messages")))


def stored_offsets(commits: DataFrame) -> DataFrame:
    """The newest commit per (topic, partition, groupid); ties go to the greater offset."""
    valid = commits.where(F.col("topic").isNotNull() & F.col("partition").isNotNull()
                          & F.col("groupid").isNotNull() & F.col("offset").isNotNull())
    newest = F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset"))
    return (valid.groupBy(*COMMIT_KEY).agg(newest.alias("_c"))
            .select(*COMMIT_KEY, F.col("_c.offset").alias("offset"),
                    F.col("_c.committed_at").alias("committed_at")))


def resume_from_offsets(feed: DataFrame, stored: DataFrame, group: str = "audit-export") -> DataFrame:
    """Distinct messages at or after the group's stored position in their partition; all messages of a
    partition without one.

    The positions are read first, one per topic partition, and become a filter of the scan.
    """
    return distinct_messages(from_offsets(feed, starting_offsets(stored, group))
                             .select(*MESSAGE_ID, F.col("timestamp").alias("ts")))


def consumer_lag(stored: DataFrame, ranges: DataFrame) -> DataFrame:
    """How far each group's commit trails the end of its partition."""
    joined = stored.join(ranges.select(*PARTITION_KEY, "next_offset"), PARTITION_KEY)
    return joined.select(*COMMIT_KEY, F.col("offset").alias("committed"), "next_offset",
                         (F.col("next_offset") - F.col("offset")).alias("lag"))


def commit_gaps(commits: DataFrame, interval_seconds: int = 6 * 3600) -> DataFrame:
    """Periods longer than the interval in which a group committed nothing on a partition.

    Two commits in one slice of time as long as the interval are no gap, so only the first and last
    commit of each slice are compared with their neighbours; a busy group is not sorted whole.
    """
    micros = F.unix_micros("committed_at")
    slices = (commits.where(F.col("committed_at").isNotNull())
              .groupBy(*COMMIT_KEY, F.floor(micros / F.lit(interval_seconds * 1_000_000)).alias("_slice"))
              .agg(F.min("committed_at").alias("gap_end"), F.max("committed_at").alias("_last")))
    before = F.lag("_last").over(Window.partitionBy(*COMMIT_KEY).orderBy("_slice"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (slices.withColumn("gap_start", before).where(length > interval_seconds * 1_000_000)
            .select(*COMMIT_KEY, "gap_start", "gap_end", (length / F.lit(60_000_000)).alias("minutes")))
