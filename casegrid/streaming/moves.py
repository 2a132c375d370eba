"""The daily supply flow by the day that goods moved, from movements and the depots' notes about them.

A movement message is stamped when it is sent. Depots note later when the goods moved, and correct such
notes. Messages and notes come in any order, so each message is kept with its newest note, in parts of
neighbouring offsets. A batch compares the messages that it touches with what they were before: it takes
their quantities out of the old day and puts them into the new one, and rewrites only the months of the
flow in which something changed. Both tables are kept in versions (see ``casegrid.streaming.ledger``), so
a repeated batch starts from the same rows and writes the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from casegrid.functions.time import local_date
from casegrid.operators import supplies as P
from casegrid.operators.messages import MESSAGE_ID
from casegrid.schemas import ENVELOPE, MOVEMENT_TIMES
from casegrid.session import shared_dir
from casegrid.sources.tables import spread_rows
from casegrid.streaming.ledger import PART, merge_parts, read_before, read_parts, totals, trigger_options
from casegrid.streaming.supplies import FLOW, month_part

#: Offsets of every topic partition whose messages are stored, and rewritten, together.
OFFSETS_PER_PART = 1_000_000

_MOVEMENT = ["ts", "name", "from", "num"]
_NOTE = ["noted_at", "note_id", "moved_at"]
#: A message with its newest note; either may still be missing.
MOVES = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("ts", TimestampType()), StructField("name", StringType()), StructField("from", StringType()),
    StructField("num", LongType()), StructField("noted_at", TimestampType()), StructField("note_id", LongType()),
    StructField("moved_at", TimestampType())])


def _merged(moves: DataFrame) -> DataFrame:
    """One row per message: its movement and the newest note about it."""
    return (moves.groupBy(PART, *MESSAGE_ID)
            .agg(F.max(F.struct(*_MOVEMENT)).alias("_movement"), F.max(F.struct(*_NOTE)).alias("_note"))
            .select(PART, *MESSAGE_ID, "_movement.*", "_note.*"))


def _flow(moves: DataFrame, sign: int) -> DataFrame:
    """The movements by day, added (``sign`` 1) or taken out again (-1)."""
    known = moves.where(F.col("name").isNotNull()).select(
        F.coalesce("moved_at", "ts").alias("ts"), "name", "from", "num")
    return P.daily_item_flow(known).withColumns(
        {c: F.col(c) * F.lit(sign) for c in ("movements", "quantity")})


def process_move_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold the movements and notes of one micro-batch into the stored messages and the flow."""
    shared_dir(spark)
    moves, flow = os.path.join(root, "moves"), os.path.join(root, "moved_flow")
    # Notes go through the decoding too, where they are no movements, so that the batch is read only once.
    decoded = P.decode_movement_messages(spread_rows(batch), carry=_NOTE)
    arrived = _merged(
        decoded.where(F.col("reason").isNull() | F.col("note_id").isNotNull())
        .withColumn(PART, F.floor(F.col("offset") / F.lit(OFFSETS_PER_PART)))).persist()

    before = (read_before(spark, moves, MOVES, batch_id, arrived)
              .join(arrived.select(PART, *MESSAGE_ID), [PART, *MESSAGE_ID], "left_semi")
              .select(PART, *MOVES.names).persist())
    change = (_flow(before, -1).unionByName(_flow(_merged(before.unionByName(arrived)), 1))
              .groupBy("day", "name", "from").agg(F.sum("movements").alias("movements"), F.sum("quantity").alias("quantity"))
              .where((F.col("movements") != 0) | (F.col("quantity") != 0)).withColumn(PART, month_part()).persist())
    merge_parts(spark, change, flow, FLOW, batch_id,
                totals(["day", "name", "from"], ["movements", "quantity"]))
    merge_parts(spark, arrived, moves, MOVES, batch_id, _merged)
    change.unpersist()
    before.unpersist()
    arrived.unpersist()


def start_move_job(spark: SparkSession, movements: DataFrame, notes: DataFrame, root: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the job on two streaming DataFrames: movement-topic messages and notes (``MOVEMENT_TIMES``).

    A restart needs the same ``root`` and ``checkpoint``.
    """
    both = movements.select(*ENVELOPE.names).unionByName(notes.select(*MOVEMENT_TIMES.names), allowMissingColumns=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_move_batch(batch.sparkSession, batch, batch_id, root)

    return (both.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_moved_flow(spark: SparkSession, root: str) -> DataFrame:
    """The current flow: rows that all movements have left are kept as zeros, and are not part of it."""
    return read_parts(spark, os.path.join(root, "moved_flow"), FLOW).where(F.col("movements") > 0)
