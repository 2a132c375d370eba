"""The supply jobs: a running inventory and a daily flow from the movement topic.

Both run in ``foreachBatch`` on the ledger of ``casegrid.streaming.ledger``,
which counts every message once whatever the order, restarts and replays;
an item idle for months keeps its balance. A batch rewrites only the
months of the flow that it has movements for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from casegrid.operators import supplies as P
from casegrid.schemas import LEDGER_COLUMNS
from casegrid.session import shared_dir
from casegrid.sources.tables import spread_rows
from casegrid.streaming.ledger import (PART, fresh_messages, merge_parts, next_offsets, read_parts,
                                       record_applied, totals, trigger_options)

INVENTORY = StructType([StructField("name", StringType())]
                       + [StructField(c, LongType()) for c in LEDGER_COLUMNS])
FLOW = StructType([StructField("day", DateType()), StructField("name", StringType()),
                   StructField("from", StringType()), StructField("movements", LongType()),
                   StructField("quantity", LongType())])


def _paths(root: str) -> dict:
    return {name: os.path.join(root, name)
            for name in ("inventory", "daily_item_flow", "applied", "movement_rejects")}


def month_part() -> Column:
    """The stored part of a flow row: its month."""
    return F.coalesce(F.year("day") * 100 + F.month("day"), F.lit(0)).cast("bigint")


def process_supply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                         group: str = "inventory-sync") -> None:
    """Fold one micro-batch into the inventory, the daily flow and the applied offsets."""
    shared_dir(spark)
    paths = _paths(root)
    # Decoded before copies are looked for, so that raw messages are not shuffled.
    fresh = fresh_messages(spark, P.decode_movement_messages(spread_rows(batch)),
                           paths["applied"], batch_id).persist()
    accepted = fresh.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "ts", "name", "from", "num")
    (fresh.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
     .write.mode("overwrite").parquet(os.path.join(paths["movement_rejects"], f"batch={batch_id}")))

    balance = P.inventory_balance(P.signed_movements(accepted))
    merge_parts(spark, balance.withColumn(PART, F.lit(0).cast("bigint")), paths["inventory"],
                INVENTORY, batch_id, totals(["name"], LEDGER_COLUMNS))
    merge_parts(spark, P.daily_item_flow(accepted).withColumn(PART, month_part()),
                paths["daily_item_flow"], FLOW, batch_id,
                totals(["day", "name", "from"], ["movements", "quantity"]))
    record_applied(spark, fresh, paths["applied"], batch_id, group)
    fresh.unpersist()


def start_supply_job(spark: SparkSession, movements: DataFrame, root: str, checkpoint: str,
                     group: str = "inventory-sync", trigger: dict | None = None) -> StreamingQuery:
    """Start the supply job on a streaming DataFrame of movement-topic messages."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_supply_batch(batch.sparkSession, batch, batch_id, root, group)

    return (movements.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The current inventory table of a supply job."""
    return read_parts(spark, _paths(root)["inventory"], INVENTORY)


def read_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """The current daily flow table of a supply job."""
    return read_parts(spark, _paths(root)["daily_item_flow"], FLOW)


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """The next offset of a supply job per topic, partition and group."""
    return next_offsets(spark, _paths(root)["applied"])
