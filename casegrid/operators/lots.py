"""Which arrivals the used supplies came from, first in first out.

The units of an item are numbered through its arrivals and through its withdrawals; equal numbers
belong together. Every movement is then a stretch of numbers, and the ends of all stretches cut the
numbers into pieces that have one arrival and one withdrawal each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casegrid.functions.ordering import blocked_running
from casegrid.functions.time import MICROS_PER_HOUR
from casegrid.operators.supplies import MOVEMENT_ORDER

#: Units per block. A block has at most one cut per unit.
UNITS_PER_BLOCK = 100_000
SIDES = ["in", "out"]


def match_lots(signed: DataFrame) -> DataFrame:
    """One row per arrival and withdrawal that share units, with the ``quantity`` shared.

    Units without a counterpart give one row per movement, the other side's columns null.
    ``hours`` is the time from arrival to withdrawal, negative if the withdrawal had to wait.
    Movements that leave the stock as it is take no part. An item's movements are numbered in
    blocks of an hour and matched in blocks of units, so a frequent item is spread over many tasks.
    """
    moves = (signed.where("stock <> 0")
             .select("name", *MOVEMENT_ORDER, (F.col("stock") > 0).alias("_arrives"),
                     F.abs("stock").alias("_units")))
    hour = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR))
    numbered = blocked_running(moves, ["name", "_arrives"], hour, MOVEMENT_ORDER, "_units", "sum", "_end")
    # The end comes first and negative: the greatest stretch is the one that ends next.
    stretch = F.struct((-F.col("_end")).alias("end"), (F.col("_end") - F.col("_units")).alias("start"),
                       *MOVEMENT_ORDER)
    cuts = (numbered.groupBy("name", "_end")
            .agg(F.max(F.when(F.col("_arrives"), stretch)).alias("in"),
                 F.max(F.when(~F.col("_arrives"), stretch)).alias("out"))
            .withColumn("_block", F.floor(F.col("_end") / F.lit(UNITS_PER_BLOCK))))

    item = Window.partitionBy("name")
    later = item.orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (cuts.groupBy("name", "_block")
              .agg(*[F.max(s).alias(s) for s in SIDES], *[F.min(f"{s}.end").alias(f"_last_{s}") for s in SIDES])
              .select("name", "_block", *[F.max(s).over(later).alias(f"_next_{s}") for s in SIDES],
                      *[(-F.min(f"_last_{s}").over(item)).alias(f"_total_{s}") for s in SIDES]))
    inside = (Window.partitionBy("name", "_block").orderBy(F.col("_end").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (cuts.select("name", "_block", "_end", *[F.max(s).over(inside).alias(s) for s in SIDES])
             .join(blocks, ["name", "_block"])
             .withColumns({s: F.coalesce(s, f"_next_{s}") for s in SIDES}))
    # Where a side has run out, its last unit is where the unmatched piece begins.
    begins = F.greatest(*[F.coalesce(f"{s}.start", f"_total_{s}", F.lit(0)) for s in SIDES])
    waited = F.unix_micros("out.ts") - F.unix_micros("in.ts")
    return found.select("name", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in SIDES
                                  for c in ("topic", "partition", "offset", "ts")],
                        (F.col("_end") - begins).cast("bigint").alias("quantity"),
                        (waited / F.lit(float(MICROS_PER_HOUR))).alias("hours"))
