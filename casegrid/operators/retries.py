"""Movements that a producer probably sent twice.

A retry has a new offset and the same content, and is stamped at the same moment or shortly after.
For each movement the newest earlier one with the same content within the time window is wanted:
a search by offset inside a range of time. Time is cut into intervals of 1, 2, 4, ... microseconds,
and every range is made up of a few of them. Inside one interval, the answer is the previous row in
offset order, so no pairs are built, however often one movement was repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME = ["topic", "partition", "name", "from", "num"]
#: Length of the blocks in which neighbours are looked for, in windows.
WINDOWS_PER_BLOCK = 60


def _close_in_time(moves: DataFrame, window: int) -> DataFrame:
    """Movements with another of the same content at most ``window`` microseconds away.

    Blocks of time keep a frequent movement out of one task. A movement near the edge of a block
    also takes part in the next one.
    """
    size = F.lit(window * WINDOWS_PER_BLOCK + 1)

    def block(us):
        return F.floor(us / size)

    us = F.col("_us")
    order = Window.partitionBy(*SAME, "_block").orderBy("_us")
    near = ((us - F.lag("_us").over(order) <= window) | (F.lead("_us").over(order) - us <= window))
    return (moves.withColumn("_block", F.explode(F.sequence(block(us - window), block(us + window))))
            .withColumn("_near", near)
            .where(F.col("_near") & (F.col("_block") == block(us))).drop("_near", "_block"))


def retried_movements(movements: DataFrame, window_seconds: float = 1.0) -> DataFrame:
    """Accepted movements that repeat an earlier one of their topic partition.

    The earlier one has a smaller offset, the same ``name``, ``from`` and ``num``, and a ``ts``
    equal or earlier by at most ``window_seconds``. ``repeats_offset`` is the greatest offset
    among them. ``movements`` has one row per message (see ``decode_movements``); a message
    without a time repeats nothing. One task sorts at most what one topic partition received of one
    movement within 60 windows.
    """
    window = round(window_seconds * 1_000_000)
    us = F.col("_us")
    close = _close_in_time(movements.withColumn("_us", F.unix_micros("ts")), window)
    nodes = []
    for level in range((window + 1).bit_length()):
        def interval(place, looks_back, level=level):
            return F.struct(F.lit(level).alias("level"), place.alias("place"), F.lit(looks_back).alias("looks_back"))

        # The range from us - window to us, in whole intervals of this level.
        low, high = F.shiftright(us - window + (1 << level) - 1, level), F.shiftright(us + 1, level)
        nodes += [interval(F.shiftright(us, level), False),
                  F.when((low < high) & (low.bitwiseAND(F.lit(1)) == 1), interval(low, True)),
                  F.when((low < high) & (high.bitwiseAND(F.lit(1)) == 1), interval(high - 1, True))]
    placed = close.select("*", F.explode(F.array_compact(F.array(*nodes))).alias("_at"))
    # A movement looks back before it counts as seen itself.
    before = (Window.partitionBy(*SAME, "_at.level", "_at.place").orderBy("offset", F.col("_at.looks_back").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.max(F.when(~F.col("_at.looks_back"), F.col("offset"))).over(before)
    return (placed.withColumn("_seen", seen).where(F.col("_at.looks_back") & F.col("_seen").isNotNull())
            .groupBy(*SAME, "offset", "ts").agg(F.max("_seen").alias("repeats_offset"))
            .select("topic", "partition", "offset", "repeats_offset", "ts", "name", "from", "num"))
