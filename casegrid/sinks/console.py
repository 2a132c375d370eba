"""Printing a stream's micro-batches, for watching a job by eye."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_console(stream: DataFrame, mode: str = "append", truncate: bool = False,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print every micro-batch of ``stream`` (``complete`` mode re-prints whole results)."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("truncate", str(truncate).lower()))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
