"""Publishing messages to a topic, or landing them as Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casegrid.schemas import ENVELOPE
from casegrid.sinks.upsert import read_stored


def write_kafka(messages: DataFrame, bootstrap: str, topic: str | None = None,
                producer_options: dict | None = None) -> None:
    """Publish ``key``/``value``/``partition`` rows with the Kafka sink.

    The sink honours the ``partition`` column, so routing computed in Spark
    (for example key mod partition count) is kept. Producer settings such as
    ``linger.ms`` and ``batch.size`` pass through ``producer_options``.
    """
    writer = messages.select("key", "value", "partition").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap)
    if topic:
        writer = writer.option("topic", topic)
    for key, value in (producer_options or {}).items():
        writer = writer.option(f"kafka.{key}", value)
    writer.save()


def land_messages(messages: DataFrame, path: str, record: Sequence[str] = ()) -> None:
    """Append messages to a landed Parquet copy of a topic, at offsets after all that it holds.

    Offsets grow but have gaps, as those of a compacted topic do. One writer at a time is assumed.

    ``record`` names columns that tell which record a message carries. They are landed with it, and a
    record that has landed before is left out, so that a batch can be published again, as a whole or after
    a part of it was written. Messages of one key then follow each other by time and record.
    """
    known = StructType([*ENVELOPE.fields, *[messages.schema[c] for c in record]])
    landed = read_stored(messages.sparkSession, path, known)
    following = F.coalesce(landed.agg(F.max("offset") + 1).scalar(), F.lit(0))
    if record:
        order = Window.partitionBy("key").orderBy("timestamp", *record)
        messages = (messages.join(landed.select(*record), list(record), "left_anti")
                    .withColumn("_before", F.lag(F.struct(*record)).over(order))
                    .where(~F.struct(*record).eqNullSafe(F.col("_before"))).drop("_before"))
    numbered = messages.withColumn("_number", F.monotonically_increasing_id())
    (numbered.withColumn("offset", F.col("_number") + following).drop("_number")
     .write.mode("append").parquet(path))
