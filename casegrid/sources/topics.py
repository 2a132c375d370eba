"""Topic readers: a Kafka subscription or its landed copy, as one envelope.

Both give ``key, value, topic, partition, offset, timestamp``. The Kafka
branch needs the Kafka connector on the classpath; the landed branch reads
Parquet files with the envelope schema, batch or streaming.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casegrid.schemas import ENVELOPE

_ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _kafka_options(bootstrap: str, topic: str, starting: str | dict | None) -> dict:
    options = {"kafka.bootstrap.servers": bootstrap, "subscribe": topic,
               "enable.auto.commit": "false", "failOnDataLoss": "false"}
    if isinstance(starting, dict):
        options["startingOffsets"] = json.dumps(starting)
    elif starting:
        options["startingOffsets"] = starting
    return options


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic copy (Parquet) as a batch DataFrame."""
    return spark.read.schema(ENVELOPE).parquet(path)


def from_offsets(feed: DataFrame, starting: dict) -> DataFrame:
    """The messages at or after the positions ``{topic: {partition: offset}}``; partitions without one are whole.

    The positions are literals in the filter, so that a scan skips row groups of messages before them.
    """
    for topic, positions in starting.items():
        for partition, offset in positions.items():
            feed = feed.where((F.col("topic") != topic) | (F.col("partition") != int(partition))
                              | (F.col("offset") >= offset))
    return feed


def stream_landed_topic(spark: SparkSession, path: str, files_per_batch: int | None = None,
                        starting: dict | None = None) -> DataFrame:
    """A landed topic copy as a stream (see ``stream_table``), from the positions ``starting`` on, as
    ``starting_offsets`` gives them."""
    return from_offsets(stream_table(spark, path, ENVELOPE, files_per_batch), starting or {})


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A landed table as a stream; each new Parquet file of the table is new input.

    ``path`` is the table itself: one Parquet file or a folder of part files. It is given to
    Spark as a pattern that only this name matches, as a plain path has to be a folder.
    """
    folder, name = os.path.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, "{" + name + "}"))


def read_kafka(spark: SparkSession, bootstrap: str, topic: str,
               starting: str | dict | None = "earliest") -> DataFrame:
    """A Kafka topic read as a batch, from ``starting`` (``earliest`` replays it)."""
    reader = spark.read.format("kafka")
    for key, value in _kafka_options(bootstrap, topic, starting).items():
        reader = reader.option(key, value)
    return reader.load().select(*_ENVELOPE_COLUMNS)


def stream_kafka(spark: SparkSession, bootstrap: str, topic: str,
                 starting: str | dict | None = "latest") -> DataFrame:
    """A Kafka subscription as a stream.

    ``starting`` is ``latest``, ``earliest``, or a dict
    ``{topic: {partition: offset}}`` of stored positions; it only matters
    on the first run, after which the checkpoint holds the position.
    """
    reader = spark.readStream.format("kafka")
    for key, value in _kafka_options(bootstrap, topic, starting).items():
        reader = reader.option(key, value)
    return reader.load().select(*_ENVELOPE_COLUMNS)


def starting_offsets(stored: DataFrame, group: str) -> dict:
    """Stored positions of one consumer group as Kafka ``startingOffsets``.

    ``stored`` is small by construction: one row per topic partition.
    """
    rows = (stored.where(F.col("groupid") == group)
            .select("topic", "partition", "offset").collect())
    result: dict = {}
    for row in rows:
        result.setdefault(row["topic"], {})[str(row["partition"])] = int(row["offset"])
    return result
