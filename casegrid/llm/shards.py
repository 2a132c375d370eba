"""Tokenised corpora as files: one compressed wavelet matrix per shard.

A shard file holds the ids of consecutive documents. Besides reading documents back, it answers how
often and where an id occurs without being unpacked into ids (see ``Shard``).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from casegrid.llm.texts import column, slices
from casegrid.llm.tokens import TextEncoder, id_bytes, with_end
from casegrid.llm.wavelet import BitPlane, WaveletMatrix

MAGIC = b"IDWM"
#: Magic, planes, documents, ids.
HEADER = struct.Struct("<4sIQQ")
SUFFIX = ".ids"
MANIFEST = "manifest"


@dataclass
class Shard:
    """One shard in memory: document numbers, where their ids start, and the ids."""

    doc_ids: np.ndarray
    starts: np.ndarray
    ids: WaveletMatrix

    def to_bytes(self) -> bytes:
        parts = [self.doc_ids.astype("<i8"), np.diff(self.starts).astype("<i8"), *[p.packed for p in self.ids.planes]]
        packed = [zlib.compress(np.ascontiguousarray(p).tobytes(), 1) for p in parts]
        head = HEADER.pack(MAGIC, len(self.ids.planes), len(self.doc_ids), self.ids.size)
        return head + b"".join(struct.pack("<Q", len(p)) + p for p in packed)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        magic, planes, _, size = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        at, parts = HEADER.size, []
        for _ in range(planes + 2):
            length, = struct.unpack_from("<Q", content, at)
            parts.append(np.frombuffer(zlib.decompress(content[at + 8:at + 8 + length]), np.uint8))
            at += 8 + length
        return cls(parts[0].view("<i8"), np.concatenate([[0], np.cumsum(parts[1].view("<i8"))]),
                   WaveletMatrix([BitPlane(p, size) for p in parts[2:]], size))


#: Stands for a null id in the files.
NO_ID = -(1 << 63)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def write_shards(docs: DataFrame, path: str, tokenizer: str, end: int = 1, keeps_spaces: bool = False,
                 shard_ids: int = 4_000_000) -> None:
    """Writes the ids of all documents (``doc_id``, ``text``) in ascending order of ``doc_id``, those
    without one first.

    Each document ends with the id ``end``; a null or empty text is that id alone. Files get about
    ``shard_ids`` ids and sort by name in the order of the documents. ``path`` is a new folder in
    storage that all executors share. A file appears under its name only when it is complete, and
    a repeated task writes the same file again. ``manifest`` beside them lists the files.
    """
    ordered = (docs.select(F.coalesce(column("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), column("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer, keeps_spaces)
        store, folder = open_store(path)
        task, written = TaskContext.get().partitionId(), 0
        waiting, count = [], 0

        def flush():
            ids = np.concatenate([w[1] for w in waiting])
            sizes = np.concatenate([np.diff(w[2]) for w in waiting])
            shard = Shard(np.concatenate([w[0] for w in waiting]), np.concatenate([[0], np.cumsum(sizes)]),
                          WaveletMatrix.of(ids))
            name = f"{task:06d}-{written:06d}{SUFFIX}"
            draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(shard.to_bytes())
            store.move(draft, f"{folder}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(ids)])], names=["file", "ids"])

        for batch in batches:
            for part in slices(batch):
                ids, starts = with_end(*encode(pc.fill_null(part.column(1), "")), end)
                waiting.append((part.column(0).to_numpy(zero_copy_only=False), ids, starts))
                count += len(ids)
                if count >= shard_ids:
                    yield flush()
                    waiting, count, written = [], 0, written + 1
        if waiting:
            yield flush()

    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    schema = StructType([StructField("file", StringType()), StructField("ids", LongType())])
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/{MANIFEST}")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_shards``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A folder without documents gives no rows.
    """
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = (spark.read.schema("file string, ids long").parquet(f"{path}/{MANIFEST}")
             .select("file", F.coalesce(before, F.lit(0)).alias("before")))
    content = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(path)
               .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1)):
                shard = Shard.from_bytes(data.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(shard.doc_ids), pa.string()), pa.array(shard.doc_ids),
                     pa.array(shard.starts[:-1]), pa.array(np.diff(shard.starts)),
                     id_bytes(shard.ids.decode(), shard.starts)],
                    names=["file", "doc_id", "at", "n_tokens", "ids"])

    schema = StructType([StructField("file", StringType()), StructField("doc_id", LongType()),
                         StructField("at", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids", BinaryType())])
    return (content.mapInArrow(run, schema).join(files, "file")
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids"))
