"""Web pages as WARC files, and an audit that finds damaged records by Merkle trees.

Every record's bytes are hashed. Above the records, each tree node hashes a fixed number of
consecutive nodes below, so it stands for a range of offsets of its file. Two replicas of a file
are equal if their roots are; where the roots differ, only differing branches are followed down to
the damaged records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.shards import open_store
from casegrid.llm.texts import column, slices

#: Nodes below one node, and levels above the records; a file has at most FAN ** LEVELS records.
FAN = 16
LEVELS = 3
SUFFIX = ".warc.gz"
LAYOUT = "layout"

_RECORDS = "file string, page_id long, url string, place long, offset long, length long, digest binary"
_NODES = "file string, level int, place long, digest binary"


def record(page_id: int | None, url: str | None, html: str | None) -> bytes:
    """One page as a compressed WARC record; the same page always gives the same bytes."""
    body = (html or "").encode()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url}")
    target = " ".join((url or "").split())
    head = ("WARC/1.1\r\nWARC-Type: resource\r\n" f"WARC-Record-ID: <urn:uuid:{name}>\r\n"
            "WARC-Date: 1970-01-01T00:00:00Z\r\n" f"WARC-Target-URI: {target}\r\n"
            f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\n"
            f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, path: str, file_bytes: int = 64 << 20) -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as WARC files of up to ``file_bytes``.

    ``path`` is a new folder in storage that all executors share. ``layout`` beside the files has
    every record's place, offset, length and digest. Null fields are written as empty. A file gets
    its name when it is complete, and a repeated task writes the same file again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        task, number, rows, out, draft, offset = TaskContext.get().partitionId(), 0, [], None, "", 0

        def close():
            out.close()
            store.move(draft, f"{folder}/{rows[0][0]}")
            names = ["file", "page_id", "url", "place", "offset", "length", "digest"]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for part in slices(batch, at=2):
                for page in zip(*(c.to_pylist() for c in part.columns)):
                    if out is None:
                        name = f"{task:06d}-{number:06d}{SUFFIX}"
                        draft, rows, offset = f"{folder}/.{name}.{uuid.uuid4().hex}", [], 0
                        out, number = store.open_output_stream(draft, compression=None), number + 1
                    data = record(*page)
                    out.write(data)
                    rows.append((name, page[0], page[1], len(rows), offset, len(data), hashlib.sha256(data).digest()))
                    offset += len(data)
                    if offset >= file_bytes or len(rows) == FAN ** LEVELS:
                        yield close()
                        out = None
        if out is not None:
            yield close()

    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    (pages.select(column("page_id").cast("long").alias("page_id"), column("url").alias("url"), column("html").alias("html"))
     .mapInArrow(run, _RECORDS).write.parquet(f"{path}/{LAYOUT}"))


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, as ``write_warc`` placed and hashed them."""
    return spark.read.schema(_RECORDS).parquet(f"{path}/{LAYOUT}")


def hash_replica(layout: DataFrame, path: str) -> DataFrame:
    """Hashes another copy of the files at the offsets of ``layout``: ``file``, ``place``, ``digest``.

    A record beyond the end of a file, or of a missing file, gets the digest of what is there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        for batch in batches:
            for name, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if store.get_file_info(f"{folder}/{name}").is_file:
                    with store.open_input_file(f"{folder}/{name}") as source:
                        size = source.size()
                        found = [source.read_at(max(min(r["length"], size - r["offset"]), 0), min(r["offset"], size))
                                 for r in records]
                        digests = [hashlib.sha256(data).digest() for data in found]
                else:
                    digests = [hashlib.sha256(b"").digest()] * len(records)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(records)), pa.array([r["place"] for r in records]),
                                                  pa.array(digests)], names=["file", "place", "digest"])

    files = layout.groupBy("file").agg(F.collect_list(F.struct("place", "offset", "length")).alias("records"))
    return files.mapInArrow(run, "file string, place long, digest binary")


def merkle_tree(digests: DataFrame) -> DataFrame:
    """All nodes of every file's tree from its records' digests (``file``, ``place``, ``digest``):
    level 0 has the records, level ``LEVELS`` the root."""
    level = digests.select("file", F.lit(0).alias("level"), "place", "digest")
    tree = level
    for height in range(1, LEVELS + 1):
        below = F.array_sort(F.collect_list(F.struct("place", "digest")))
        level = (level.groupBy("file", F.floor(F.col("place") / FAN).alias("above")).agg(below.alias("below"))
                 .select("file", F.lit(height).alias("level"), F.col("above").alias("place"),
                         F.unhex(F.sha2(F.concat_ws("", F.transform("below", lambda n: F.hex(n["digest"]))), 256))
                         .alias("digest")))
        tree = tree.unionAll(level)
    return tree


def damaged_records(tree: DataFrame, other: DataFrame) -> DataFrame:
    """``file`` and ``place`` of the records that differ between two trees of the same files.

    Starts from differing roots; on each level only the nodes below differing ones are compared.
    """
    suspects = None
    for height in range(LEVELS, -1, -1):
        own, twin = (t.where(F.col("level") == height).select("file", "place", "digest") for t in (tree, other))
        if suspects is not None:
            above = suspects.withColumnRenamed("place", "above")
            own = own.withColumn("above", F.floor(F.col("place") / FAN)).join(above, ["file", "above"]).drop("above")
        suspects = (own.join(twin.withColumnRenamed("digest", "twin"), ["file", "place"], "left")
                    .where(~F.col("digest").eqNullSafe(F.col("twin"))).select("file", "place"))
    return suspects


def audit_replica(spark: SparkSession, original: str, replica: str, work: str) -> DataFrame:
    """Every record of the WARC files in ``original``, and whether ``replica`` has it ``intact``.

    Both trees are written to the new folder ``work``, so no file is hashed twice.
    """
    layout = read_layout(spark, original)
    merkle_tree(layout).write.parquet(f"{work}/original")
    merkle_tree(hash_replica(layout, replica)).write.parquet(f"{work}/replica")
    trees = [spark.read.schema(_NODES).parquet(f"{work}/{name}") for name in ("original", "replica")]
    damaged = damaged_records(*trees).withColumn("damaged", F.lit(True))
    return (layout.join(damaged, ["file", "place"], "left")
            .select("page_id", "url", "file", "place", "offset", "length", F.hex("digest").alias("sha256"),
                    F.col("damaged").isNull().alias("intact")))
