"""Packing tokenised documents into training sequences by vector best fit.

Every sequence has room for tokens, for documents and for attention cost (the sum of squared piece
lengths). Pieces are placed longest first, each into the open sequence that fits best under all
three limits: by the weighted dot product of the piece and the room left, or by the smallest
weighted norm of the room that stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StructField, StructType)

from casegrid.llm.texts import column, slices
from casegrid.llm.tokens import TextEncoder, id_bytes, with_end


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end: int = 2,
                 keeps_spaces: bool = True) -> DataFrame:
    """Tokenises every document of ``docs`` (``doc_id``, ``text``) and cuts the long ones.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Each document ends with
    the id ``end``; a null or empty text is that id alone. A document longer than ``size`` is cut
    into pieces of ``size`` ids, of which the first holds the remainder.
    """
    narrow = docs.select("doc_id", column("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer, keeps_spaces)
        for batch in batches:
            for part in slices(batch):
                ids, starts = with_end(*encode(pc.fill_null(part.column(1), "")), end)
                lengths = np.diff(starts)
                pieces = -(-lengths // size)
                owner = np.repeat(np.arange(len(lengths)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = lengths[owner] - (pieces[owner] - 1 - number) * size
                begins = np.maximum(ends - size, 0)
                cuts = np.append(starts[owner] + begins, starts[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(begins),
                     pa.array(ends - begins), id_bytes(ids, cuts)],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return narrow.mapInArrow(run, StructType([
        narrow.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType())]))


class Packer:
    """Places pieces into sequences; all with room left stay open from one call to the next."""

    def __init__(self, limits: Sequence[int], weights: Sequence[float], rule: str):
        self.limits = np.array(limits, np.int64)
        self.weights = np.array(weights, float) / self.limits.astype(float) ** 2
        self.rule = rule
        self.room = np.empty((3, 0), np.int64)
        self.names = np.empty(0, np.int64)
        self.made = 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and its offset there. A piece that is longer than a sequence
        may be gets one of its own."""
        sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        needs = np.stack([lengths, np.ones_like(lengths), lengths ** 2])
        alone = (needs >= self.limits[:, None]).any(axis=0)
        sequence[alone] = self.made + np.arange(alone.sum())
        self.made += int(alone.sum())
        rest = np.flatnonzero(~alone)
        rest = rest[np.argsort(-lengths[rest], kind="stable")]
        used, count = self.room.shape[1], self.room.shape[1] + len(rest)
        room, names = np.zeros((3, count), np.int64), np.zeros(count, np.int64)
        room[:, :used], names[:used] = self.room, self.names
        # The fullest come first; those before ``first`` had too little room from the start.
        for k, first in zip(rest, np.searchsorted(self.room[0], lengths[rest])):
            need = needs[:, k, None]
            fitting = first + np.flatnonzero((room[:, first:used] >= need).all(axis=0))
            if len(fitting):
                left = room[:, fitting]
                value = (self.weights @ -(left * need) if self.rule == "dot"
                         else self.weights @ (left - need) ** 2)
                best = fitting[value.argmin()]
            else:
                best, used = used, used + 1
                room[:, best], names[best] = self.limits, self.made
                self.made += 1
            sequence[k], offset[k] = names[best], self.limits[0] - room[0, best]
            room[:, best] -= needs[:, k]
        open_ = np.flatnonzero((room[:, :used] > 0).all(axis=0))
        open_ = open_[np.argsort(room[0, open_], kind="stable")]
        self.room, self.names = room[:, open_], names[open_]
        return sequence, offset


def pack(pieces: DataFrame, size: int = 1024, max_documents: int | None = None,
         max_attention: int | None = None, weights: Sequence[float] = (1.0, 0.1, 0.1),
         rule: str = "norm") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces (``length`` is their number of ids).

    No sequence gets more than ``size`` ids, ``max_documents`` pieces or ``max_attention`` summed
    squares of lengths (by default as many as ``size`` ids allow). ``weights`` say how much each
    of the three counts in the choice; the default fills sequences with ids as full as possible.
    The pieces are dealt into few large partitions, which are packed each on its own; only the last
    sequences of a partition stay unfilled. Columns named like the results are replaced.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("rule is 'norm' or 'dot'")
    limits = (size, max_documents or size, max_attention or size * size)
    kept = pieces.drop("sequence_id", "offset")
    packed = (kept.select(F.struct(*[column(c) for c in kept.columns]).alias("p"), column("length").alias("length"),
                          F.xxhash64("doc_id", "piece").alias("deal"))
              .hint("rebalance", "deal").sortWithinPartitions("deal"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, weights, rule)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                sequence, offset = packer.place(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base + sequence), pa.array(offset)],
                                                 names=["p", "sequence_id", "offset"])

    schema = StructType([packed.schema["p"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return packed.mapInArrow(run, schema).select("p.*", "sequence_id", "offset")
