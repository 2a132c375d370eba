"""Byte-level BPE from a file of token ranks: encoding and decoding of whole texts.

A part of a text that is a token as it stands is found through a minimal perfect hash of the
vocabulary. Any other part is merged pair by pair, lowest rank first, with a heap over a linked
list of its bytes.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from casegrid.llm.texts import column, hash_strings, map_texts, mix
from casegrid.llm.tokens import ChunkEncoder


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 without storing them in a table of pairs.

    Keys that meet no other in a bit array are settled there, the others go on to the next, smaller
    array; a key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, total, rest = [], 0, np.unique(keys)
        while len(rest):
            size = 2 * len(rest) + 1
            place = self._place(rest, size)
            alone = np.bincount(place, minlength=size) == 1
            before = total + np.concatenate([[0], np.cumsum(alone)[:-1]])
            self.levels.append((alone, before))
            total += int(alone.sum())
            rest = rest[~alone[place]]

    def _place(self, keys: np.ndarray, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64(size)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that is not in the set any number, or -1."""
        numbers, rest = np.full(len(keys), -1), np.arange(len(keys))
        for alone, before in self.levels:
            place = self._place(keys[rest], len(alone))
            here = alone[place]
            numbers[rest[here]] = before[place[here]]
            rest = rest[~here]
        return numbers


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class ByteEncoder(ChunkEncoder):
    """Encodes whole texts by ranks; ``pattern`` splits a text into parts that never merge."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        super().__init__(keeps_spaces=True)
        self.split, self.ranks = regex.compile(pattern), ranks
        tokens = list(ranks)
        keys = hash_strings(pa.array(tokens, pa.binary()))
        self.number = PerfectHash(keys)
        place = self.number(keys)
        self.keys, self.ids = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int32)
        self.keys[place], self.ids[place] = keys, [ranks[t] for t in tokens]

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split.findall(chunk) for chunk in chunks]
        flat = [part for each in parts for part in each]
        if not flat:
            return np.empty(0, np.int32), np.zeros(len(chunks), np.int64)
        keys = hash_strings(pa.array(flat, pa.string()))
        place = self.number(keys)
        whole = (place >= 0) & (self.keys[place] == keys)
        ids, sizes = [], np.ones(len(flat), np.int64)
        for k, (known, rank) in enumerate(zip(whole.tolist(), self.ids[place].tolist())):
            if known:
                ids.append(rank)
            else:
                merged = merge(flat[k].encode(), self.ranks)
                sizes[k] = len(merged)
                ids.extend(merged)
        owner = np.repeat(np.arange(len(chunks)), [len(each) for each in parts])
        return np.array(ids, np.int32), np.bincount(owner, sizes, len(chunks)).astype(np.int64)


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a part: of all neighbours that form a token, the lowest rank merges first, from the left."""
    size = len(part)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(rank, k, k + 2) for k in range(size - 1) if (rank := ranks.get(part[k:k + 2])) is not None]
    heapq.heapify(heap)
    gone = bytearray(size + 1)
    while heap:
        _, left, end = heapq.heappop(heap)
        middle = after[left]
        if gone[left] or middle >= size or after[middle] != end:
            continue  # one of the two has merged with another since
        gone[middle] = 1
        after[left], before[end] = end, left
        if end < size and (rank := ranks.get(part[left:after[end]])) is not None:
            heapq.heappush(heap, (rank, left, after[end]))
        if left and (rank := ranks.get(part[before[left]:end])) is not None:
            heapq.heappush(heap, (rank, before[left], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[part[at:after[at]]])
        at = after[at]
    return ids


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str, carry: list[str] | None = None) -> DataFrame:
    """Every document's whole text as ids: ``document`` (the carried columns) and ``ids``.

    A null or empty text has no ids. Strings of special tokens are ordinary text. The file of ranks
    is read where the job starts and sent to the executors; its size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encode = ByteEncoder(shared.value, pattern)

        def work(texts):
            ids, starts = encode(texts)
            return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))]
        return work

    return map_texts(docs, start, [StructField("ids", ArrayType(IntegerType()))], carry)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for. No ids or a null give no bytes; an id
    outside the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    packed = encoded.select(column("ids").alias("ids"), *[column(c) for c in encoded.columns if c not in ("ids", "decoded")])

    def run(batches):
        tokens = {rank: token for token, rank in shared.value.items()}
        sizes = np.array([len(tokens.get(k, b"")) for k in range(max(tokens, default=0) + 1)])
        ends = np.cumsum(sizes)
        pool = np.frombuffer(b"".join(tokens.get(k, b"") for k in range(len(sizes))), np.uint8)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                lists = part.column(0)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                if len(ids) and (ids.min() < 0 or not sizes[ids].all()):
                    raise ValueError("an id is not in the vocabulary")
                counts = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()])
                lengths = sizes[ids]
                total = np.concatenate([[0], np.cumsum(lengths)])
                data = pool[np.arange(total[-1]) + np.repeat(ends[ids] - lengths - total[:-1], lengths)]
                cuts = total[np.concatenate([[0], np.cumsum(counts)])]
                decoded = pa.array([data[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    return packed.mapInArrow(run, StructType([*packed.schema.fields, StructField("decoded", BinaryType())]))
