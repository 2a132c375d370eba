"""Removal of passages that repeat across documents, by FM-indexes over wavelet matrices.

A window is a fixed number of consecutive words. Of each window that occurs in several documents,
only the document with the smallest id keeps its words.

Every window has an anchor, the smallest hash among the short word groups in it, so equal windows
have equal anchors wherever they are. Stretches of text whose anchor occurs once in the corpus hold
nothing that repeats and are left out. The others are dealt by anchor into shards; each shard
builds an FM-index of its stretches and streams them through it, word by word backwards. As soon
as a match is as long as a window, its interval in the index says which documents have it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from casegrid.llm.texts import (column, encoded, hash_strings, mix, slices, split_words,
                                string_bytes, sums, window_hashes)
from casegrid.llm.wavelet import WaveletMatrix

#: Words in the groups that anchors are chosen from.
GROUP = 4
#: Windows in a stretch at most.
STRETCH = 32
#: An anchor that starts more stretches than this is common; its windows go by their own hash.
COMMON = 5000
#: Words in a shard's index.
SHARD_WORDS = 400_000
#: Bytes of a word's hash that are sent to the shards.
WORD_BYTES = 5
WORD_MASK = np.uint64((1 << 8 * WORD_BYTES) - 1)
#: Stretches that a task remembers to have sent.
REMEMBERED = 2_000_000
ODD = np.uint64(0xD6E8FEB86659FD93)
#: What tells rows apart.
ROW = ["doc_id", "mark"]
#: Stands for a null id, which counts as larger than any other.
NO_ID = (1 << 63) - 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, starts = split_words(texts)
    distinct, codes = encoded(words)
    return hash_strings(distinct)[codes], starts


def numbered_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, where a null counts as larger than any other, ``text``, and ``mark``: a hash of the text, which
    tells rows that share an id apart. It is longer for those without one, which may be very many."""
    plain = docs.select(F.coalesce(column("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), column("text").alias("text"), *more)
    return plain.withColumn("mark", F.when(F.col("doc_id") == NO_ID, F.xxhash64("text")).otherwise(F.hash("text").cast("bigint")))


def stretches(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: the anchor, the first window, their number."""
    groups = min(GROUP, window)
    values, _ = window_hashes(hashes, np.array([0, len(hashes)]), groups)
    _, at = window_hashes(hashes, starts, window)
    if not len(at):
        return np.empty(0, np.int64), at, at
    reach, least = 1, values >> np.uint64(24)
    while reach < window - groups + 1:
        step = min(reach, window - groups + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchors = least[at].astype(np.int64)
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(anchors) != 0)])
    run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    first = np.flatnonzero(new | ((np.arange(len(at)) - run) % STRETCH == 0))
    return anchors[first], at[first], np.diff(np.append(first, len(at)))


def stretch_ids(words: np.ndarray, edges: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch, from the parts of the word hashes that the shards get, and its key."""
    place = np.arange(len(words)) - np.repeat(edges[:-1], np.diff(edges))
    powers = np.cumprod(np.full(int(np.diff(edges).max(initial=1)), ODD, np.uint64))
    return mix(sums((words & WORD_MASK) * powers[place], edges) + mix(keys)).view(np.int64)


class PassageIndex:
    """FM-index of word sequences that reports, for every window, the smallest id that has it."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, window: int):
        self.window, self.starts = window, starts
        self.symbols, codes = np.unique(words, return_inverse=True)
        sizes = np.diff(starts)
        # A zero ends every sequence.
        self.text = np.insert(codes + 1, starts[1:], 0)
        self.begins = starts[:-1] + np.arange(len(sizes))
        self.ends = self.begins + sizes
        size = len(self.text)
        rank, depth = self.text, 1
        ranks = {1: rank}
        while 2 * depth <= window:
            rank = ranks[2 * depth] = self._join(rank, rank, depth)
            depth *= 2
        full = self._join(rank, rank, window - depth) if window > depth else rank
        order = np.argsort(full, kind="stable")
        shorter = window - 1
        power = 1 << max(shorter.bit_length() - 1, 0)
        part = ranks[power]
        short = self._join(part, part, shorter - power) if shorter > power else part
        self.low, self.high = self._runs(short[order]) if shorter else (np.zeros(size, np.int64), np.full(size, size))
        heads = np.flatnonzero(np.concatenate([[True], np.diff(full[order]) != 0]))
        self.group = np.cumsum(np.isin(np.arange(size), heads)) - 1
        self.least = np.minimum.reduceat(np.repeat(owners, sizes + 1)[order], heads)
        self.before = WaveletMatrix.of(self.text[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        every = np.arange(len(self.first) - 1)
        self.base, _ = self.before.narrow(every, np.zeros_like(every), np.zeros_like(every))

    @staticmethod
    def _join(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        """Ranks of the pairs (a[i], b[i + shift])."""
        later = np.concatenate([b[shift:], np.zeros(shift, b.dtype)])
        return np.unique(a.astype(np.int64) * (int(b.max()) + 1) + later, return_inverse=True)[1]

    @staticmethod
    def _runs(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = np.flatnonzero(np.concatenate([[True], np.diff(ranks) != 0]))
        sizes = np.diff(np.append(heads, len(ranks)))
        return np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)

    def smallest_owners(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window of each indexed sequence the smallest owner of an equal window, and
        where each sequence's windows start. Every sequence is searched backwards, all at once."""
        sizes = self.ends - self.begins
        windows = np.maximum(sizes - self.window + 1, 0)
        places = np.concatenate([[0], np.cumsum(windows)])
        result = np.empty(places[-1], np.int64)
        lanes = np.argsort(-sizes, kind="stable")
        low, high = np.zeros(len(lanes), np.int64), np.full(len(lanes), len(self.text))
        for step in range(1, int(sizes.max(initial=0)) + 1):
            live = int(np.searchsorted(-sizes[lanes], -step, side="right"))
            lanes, at = lanes[:live], self.ends[lanes[:live]] - step
            symbol = self.text[at]
            low, high = self.before.narrow(symbol, low[:live], high[:live])
            shift = self.first[symbol] - self.base[symbol]
            low, high = low + shift, high + shift
            if step >= self.window:
                result[places[lanes] + at - self.begins[lanes]] = self.least[self.group[low]]
                low, high = self.low[low], self.high[low]
        return result, places


def _packed(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``doc_id``, ``mark`` and ``content``: the carried columns and the compressed text.

    Texts are dealt by document twice, and each time whole rows are read, so Spark shuffles them
    once and uses that shuffle again. Compressed they take half the room there.
    """
    plain = numbered_texts(docs, F.struct(*[column(c) for c in carry]).alias("document")).select(
        *ROW, "document", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at=3):
                small = pa.array([zlib.compress(t.as_py().encode(), 6) if t.is_valid else None for t in part.column(3)],
                                 pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.StructArray.from_arrays([part.column(2), small], ["document", "text"])],
                    names=[*ROW, "content"])

    content = StructType([plain.schema["document"], StructField("text", BinaryType())])
    return plain.mapInArrow(run, StructType([StructField("doc_id", LongType(), False), StructField("mark", LongType(), False),
                                             StructField("content", content)]))


def _texts(contents: pa.StructArray) -> pa.Array:
    return pa.array([zlib.decompress(t).decode() if t else "" for t in contents.field("text").to_pylist()], pa.string())


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, rows) for a in range(0, batch.num_rows, rows))


def _shared_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Per row of ``docs`` the stretches whose anchor the corpus has more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at=2):
                texts = pc.fill_null(part.column(2), "")
                hashes, starts = word_hashes(texts)
                anchors, first, count = stretches(hashes, starts, window)
                owner = np.searchsorted(starts, first, side="right") - 1
                place = (first - starts[owner]) * (STRETCH + 1) + count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), *[part.column(k).take(pa.array(owner)) for k in (0, 1)], pa.array(place)],
                    names=["anchor", *ROW, "place"])

    found = docs.select(*ROW, "text").mapInArrow(run, "anchor long, doc_id long, mark long, place long")
    often = found.groupBy("anchor").count().where("count > 1")
    return (found.join(often, "anchor")
            .select(*ROW, F.when(F.col("count") > COMMON, -F.col("place")).otherwise(F.col("place")).alias("place"))
            .groupBy(*ROW).agg(F.collect_set("place").alias("places")))


def _cut(docs: DataFrame, window: int, once: bool) -> DataFrame:
    """The shared stretches of ``docs`` (``doc_id``, ``mark``, ``content``, ``places``); ``key`` deals them to shards.

    A stretch with a common anchor (a negative place) is cut into its single windows. With
    ``once`` the result has the stretches' ``words``, and a task gives equal stretches only for the
    first document; ``docs`` is sorted by id. Otherwise it has every stretch's ``id`` and ``start``,
    its first word. Places outside a text, from another one with its hash, are left out.
    """
    kinds = {"key": "long", "words": "binary", "doc_id": "long"} if once else dict.fromkeys(
        ["id", *ROW, "start"], "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in batches:
            for part in _parts(batch):
                hashes, starts = word_hashes(_texts(part.column(2)))
                lists = part.column(3)
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                place = lists.flatten().to_numpy(zero_copy_only=False)
                first, count = np.divmod(np.abs(place), STRETCH + 1)
                inside = starts[owner] + first + count + window - 1 <= starts[owner + 1]
                owner, place, first, count = owner[inside], place[inside], first[inside], count[inside]
                pieces = np.where(place < 0, count, 1)
                step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                owner, first = np.repeat(owner, pieces), np.repeat(first, pieces) + step
                size = np.where(np.repeat(place < 0, pieces), 1, np.repeat(count, pieces)) + window - 1
                begin = starts[owner] + first
                alone, at = window_hashes(hashes, starts, window)
                anchors, runs, _ = stretches(hashes, starts, window)
                key = np.where(np.repeat(place < 0, pieces), alone[np.searchsorted(at, begin)].view(np.int64),
                               anchors[np.minimum(np.searchsorted(runs, begin), len(anchors) - 1)] if len(anchors) else 0)
                total = np.concatenate([[0], np.cumsum(size)])
                words = hashes[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
                ids = stretch_ids(words, total, key)
                found = {"key": pa.array(key), "doc_id": part.column(0).take(pa.array(owner))}
                if once:
                    packed = np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
                    found["words"] = pa.Array.from_buffers(pa.binary(), len(size), [
                        None, pa.py_buffer((total * WORD_BYTES).astype(np.int32)), pa.py_buffer(packed)])
                    _, new = np.unique(ids, return_index=True)
                    new = np.sort(new[~np.isin(ids[new], seen)])
                    seen = np.concatenate([seen if len(seen) < REMEMBERED else seen[:0], ids[new]])
                    found = {name: values.take(pa.array(new)) for name, values in found.items()}
                else:
                    found |= {"id": pa.array(ids), "mark": part.column(1).take(pa.array(owner)), "start": pa.array(first)}
                yield pa.RecordBatch.from_arrays([found[name] for name in kinds], names=list(kinds))

    return docs.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _first_owners(found: DataFrame, window: int) -> DataFrame:
    """For every distinct stretch the smallest id that has each of its windows, from the FM-index of
    its shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.column(1).nbytes for b in waiting) >= WORD_BYTES * SHARD_WORDS:
                table = pa.Table.from_batches(waiting).combine_chunks()
                keys = table["key"].to_numpy()
                done = int(np.searchsorted(keys, keys[-1]))  # rows of one key stay together
                if done:
                    yield from resolve(table.slice(0, done))
                waiting = table.slice(done).to_batches()
        if waiting:
            yield from resolve(pa.Table.from_batches(waiting))

    def resolve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        packed = pa.concat_arrays(table["words"].chunks)
        data, starts = string_bytes(packed)
        words = np.zeros((len(data) // WORD_BYTES, 8), np.uint8)
        words[:, :WORD_BYTES] = data.reshape(-1, WORD_BYTES)
        words, starts = words.view("<u8").ravel(), starts // WORD_BYTES
        keys = table["key"].to_numpy()
        ids = stretch_ids(words, starts, keys)
        index = PassageIndex(words, starts, table["doc_id"].to_numpy(), window)
        least, places = index.smallest_owners()
        lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(least))
        result = pa.RecordBatch.from_arrays([pa.array(ids), lists], names=["id", "owners"])
        yield result.take(pa.array(np.unique(ids, return_index=True)[1]))

    return (found.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "id long, owners array<long>"))


def _remove(texts: pa.Array, lists: pa.ListArray, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words of the listed windows, word counts, and counts of removed words.

    Windows are listed by stretch: bit k of ``steps`` stands for the window k words after ``start``.
    """
    data, ends = string_bytes(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    head = ~space & np.concatenate([[True], space[:-1]])
    head[ends[:-1][ends[:-1] < len(data)]] |= ~space[ends[:-1][ends[:-1] < len(data)]]
    heads = np.flatnonzero(head)
    starts = np.searchsorted(heads, ends)
    owner = np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))
    found = lists.flatten()
    first, steps = (found.field(name).to_numpy(zero_copy_only=False) for name in ("start", "steps"))
    stretch, step = np.nonzero(steps[:, None] >> np.arange(STRETCH) & 1)
    begin = (starts[owner] + first)[stretch] + step
    begin = begin[begin + window <= starts[owner + 1][stretch]]
    change = np.zeros(len(heads) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + window, -1)
    gone = np.cumsum(change[:-1]) > 0
    # A removed word takes the white space after it along.
    word = np.searchsorted(heads, np.arange(len(data)), side="right") - 1
    within = np.arange(len(data)) >= heads[np.maximum(word, 0)] if len(heads) else np.zeros(len(data), bool)
    same = word >= np.repeat(starts[:-1], np.diff(ends))
    stays = ~(within & same & gone[np.maximum(word, 0)]) if len(heads) else np.ones(len(data), bool)
    cuts = np.concatenate([[0], np.cumsum(stays)])[ends]
    kept = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[stays]))])
    return kept, np.diff(starts), sums(gone, starts)


def remove_repeats(docs: DataFrame, window: int = 13, carry: list[str] | None = None) -> DataFrame:
    """Every document's text without the passages that a document with a smaller ``doc_id`` has.

    ``docs`` has an integer ``doc_id`` and ``text``; rows may share an id. A word goes if it lies in a window of
    ``window`` words that also starts in a document with a smaller id; what other removals leave
    does not matter. Columns: ``document`` (the carried columns of ``docs``), ``text`` (with the
    white space of the input between kept words), ``n_words`` and ``n_removed``. A null or empty
    text has no words and comes back empty; repeats within one document stay. Rows without an id
    count as one document after all others. Repeated rows each get the same result.
    """
    packed = _packed(docs, docs.columns if carry is None else carry)
    shared = (packed.join(_shared_stretches(numbered_texts(docs), window), ROW)
              .select(*ROW, "content", "places"))
    owners = _first_owners(_cut(shared.sortWithinPartitions("doc_id"), window, once=True), window)
    earlier = F.transform("owners", lambda owner, step: F.when(
        owner < F.col("doc_id"), F.call_function("shiftleft", F.lit(1).cast("long"), step)).otherwise(F.lit(0).cast("long")))
    gone = (_cut(shared, window, once=False).join(owners, "id")
            .select(*ROW, "start", F.aggregate(earlier, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)).alias("steps"))
            .where("steps != 0").groupBy(*ROW).agg(F.collect_set(F.struct("start", "steps")).alias("windows")))
    joined = packed.join(gone, ROW, "left").select("content", "windows")
    schema = StructType([joined.schema["content"].dataType["document"], StructField("text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                results = _remove(_texts(part.column(0)), part.column(1), window)
                yield pa.RecordBatch.from_arrays([part.column(0).field("document"), *map(pa.array, results)],
                                                 names=[f.name for f in schema.fields])

    return joined.mapInArrow(run, schema)
