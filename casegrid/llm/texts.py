"""Arrow helpers that the text operators share: bounded slices, words, hashes, sums per document.

A word is a maximal run of characters other than ASCII white space. Everything here works on
whole columns at once; nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text worked on at once in a task (a single longer text is a slice of its own).
SLICE_BYTES = 2 << 20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def column(name: str):
    """The column with exactly this name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_document(docs: DataFrame, carry: Sequence[str] | None, text: str = "text") -> DataFrame:
    """``docs`` as two columns: ``document``, a struct of the carried columns (all by default),
    and ``text``. Results can then be added beside them without a clash of names."""
    carried = docs.columns if carry is None else carry
    return docs.select(F.struct(*[column(c) for c in carried]).alias("document"),
                       column(text).cast("string").alias("text"))


def map_texts(docs: DataFrame, start: Callable[[], Callable[[pa.Array], Sequence]],
              fields: Sequence[StructField], carry: Sequence[str] | None = None,
              text: str = "text") -> DataFrame:
    """Adds columns computed from whole texts, batch by batch.

    ``start`` runs once per task and returns the function that turns an array of texts (null
    texts as empty) into one array per field. The result has the column ``document`` with the
    carried columns of ``docs`` (see ``as_document``) and then ``fields``.
    """
    packed = as_document(docs, carry, text)
    schema = StructType([packed.schema["document"], *fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch):
                results = work(pc.fill_null(part.column(1), ""))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(r) for r in results]], names=names)

    return packed.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, at: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose column ``at`` holds about ``limit`` bytes each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    counts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return flat.filter(full), counts[np.concatenate([[0], ends])]


#: Lower case for A-Z; a space for all other ASCII characters but digits. Bytes of other characters stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words`` for search terms: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    data, starts = string_bytes(texts)
    plain = pa.py_buffer(data.tobytes().translate(_TERM_BYTES))
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(starts.astype(np.int32)), plain]))


def encoded(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a string array, and each entry's index among them."""
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each entry the index of the document that it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values per document; empty documents give 0."""
    running = np.concatenate([np.zeros(1, values.dtype if values.dtype != bool else np.int64),
                              np.cumsum(values)])
    return running[starts[1:]] - running[starts[:-1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that all bits depend on all bits."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array end to end, and where each string starts in them."""
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(strings.type)
    _, offsets, data = strings.buffers()
    kind = np.int64 if wide else np.int32
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    starts = np.frombuffer(offsets, kind)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data, starts = string_bytes(strings)
    lengths = np.diff(starts)
    if not len(data):
        return mix(lengths)
    place = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return mix(sums(_BYTE_VALUES[data] * powers[place], starts) + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every ``size`` consecutive entries of one document, and where they start."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total, power = np.zeros(n, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += values[k:k + n] * power
            power = power * _BASE
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    inside = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[inside]), inside
