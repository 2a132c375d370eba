"""Near-duplicate documents by SimHash fingerprints and the pigeonring principle.

A fingerprint of 64 bits is cut into segments that form a ring. If two fingerprints differ in at
most ``distance`` bits, some segments are equal (their combinations are the join keys), and from
some segment on, every chain of consecutive segments differs in no more than its proportional
share of ``distance``. Pairs that meet under a key and have such a chain get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casegrid.llm.components import connected_components
from casegrid.llm.spanhash import xxh64_spans
from casegrid.llm.texts import map_texts, owners, string_bytes
from casegrid.session import shared_dir

SEED = 42
#: Up to this many fingerprints under one key, all pairs are looked at in one go.
FEW = 12
#: Comparisons for each fingerprint under one key before the rest is dealt again under finer keys.
LOOKS_EACH = 64
#: Most fingerprints that are compared with the rest of their key at once.
WIDEST = 64


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of the word shingles of each text, as signed 64-bit integers."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    count = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = count[np.concatenate([[0], ends])]
    spaced = pc.binary_join_element_wise(flat.filter(full), "", " ")
    data, place = string_bytes(spaced)
    document = owners(starts)
    first = np.arange(len(document))
    last = first + shingle - 1
    limit = starts[1:][document] - 1
    # A text with fewer words than a shingle has one shingle: all its words.
    whole = (last <= limit) | (first == starts[:-1][document])
    first, last = first[whole], np.minimum(last, limit)[whole]
    hashes = xxh64_spans(data, place[first], place[last + 1] - 1 - place[first], SEED)
    document = document[whole]
    ones = np.zeros((len(texts), 64), np.int64)
    for a in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[a:a + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        part = document[a:a + (1 << 16)]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1])
        ones[part[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    majority = 2 * ones > np.bincount(document, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64).view(np.int64)


def segment_masks(segments: int) -> list[int]:
    """The 64 bits cut into consecutive segments of nearly equal size."""
    edges = [64 * k // segments for k in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ring_close(x: np.ndarray, y: np.ndarray, masks: list[int], distance: int) -> np.ndarray:
    """Whether pairs differ in at most ``distance`` bits, looked at chain by chain.

    From each start the cumulative differences of 1, 2, ... consecutive segments must stay
    within ``distance`` * length / segments; the chain over the whole ring is the full check.
    """
    count = len(masks)
    differ = (x ^ y).view(np.uint64)
    parts = np.bitwise_count(differ & np.array(masks, np.uint64).reshape(-1, *[1] * differ.ndim))
    ring = np.concatenate([parts, parts])
    total = np.zeros_like(parts)
    within = np.ones(parts.shape, bool)
    for length in range(1, count + 1):
        total += ring[length - 1:length - 1 + count]
        within &= total <= distance * length // count
    return within.any(axis=0)


def _split(key: int, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Finer keys for the fingerprints of one run, which agree in all bits but those looked at here.

    These bits are cut into one piece more than may differ, so two close fingerprints have an equal piece.
    """
    values = prints.view(np.uint64)
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [k for k in range(64) if varying >> k & 1]
    pieces = [sum(1 << k for k in piece) for piece in np.array_split(np.array(bits, dtype=object), distance + 1)]
    keys = []
    for number, piece in enumerate(pieces):
        mixed = (values & np.uint64(piece)) + np.uint64((key + number * 0x9E3779B97F4A7C15) % 2 ** 64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
        keys.append(mixed.view(np.int64))
    return np.concatenate(keys), np.tile(prints, len(pieces))


def _links(keys: np.ndarray, prints: np.ndarray, masks: list[int], distance: int, looks: int) -> Iterator[pa.RecordBatch]:
    """Links that join all close fingerprints of every run of equal keys.

    In a long run each fingerprint found is compared once with those not yet reached, so a dense
    group of n gives n - 1 links, not all its pairs. A long run of unlike fingerprints would take
    quadratic time: after ``looks`` comparisons, and some for each of its fingerprints, those that still
    have to meet are given finer keys, to be dealt again.
    """
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    sizes = np.diff(cuts)
    found = []
    run_end = np.repeat(cuts[1:], sizes)
    small = np.repeat(sizes <= FEW, sizes)
    for step in range(1, min(FEW, int(sizes.max(initial=0)))):
        a = np.flatnonzero(small & (np.arange(len(keys)) + step < run_end))
        close = ring_close(prints[a], prints[a + step], masks, distance)
        found.append((prints[a[close]], prints[a[close] + step]))
    for k in np.flatnonzero(sizes > FEW):
        rest = prints[cuts[k]:cuts[k + 1]]
        left = looks + LOOKS_EACH * len(rest)
        frontier, width = rest[:0], 1
        while len(rest):
            if left < 0:
                yield _batch(_split(int(keys[cuts[k]]), np.concatenate([frontier, rest]), distance), True)
                break
            if not len(frontier):
                frontier, rest = rest[:width], rest[width:]
                a, b = np.triu_indices(len(frontier), 1)
                close = ring_close(frontier[a], frontier[b], masks, distance)
                found.append((frontier[a[close]], frontier[b[close]]))
            some, frontier = frontier[:width], frontier[width:]
            close = ring_close(some[:, None], rest, masks, distance)
            one, other = np.nonzero(close)
            found.append((some[one], rest[other]))
            left -= close.size
            reached = close.any(axis=0)
            frontier, rest = np.concatenate([frontier, rest[reached]]), rest[~reached]
            # Where few are close, more are compared at a time.
            width = max(1, min(2 * width, WIDEST, (1 << 20) // max(len(rest), 1))) if len(one) <= width else 1
    yield _batch(tuple(np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1)), False)


def close_fingerprints(prints: DataFrame, distance: int, segments: int, looks: int = 1 << 20) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (column ``fingerprint``) within
    ``distance`` bits of each other, directly or through others that are as close.

    A task spends about ``looks`` comparisons on the fingerprints of one key before it deals them again
    under finer keys, each of which fixes further bits, so that the rounds come to an end."""
    shared_dir(prints.sparkSession)
    masks = segment_masks(segments)
    equal = segments - distance
    choices = [signed(sum(c)) for c in combinations(masks, equal)]
    keyed = (prints.select(F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in choices]))
                           .alias("choice", "bits"), "fingerprint")
             .select(F.xxhash64("choice", "bits").alias("key"), "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from _links(keys[:done], values[:done], masks, distance, looks)
            keys, values = keys[done:], values[done:]
        yield from _links(keys, values, masks, distance, looks)

    links = []
    while True:
        dealt = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
        found = dealt.mapInArrow(run, "a long, b long, again boolean").checkpoint()
        links.append(found.where(~F.col("again")).select("a", "b"))
        again = found.where("again")
        if again.isEmpty():
            return reduce(DataFrame.unionAll, links)
        keyed = again.select(F.col("a").alias("key"), F.col("b").alias("fingerprint"))


def _batch(pairs: tuple[np.ndarray, np.ndarray], again: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*[pa.array(x) for x in pairs], pa.array(np.full(len(pairs[0]), again))],
                                      names=["a", "b", "again"])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 7) -> DataFrame:
    """The fingerprint and the group of every document of ``docs`` (``doc_id``, ``text``).

    Documents link if their fingerprints differ in at most ``distance`` of 64 bits; a group is all
    that links reach, named by its smallest ``doc_id``. Returns ``doc_id``, ``fingerprint`` (64
    bits as a signed number) and ``component_id``. Texts are compared in lower case (A-Z). A null
    or empty text has fingerprint zero and links like any other. Repeated rows are kept.

    Equal fingerprints are merged before links are looked for, so a group of exact copies costs
    no more than one document.
    """
    if segments <= distance:
        raise ValueError("there must be more segments than differing bits")
    shared_dir(docs.sparkSession)

    def start():
        return lambda texts: [fingerprints(texts, shingle)]

    marked = (map_texts(docs, start, [StructField("fingerprint", LongType())], ["doc_id"])
              .select("document.doc_id", "fingerprint").checkpoint())
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_fingerprints(distinct, distance, segments))
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
