"""Exact top-k search by inner product, after the three-phase uniform threshold method.

The components of the vectors are dealt into a few groups; a score is the sum of one partial score
per group. Phase 1 takes the best of every partial list and finds from their whole scores a cutoff
that k candidates reach. If a candidate reaches it too, one of its partial scores is at least the
cutoff divided by the number of lists, so phase 2 collects just those entries, and phase 3 works
out their whole scores.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Candidates and queries in a tile, the unit of work; both stay in one task's memory.
CANDIDATES = 8192
QUERIES = 4096
#: Queries scored at once within a tile.
ROWS = 256


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, filled up with zeros."""
    lists = vectors.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    result[np.arange(result.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return result


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which the inner products of these integers are exact."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(a.shape[1], 1)
    return np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else object


def partial_scores(queries: np.ndarray, candidates: np.ndarray, lists: int) -> np.ndarray:
    """Partial scores by list, query and candidate."""
    width = max(queries.shape[1], candidates.shape[1])
    queries, candidates = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, candidates))
    kind = exact_type(queries, candidates)
    edges = [width * k // lists for k in range(lists + 1)]
    return np.stack([queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T
                     for a, b in zip(edges, edges[1:])])


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5, lists: int = 2) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``vector`` (an array of integers without nulls; a shorter one
    counts as filled up with zeros). Rows without an id or a vector take no part. A candidate with the query's own ``vec_id`` takes no part.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer candidates gets all of them. Query rows that share an id are one
    query, with the greatest of their vectors; candidate rows that share one are matches of their own.

    The work is cut into tiles of a bounded number of queries and candidates; each phase sends on
    at most ``k`` entries per query and tile.
    """
    candidates = candidates.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").dropna()
    queries = queries.select(F.col("vec_id").cast("long").alias("query_id"), "vector").dropna()
    queries = queries.groupBy("query_id").agg(F.max("vector").alias("vector"))
    down = max(1, math.ceil(candidates.count() / CANDIDATES))
    across = max(1, math.ceil(queries.count() / QUERIES))
    part = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    tiles = (candidates.withColumn("down", part("vec_id", down))
             .withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))

    def against(searched: DataFrame):
        spread = (searched.withColumn("across", part("query_id", across))
                  .withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
        return tiles.groupBy("down", "across").cogroup(spread.groupBy("down", "across"))

    def gather(rows: pa.Table, searched: pa.Table) -> pa.Table:
        ids, names = rows["vec_id"].to_numpy(), searched["query_id"].to_numpy()
        own, vectors = matrix(rows["vector"]), matrix(searched["vector"])
        kept, cutoffs = [], []
        for a in range(0, len(names) if len(ids) else 0, ROWS):
            scores = partial_scores(vectors[a:a + ROWS], own, lists)
            scores[:, names[a:a + ROWS, None] == ids] = -np.inf
            best = min(k, len(ids))
            top = np.argpartition(-scores, best - 1, axis=2)[:, :, :best]
            for q in range(scores.shape[1]):
                entries = np.unique(top[:, q])
                whole = np.sort(scores[:, q, entries].sum(axis=0))[::-1]
                if len(whole) >= k and whole[k - 1] > -np.inf:
                    kept.append(names[a + q])
                    cutoffs.append(int(whole[k - 1]))
        return pa.table({"query_id": pa.array(kept, pa.int64()), "cutoff": pa.array(cutoffs, pa.int64())})

    def resolve(rows: pa.Table, searched: pa.Table) -> pa.Table:
        ids, names = rows["vec_id"].to_numpy(), searched["query_id"].to_numpy()
        own, vectors = matrix(rows["vector"]), matrix(searched["vector"])
        cutoff = searched["cutoff"].to_numpy(zero_copy_only=False).astype(float)
        cutoff = np.where(np.isnan(cutoff), -np.inf, cutoff)
        found = [(np.empty(0, np.int64),) * 3]
        for a in range(0, len(names) if len(ids) else 0, ROWS):
            scores, least = partial_scores(vectors[a:a + ROWS], own, lists), cutoff[a:a + ROWS]
            query, entry = np.nonzero((scores * lists >= least[:, None]).any(axis=0)
                                      & (names[a:a + ROWS, None] != ids))
            whole = scores[:, query, entry].sum(axis=0)
            enough = whole >= least[query]
            query, entry, whole = query[enough], entry[enough], whole[enough].astype(np.int64)
            order = np.lexsort((ids[entry], -whole, query))
            query, entry, whole = query[order], entry[order], whole[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            first = place < k
            found.append((names[a + query[first]], ids[entry[first]], whole[first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(c) for c in zip(*found)))))

    whole = lambda *names: StructType([StructField(n, LongType()) for n in names])
    cutoffs = against(queries).applyInArrow(gather, whole("query_id", "cutoff")).groupBy("query_id").agg(
        F.max("cutoff").alias("cutoff"))
    found = against(queries.join(cutoffs, "query_id", "left")).applyInArrow(
        resolve, whole("query_id", "vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order).cast(IntegerType())).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
