"""Ranked lexical search: the best documents for each of many queries.

A document's impact for a term is what one occurrence of the term in a query adds to its score.
The impacts of a document are folded into a sketch of fixed length: every term has a place there by
its hash, and a place keeps the greatest impact. The sum of the places of a query's terms is then an
upper bound of the score. A batch of documents is looked up for all queries at once, and exact
scores are worked out in the order of falling bounds, until no bound reaches the scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casegrid.llm.texts import column, encoded, hash_strings, owners, slices, split_terms
from casegrid.session import run_dir

#: Places in a sketch.
PLACES = 1024
#: Documents looked up at once, and queries and bytes of their texts in a block.
ROWS = 2048
QUERIES = 1024
QUERY_BYTES = 8 << 20
#: Covers the rounding of bounds, which are sums of 32-bit floating-point numbers.
SLACK = np.float32(1.001)
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


@dataclass
class QueryBlock:
    """Some queries: their terms, and for each query the terms it has and how often."""

    terms: pa.Array
    starts: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> QueryBlock:
        words, starts = split_terms(texts)
        terms, codes = encoded(words)
        keys, times = np.unique(owners(starts) * max(len(terms), 1) + codes, return_counts=True)
        query, term = np.divmod(keys, max(len(terms), 1))
        return cls(terms, np.searchsorted(query, np.arange(len(texts) + 1)), term, times)

    def places(self) -> np.ndarray:
        """The place of each term in a sketch."""
        return (hash_strings(self.terms) % np.uint64(PLACES)).astype(np.int64)

    def lookups(self) -> np.ndarray:
        """How often each query looks at each place, queries x places."""
        result = np.zeros((len(self.starts) - 1, PLACES), np.float32)
        np.add.at(result, (owners(self.starts), self.places()[self.term]), self.times)
        return result


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each document and each of ``terms`` in it: the document, the term, how often; and all
    words per document."""
    words, starts = split_terms(texts)
    distinct, codes = encoded(words)
    known = pc.fill_null(pc.index_in(distinct, terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
    wanted = known >= 0
    keys, times = np.unique((owners(starts) * max(len(terms), 1) + known)[wanted], return_counts=True)
    return *np.divmod(keys, max(len(terms), 1)), times, np.diff(starts)


@dataclass
class Statistics:
    """The documents with a word, all their words, and a weight for each term of a block."""

    documents: int
    words: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray, flatness: int) -> np.ndarray:
        norm = 100 - flatness + flatness * length * self.documents // max(self.words, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))


def collect_statistics(docs: DataFrame, terms: pa.Array) -> Statistics:
    """Counts over all documents; the driver gets one number per term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two count the documents with a word and all words.
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, at=0):
                _, term, _, lengths = count_terms(pc.fill_null(part.column(0), ""), terms)
                total += np.bincount(term, minlength=len(total))
                total[-2:] += (lengths > 0).sum(), lengths.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["at", "n"])

    counts = (docs.select(column("text").cast("string").alias("text")).mapInArrow(run, "at long, n long")
              .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(len(terms) + 2, np.int64)
    total[counts["at"].to_numpy()] = counts["n"].to_numpy()
    documents = int(total[-2])
    weights = [math.floor(1000 * math.log((2.0 * documents + 2) / (2.0 * n + 1))) for n in total[:-2].tolist()]
    return Statistics(documents, int(total[-1]), np.array(weights, np.int64))


class Ranking:
    """The best documents of each query of a block so far."""

    def __init__(self, block: QueryBlock, k: int):
        self.block, self.k, self.count = block, k, len(block.starts) - 1
        self.lookups, self.places = block.lookups(), block.places()
        self.query, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.ones(self.count, np.int64)

    def add(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Looks at documents with these ids; ``impact`` is by document (``owner``) and term, in this order."""
        sketch = np.zeros(len(ids) * PLACES, np.float32)
        place = owner * PLACES + self.places[term]
        order = np.argsort(place, kind="stable")
        heads = np.flatnonzero(np.diff(place[order], prepend=-1))
        if len(heads):
            sketch[place[order][heads]] = np.maximum.reduceat(impact[order], heads)
        bounds = (self.lookups @ sketch.reshape(-1, PLACES).T) * SLACK
        open_, at, width = np.flatnonzero(bounds.max(axis=1, initial=0) >= self.least), 0, self.k
        falling = np.argsort(-bounds[open_], axis=1)
        keys = owner * len(self.block.terms) + term
        while len(open_) and at < len(ids):
            doc = falling[:, at:at + width]
            reaches = bounds[open_[:, None], doc] >= self.least[open_, None]
            row, column_ = np.nonzero(reaches)
            self._keep(open_[row], ids, doc[row, column_], keys, impact)
            more = reaches.all(axis=1)
            open_, falling = open_[more], falling[more]
            at, width = at + width, 2 * width

    def _keep(self, query: np.ndarray, ids: np.ndarray, doc: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> None:
        """Works out the exact scores of pairs of a query and a document, and keeps the best."""
        sizes = np.diff(self.block.starts)[query]
        pair = np.repeat(np.arange(len(query)), sizes)
        entry = np.arange(len(pair)) + np.repeat(self.block.starts[query] - (np.cumsum(sizes) - sizes), sizes)
        wanted = doc[pair] * len(self.block.terms) + self.block.term[entry]
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        gain = np.where(keys[found] == wanted, impact[found], 0) * self.block.times[entry]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        score = np.diff(np.concatenate([[0], np.cumsum(gain)])[ends])
        there = score > 0
        query = np.concatenate([self.query, query[there]])
        doc = np.concatenate([self.doc, ids[doc[there]]])
        score = np.concatenate([self.score, score[there]])
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (x[rank < self.k] for x in (query, doc, score))
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def search_block(docs: DataFrame, texts: pa.Array, k: int, flatness: int) -> DataFrame:
    """The best ``k`` documents of every task for each query of a block (numbered from 0)."""
    block = QueryBlock.of(texts)
    statistics = collect_statistics(docs, block.terms)
    shared = docs.sparkSession.sparkContext.broadcast((block, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, statistics = shared.value
        best = Ranking(block, k)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                for part in slices(batch.slice(a, ROWS)):
                    owner, term, times, lengths = count_terms(pc.fill_null(part.column(1), ""), block.terms)
                    if len(owner):
                        best.add(part.column(0).to_numpy(), owner, term,
                                 statistics.impacts(term, times, lengths[owner], flatness))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], names=names)

    names = ["query", "doc_id", "score"]
    return (docs.select(F.coalesce(column("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        column("text").cast("string").alias("text"))
            .mapInArrow(run, StructType([StructField(n, LongType()) for n in names])))


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20, flatness: int = 25) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) with the highest scores above 0 for every row
    of ``queries`` (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as lower case. Rare terms weigh
    more, repeated ones less and less, and ``flatness`` is the percentage to which a document's length
    counts. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; ties go to the smaller ``doc_id``, and
    documents without one come last. Repeated rows are documents, or queries, of their own. A query
    without a term in any document has no rows.

    Queries are searched in blocks of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    size = queries.agg(F.count(F.lit(1)), F.sum(F.octet_length(column("text").cast("string")))).first()
    blocks = max(1, -(-size[0] // QUERIES), -(-(size[1] or 0) // QUERY_BYTES))
    folder = run_dir(spark, "queries")
    (queries.select(column("item_id").alias("item_id"), F.coalesce(column("text").cast("string"), F.lit("")).alias("text"))
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(folder))
    dealt = spark.read.parquet(folder)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = []
    for number in range(blocks):
        block = dealt.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == number).toArrow().combine_chunks()
        found = search_block(docs, _one(block["text"], pa.string()), k, flatness)
        names = spark.createDataFrame(list(enumerate(block["item_id"].to_pylist())),
                                      StructType([StructField("query", LongType()), dealt.schema["item_id"]]))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(best.join(F.broadcast(names), "query")
                       .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionAll(more)
    return whole


def _one(values: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([c.cast(kind) for c in values.chunks] or [pa.array([], kind)])
