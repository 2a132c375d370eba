"""Drawing the documents that look most like a target collection.

Every run of words falls into a bucket by its checksum, and each bucket has a gain: how much more
often the target has it than the corpus. A document's weight is the sum of its gains, looked up in
an array. Random noise on the weights turns the highest scores into a weighted draw.

The scores are ranked by parallel sorting by regular sampling: every task sorts its rows, regular
samples of these runs give splitters, the segments between them are exchanged and merged each on
its own, and the sizes of the segments before it give a segment its first rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from casegrid.llm.texts import column, encoded, map_texts, slices, split_terms, sums
from casegrid.session import run_dir

#: Samples per segment. More make the segments more even.
SAMPLES = 32
#: Bits of a row's number that count within its run, as ``monotonically_increasing_id`` sets them.
PLACE_BITS = 33
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


def run_buckets(texts: pa.Array, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all runs of 1, then 2, ... ``longest`` consecutive words, and where each text's start."""
    words, starts = split_terms(texts)
    ends = np.repeat(starts[1:], np.diff(starts))
    for size in range(1, longest + 1):
        count = max(len(words) - size + 1, 0)
        runs = words if size == 1 else pc.binary_join_element_wise(*[words.slice(k, count) for k in range(size)], " ")
        inside = np.arange(count) + size <= ends[:count]
        distinct, codes = encoded(runs.filter(pa.array(inside)))
        bucket = np.fromiter((zlib.crc32(r) % buckets for r in distinct.cast(pa.binary()).to_pylist()), np.int64, len(distinct))
        yield bucket[codes], np.concatenate([[0], np.cumsum(inside)])[np.minimum(starts, count)]


def count_buckets(docs: DataFrame, buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many runs of words all texts of ``docs`` have in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, at=0):
                for found, _ in run_buckets(pc.fill_null(part.column(0), ""), buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = (docs.select(column("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    result = np.zeros(buckets, np.int64)
    result[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus."""
    s, t, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float((b + 1) * (s + size)) / float((a + 1) * (t + size))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``.

    The noise in the score depends on ``seed`` and ``doc_id`` only, so a draw can be repeated. A text
    without words has the weight 0. A null id counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def start():
        def work(texts):
            weight, features, words = 0, 0, None
            for buckets, starts in run_buckets(texts, len(shared.value), longest):
                weight, features = weight + sums(shared.value[buckets], starts), features + np.diff(starts)
                words = np.diff(starts) if words is None else words
            return [words, features, weight]
        return work

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return (map_texts(docs, start, [StructField(n, LongType()) for n in ("n_words", "n_features", "weight")], ["doc_id"])
            .select("document.doc_id", "n_words", "n_features", "weight").withColumn("score", F.col("weight") + noise))


def rank_highest(rows: DataFrame, eligible: str, percent: int, segments: int | None = None) -> DataFrame:
    """Adds ``rank`` (from 1) to the highest ``percent`` % of the rows where the column ``eligible`` is true.

    Ranks fall with ``score``; ties go to the smaller ``doc_id``, rows without one last, and equal
    rows get different ranks. All other rows come back with a null rank. Only the splitters and
    the sizes of the ``segments`` (by default as many as shuffle partitions) pass the driver.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "runs")
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = F.coalesce(F.col(eligible), F.lit(False))
    (rows.withColumn("_in", ranked).withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
     .sortWithinPartitions(F.desc("_in"), F.desc("score"), "_id")
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder))
    runs = spark.read.parquet(folder)
    total = runs.where("_in").count()
    stride = max(1, total // (segments * SAMPLES))
    place = F.col("_row").bitwiseAND((1 << PLACE_BITS) - 1)
    samples = sorted((-r.score, r._id, r._row) for r in
                     runs.where(F.col("_in") & (place % stride == 0)).select("score", "_id", "_row").collect())
    splitters = np.array([samples[len(samples) * k // segments] for k in range(1, segments)] if samples else [],
                         np.int64).reshape(-1, 3)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.concatenate([splitters[:, k], sign * batch.column(name).to_numpy()])
                    for k, (name, sign) in enumerate((("score", -1), ("_id", 1), ("_row", 1)))]
            order = np.lexsort(keys[::-1])
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < len(splitters))
            yield batch.append_column("_segment", pa.array(segment[len(splitters):]))

    dealt = runs.where("_in").mapInArrow(cut, runs.schema.add("_segment", LongType()))
    sizes = {r["_segment"]: r["count"] for r in dealt.groupBy("_segment").count().collect()}
    before = np.concatenate([[0], np.cumsum([sizes.get(k, 0) for k in range(segments)])]).tolist()
    drawn = percent * total // 100
    last = int(np.searchsorted(before, drawn))  # segments from here on have no drawn row
    starts = spark.createDataFrame([(k, before[k]) for k in range(segments)], "_segment long, _before long")
    merged = Window.partitionBy("_segment").orderBy(F.desc("score"), "_id", "_row")
    first = (dealt.where(F.col("_segment") < last).withColumn("rank", F.row_number().over(merged).cast("long"))
             .join(F.broadcast(starts), "_segment").withColumn("rank", F.col("rank") + F.col("_before"))
             .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    rest = dealt.where(F.col("_segment") >= last).unionByName(runs.where("not _in"), allowMissingColumns=True)
    names = [column(c) for c in rows.columns]
    return first.select(*names, "rank").unionAll(rest.select(*names, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` % of the documents of at least ``min_words`` words, likelier the more they
    look like the texts of ``target``.

    Both inputs have ``text``, ``docs`` also ``doc_id``; other columns are ignored. Returns a row per
    row of ``docs``: ``doc_id``, ``n_features`` (runs of up to ``longest`` words), ``weight``,
    ``score`` and ``rank``, which is null for documents not drawn. Null texts have no words.
    Repeated rows score alike and are ranked one after the other.
    """
    gains = bucket_gains(count_buckets(docs, buckets, longest), count_buckets(target, buckets, longest))
    scored = (score_documents(docs, gains, longest, seed).withColumn("long_enough", F.col("n_words") >= min_words))
    return (rank_highest(scored, "long_enough", percent)
            .select("doc_id", "n_features", "weight", "score", "rank"))
