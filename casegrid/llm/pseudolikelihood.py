"""Scoring documents by masked pseudo-likelihood.

A small network looks at the words on both sides of a place and predicts the word there. The sum of
the log-probabilities of all words of a document, each given its neighbours, says how well the
document fits the corpus. The network is trained on the corpus itself: every task trains a copy on
its own part with numpy, and the copies are averaged, weighted by the words they have seen.

The network knows the frequent words one by one and all others by groups. What share of its group a
rare word has comes from the counts of all words, a table that is joined with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType, StructField, StructType

from casegrid.llm.texts import column, encoded, hash_strings, map_texts, slices, split_words, sums
from casegrid.session import run_dir

#: A token is a pair of a class and a member of it.
SIDE = 64
TOKENS = SIDE * SIDE
#: Tokens that stand for groups of rare words, chosen by their hash.
RARE = 1024
#: Added to the count of each rare word in its group, and the count of a word that was never seen.
SMOOTHING = 0.5
EDGE = TOKENS
NEIGHBOURS = (-2, -1, 1, 2)
REACH = 2
WIDTH = 32
BATCH = 4096
#: Words per training step.
STEP = 1024
#: Rows multiplied at once.
BLOCK = 64

SHAPES = {"embed": (TOKENS + 1, WIDTH), "place": (len(NEIGHBOURS), WIDTH), "bias": (WIDTH,),
          "to_class": (WIDTH, SIDE), "class_bias": (SIDE,), "class_embed": (SIDE, WIDTH),
          "to_member": (WIDTH, SIDE), "member_bias": (SIDE,)}


@dataclass
class WordModel:
    """The frequent words, most frequent first, the weights of the network, the smoothed count of
    each group of rare words, and a table of all rare words (``word``, a hash, and ``n``)."""

    words: list[str]
    weights: dict[str, np.ndarray]
    groups: np.ndarray
    rare: DataFrame


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    edges = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES.values())])
    return {name: flat[a:b].reshape(shape) for (name, shape), a, b in zip(SHAPES.items(), edges, edges[1:])}


def first_weights() -> np.ndarray:
    size = sum(int(np.prod(s)) for s in SHAPES.values())
    flat = np.random.default_rng(11).normal(0, 0.1, size).astype(np.float32)
    weights = unpack(flat)
    weights["place"][:] = 0.5
    for name in ("bias", "class_bias", "member_bias"):
        weights[name][:] = 0
    return flat


class Reader:
    """Turns texts into tokens with the hashes of their words."""

    def __init__(self, words: list[str]):
        self.words = pa.array(words, pa.string())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, starts = split_words(texts)
        distinct, codes = encoded(words)
        frequent, hashes = pc.index_in(distinct, self.words), hash_strings(distinct)
        rare = TOKENS - RARE + (hashes % np.uint64(RARE)).astype(np.int64)
        known = pc.fill_null(frequent, -1).to_numpy(zero_copy_only=False)
        return np.where(known >= 0, known, rare)[codes], hashes[codes], starts


def with_edges(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The tokens with edges around each text, so that every neighbour stands at a fixed distance."""
    place = np.arange(len(tokens)) + REACH * (1 + np.repeat(np.arange(len(starts) - 1), np.diff(starts)))
    line = np.full(len(tokens) + REACH * len(starts), EDGE)
    line[place] = tokens
    return line


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for long ``a``. Its blocks are too small for the linear algebra library to start threads, which
    would only wait for each other, as tasks already share the cores."""
    whole, result = len(a) // BLOCK * BLOCK, np.empty((len(a), b.shape[1]), np.float32)
    np.matmul(a[:whole].reshape(-1, BLOCK, a.shape[1]), b, out=result[:whole].reshape(-1, BLOCK, b.shape[1]))
    result[whole:] = a[whole:] @ b
    return result


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for long ``a`` and ``b``, in the same blocks."""
    whole = len(a) // BLOCK * BLOCK
    blocks = a[:whole].reshape(-1, BLOCK, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, BLOCK, b.shape[1])
    return blocks.sum(axis=0) + a[whole:].T @ b[whole:]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Of each row, in place."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)  # within the range of 32-bit numbers
    x /= product(x, np.ones((x.shape[1], 1), x.dtype))
    return x


def forward(w: dict[str, np.ndarray], line: np.ndarray, a: int, b: int) -> tuple:
    """Looks at the words at ``a`` to ``b`` of a line with edges. Edges there are not predicted."""
    near = w["embed"].take(line[a - REACH:b + REACH], axis=0)
    hidden = sum(near[REACH + step:REACH + step + b - a] * w["place"][k] for k, step in enumerate(NEIGHBOURS))
    at = np.flatnonzero(line[a:b] != EDGE)
    tokens, hidden = line[a:b][at], np.tanh(hidden.take(at, axis=0) + w["bias"])
    classes = _softmax(product(hidden, w["to_class"]) + w["class_bias"])
    inner = np.tanh(hidden + w["class_embed"].take(tokens // SIDE, axis=0))
    members = _softmax(product(inner, w["to_member"]) + w["member_bias"])
    return near, at, tokens, hidden, classes, inner, members


def log_probabilities(w: dict[str, np.ndarray], line: np.ndarray) -> np.ndarray:
    """Log-probability of every token of a line with edges, given its neighbours."""
    result = [np.empty(0)]
    for a in range(REACH, len(line) - REACH, BATCH):
        _, _, tokens, _, classes, _, members = forward(w, line, a, min(a + BATCH, len(line) - REACH))
        row = np.arange(len(tokens))
        result.append(np.log(classes[row, tokens // SIDE] + 1e-12) + np.log(members[row, tokens % SIDE] + 1e-12))
    return np.concatenate(result)


def gradients(w: dict[str, np.ndarray], line: np.ndarray, a: int, b: int) -> dict[str, tuple]:
    """Of the mean negative log-probability: for each weight the rows that it changes (None: all), and by how much."""
    near, at, tokens, hidden, classes, inner, members = forward(w, line, a, b)
    if not len(at):
        return {}
    row, group = np.arange(len(at)), np.zeros((len(at), SIDE), np.float32)
    group[row, tokens // SIDE] = 1
    classes -= group
    members[row, tokens % SIDE] -= 1
    for each in (classes, members):
        each *= np.float32(1 / len(at))
    at_inner = product(members, w["to_member"].T) * (1 - inner ** 2)
    at_hidden = np.zeros((b - a, WIDTH), np.float32)
    at_hidden[at] = (product(classes, w["to_class"].T) + at_inner) * (1 - hidden ** 2)
    at_near, at_place = np.zeros_like(near), np.empty_like(w["place"])
    for k, step in enumerate(NEIGHBOURS):
        there = slice(REACH + step, REACH + step + b - a)
        at_near[there] += at_hidden * w["place"][k]
        at_place[k] = np.einsum("nh,nh->h", at_hidden, near[there])
    around = line[a - REACH:b + REACH]
    order = np.argsort(around, kind="stable")
    cuts = np.flatnonzero(np.diff(around[order], prepend=-1))
    every, one = None, np.ones(b - a, np.float32)
    return {"embed": (around[order][cuts], np.add.reduceat(at_near.take(order, axis=0), cuts, axis=0)), "place": (every, at_place),
            "bias": (every, one @ at_hidden), "class_embed": (every, cross(group, at_inner)),
            "to_class": (every, cross(hidden, classes)), "class_bias": (every, one[at] @ classes),
            "to_member": (every, cross(inner, members)), "member_bias": (every, one[at] @ members)}


class Trainer:
    """Gradient steps with a rate that falls per weight (Adagrad)."""

    def __init__(self, flat: np.ndarray, rate: float):
        self.flat, self.rate, self.seen = flat.copy(), rate, 0
        self.weights, self.squares = unpack(self.flat), {n: np.full(s, 1e-6, np.float32) for n, s in SHAPES.items()}

    def learn(self, line: np.ndarray) -> None:
        for a in range(REACH, len(line) - REACH, STEP):
            for name, (rows, g) in gradients(self.weights, line, a, min(a + STEP, len(line) - REACH)).items():
                squares, weights = self.squares[name], self.weights[name]
                if rows is None:
                    squares += g ** 2
                    weights -= self.rate * g / np.sqrt(squares)
                else:
                    grown = squares.take(rows, axis=0) + g ** 2
                    squares[rows], weights[rows] = grown, weights.take(rows, axis=0) - self.rate * g / np.sqrt(grown)
        self.seen += int((line != EDGE).sum())


def count_words(docs: DataFrame) -> DataFrame:
    """How often all texts have each word (``text``, ``word``, its hash, and ``n``), stored in a new folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at=0, limit=16 << 20):
                counts = split_words(pc.fill_null(part.column(0), ""))[0].value_counts()
                hashes = pa.array(hash_strings(counts.field(0)).view(np.int64))
                yield pa.RecordBatch.from_arrays([counts.field(0), hashes, counts.field(1)], names=["text", "word", "n"])

    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "words")
    (docs.select(column("text").alias("text")).mapInArrow(run, "text string, word long, n long")
     .groupBy("text", "word").agg(F.sum("n").alias("n")).write.parquet(folder))
    return spark.read.parquet(folder)


def split_counts(counts: DataFrame, count: int = TOKENS - RARE) -> tuple[list[str], DataFrame]:
    """The most frequent words, ties in the order of the words, and the table of all others."""
    top = counts.orderBy(F.desc("n"), "text").limit(count).collect()
    if len(top) < count:
        return [r.text for r in top], counts.where("false")
    last = top[-1]
    return [r.text for r in top], counts.where((F.col("n") < last.n) | ((F.col("n") == last.n) & (F.col("text") > last.text)))


def train_words(docs: DataFrame, rate: float = 0.05) -> WordModel:
    """Counts the words of all documents and trains the network on all of them, in one pass.

    The driver gets the frequent words, the groups' counts and one averaged set of weights, whatever
    the corpus' size; the counts of the rare words stay a table.
    """
    (words, rare), begin = split_counts(count_words(docs)), first_weights()
    sizes = (rare.groupBy(F.col("word").bitwiseAND(RARE - 1).alias("at"))
             .agg((F.sum("n") + SMOOTHING * F.count("n")).alias("size")).toArrow())
    groups = np.full(RARE, SMOOTHING)
    groups[sizes["at"].to_numpy()] += sizes["size"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, trainer = Reader(words), Trainer(begin, rate)
        for batch in batches:
            for part in slices(batch, at=0):
                tokens, _, starts = read(pc.fill_null(part.column(0), ""))
                trainer.learn(with_edges(tokens, starts))
        if trainer.seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([trainer.seen]), pa.array([trainer.flat], pa.list_(pa.float32()))], names=["seen", "weights"])

    schema = StructType([StructField("seen", LongType()), StructField("weights", ArrayType(FloatType()))])
    copies = docs.select(column("text").alias("text")).mapInArrow(run, schema)
    mean = (copies.select("seen", F.posexplode("weights").alias("at", "weight")).groupBy("at")
            .agg((F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")).alias("weight")).toArrow())
    flat = begin.copy()
    flat[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return WordModel(words, unpack(flat), groups, rare.select("word", "n"))


def score_documents(docs: DataFrame, model: WordModel, carry: list[str] | None = None) -> DataFrame:
    """The pseudo-log-likelihood of every document's whole text.

    Columns: ``document`` (the carried columns of ``docs``), ``n_words``, ``log_likelihood`` (the
    sum over all words) and ``per_word`` (its mean; null without words). A null or empty text has
    no words and the sum 0. A rare word has the probability of its group times its smoothed share
    of the group's words; one that the model has never seen has the smallest share. Repeated rows each
    get their result. Texts are read once: their rare words are stored with the scores, to be looked up.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "scored")
    shared = spark.sparkContext.broadcast((model.words, model.weights, np.log(SMOOTHING / model.groups)))

    def start():
        words, weights, unseen = shared.value
        read = Reader(words)

        def work(texts):
            tokens, hashes, starts = read(texts)
            each = log_probabilities(weights, with_edges(tokens, starts))
            rare = tokens >= TOKENS - RARE
            each[rare] += unseen[tokens[rare] - (TOKENS - RARE)]
            cuts = np.concatenate([[0], np.cumsum(rare)])[starts]
            return [np.diff(starts), sums(each, starts),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[rare].view(np.int64)))]
        return work

    fields = [StructField("n_words", LongType()), StructField("sum", DoubleType()), StructField("rare", ArrayType(LongType()))]
    (map_texts(docs, start, fields, carry).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    scored = spark.read.parquet(folder)
    seen = (scored.select("row", F.explode("rare").alias("word")).join(model.rare.hint("shuffle_hash"), "word")
            .groupBy("row").agg(F.sum(F.log1p(F.col("n") / SMOOTHING)).alias("gain")))
    total = F.col("sum") + F.coalesce("gain", F.lit(0.0))
    return (scored.select("row", "document", "n_words", "sum").join(seen, "row", "left")
            .select("document", "n_words", total.alias("log_likelihood"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
