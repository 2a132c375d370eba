"""The languages of a document, as a mixture inferred from n-gram likelihoods.

Each language is a distribution over hashed character trigrams, learned from labelled documents.
A document is cut into short stretches; expectation-maximisation finds in what proportions the
languages produced them. How many languages a document gets is decided by likelihood with a
penalty for each further one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from casegrid.llm.texts import column, map_texts, owners, slices, string_bytes, sums

BITS = 15
#: Trigrams in a stretch, the unit that one language produces.
STRETCH = 48
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of the hashed trigrams, one row per language."""

    names: list[str]
    log_share: np.ndarray


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of bytes of each text in lower case with a space around it, and their starts."""
    spaced = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    data, starts = string_bytes(spaced)
    wide = data.astype(np.uint32)
    gram = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    codes = (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    inside = np.ones(len(codes) + 2, bool)
    inside[starts[1:] - 1] = inside[starts[1:] - 2] = False
    counts = np.maximum(np.diff(starts) - 2, 0)
    return codes[inside[:len(codes)]].astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def learn_languages(docs: DataFrame, chosen: Column | None = None, smoothing: float = 0.5) -> LanguageModel:
    """Counts the trigrams of every document with a ``lang`` (and for which ``chosen`` holds).

    Counts are added up per task before they are shuffled. The model grows with the number of
    languages, not of documents.
    """
    taught = docs.where(column("lang").isNotNull() & column("text").isNotNull())
    if chosen is not None:
        taught = taught.where(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << BITS, np.int64))

        def flush():
            for lang, c in counts.items():
                seen = np.flatnonzero(c)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(c[seen])],
                    names=["lang", "gram", "n"])
            counts.clear()

        for batch in batches:
            for part in slices(batch):
                langs = part.column(0).to_pylist()
                codes, starts = trigrams(part.column(1))
                names = {lang: k for k, lang in enumerate(dict.fromkeys(langs))}
                owner = np.array([names[lang] for lang in langs])[owners(starts)]
                for lang, k in names.items():
                    counts[lang] += np.bincount(codes[owner == k], minlength=1 << BITS)
                if len(counts) > 64:
                    yield from flush()
        yield from flush()

    schema = StructType([StructField("lang", StringType()), StructField("gram", LongType()),
                         StructField("n", LongType())])
    totals = (taught.select(column("lang").cast("string").alias("lang"), column("text").alias("text"))
              .mapInArrow(run, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(totals["lang"].to_pylist()))
    table = np.full((len(names), 1 << BITS), smoothing)
    row = {name: k for k, name in enumerate(names)}
    np.add.at(table, ([row[x] for x in totals["lang"].to_pylist()], totals["gram"].to_numpy()), totals["n"].to_numpy())
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def proportions(likelihood: np.ndarray, document: np.ndarray, allowed: np.ndarray,
                rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each document by expectation-maximisation, and log-likelihoods.

    ``likelihood`` has a row of log-likelihoods per stretch, ``document`` its document (sorted),
    and ``allowed`` which languages each document may have.
    """
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(document)) + 1])
    present, sizes = document[cuts], np.diff(np.concatenate([cuts, [len(document)]]))
    top = np.where(allowed[document], likelihood, -np.inf).max(axis=1, keepdims=True)
    odds = np.where(allowed[document], np.exp(np.clip(likelihood - top, -80, 0)), 0)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = odds * share[document]
        joint /= joint.sum(axis=1, keepdims=True)
        share[present] = np.add.reduceat(joint, cuts, axis=0) / sizes[:, None]
    each = np.log(np.maximum((odds * share[document]).sum(axis=1), 1e-300)) + top[:, 0]
    total = np.zeros(len(allowed))
    total[present] = np.add.reduceat(each, cuts)
    return share, total


def infer(texts: pa.Array, model: LanguageModel, penalty: float, rounds: int) -> np.ndarray:
    """Proportion of each of the model's languages in each text.

    A text gets further languages until the penalty is more than any mixture could still gain.
    """
    codes, starts = trigrams(texts)
    count = len(texts)
    pieces = np.maximum(-(-np.diff(starts) // STRETCH), 1)
    document = np.repeat(np.arange(count), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    edges = np.minimum(starts[document] + number * STRETCH, starts[document + 1])
    edges = np.append(edges, starts[-1])
    likelihood = np.stack([sums(row[codes].astype(np.float64), edges) for row in model.log_share], axis=1)
    languages = len(model.names)
    share, _ = proportions(likelihood, document, np.ones((count, languages), bool), rounds)
    order = np.argsort(-share, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    best, best_value = np.zeros((count, languages)), np.full(count, -np.inf)
    # No mixture is likelier than the best language of every stretch.
    ceiling = np.bincount(document, likelihood.max(axis=1), count)
    for size in range(1, languages + 1):
        cost = penalty * (size - 1) * np.log(pieces + 1)
        going = ceiling - cost > best_value
        if not going.any():
            break
        mine = going[document]
        share, total = proportions(likelihood[mine], document[mine], rank < size, rounds)
        value = total - cost
        better = going & (value > best_value)
        best[better], best_value[better] = share[better], value[better]
    return best


def identify_languages(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None,
                       penalty: float = 6.0, rounds: int = 8) -> DataFrame:
    """The languages of every document's whole text.

    Columns: ``document`` (the carried columns of ``docs``), ``lang_pred`` (the language with the
    largest share), ``score`` (that share, 0 to 1), ``languages`` and ``shares`` (all languages of
    the document, largest share first). A text that is null or has no letter is ``und`` with score
    0 and no languages, and so is every text if the model has learned none. Ties go to the name
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def work(texts):
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if not known.names:
                lettered = np.zeros(len(texts), bool)
            share = np.zeros((len(texts), max(len(known.names), 1)))
            if lettered.any():
                share[lettered] = infer(texts.filter(pa.array(lettered)), known, penalty, rounds)
            names = np.array([*known.names, UNKNOWN], object)
            first = np.where(lettered, share.argmax(axis=1), len(known.names))
            order = np.argsort(-share, axis=1, kind="stable")
            found = [[k for k in row if s[k] > 0] for row, s in zip(order, share)]
            return [names[first], np.clip(share.max(axis=1), 0, 1),
                    pa.array([[names[k] for k in f] for f in found], pa.list_(pa.string())),
                    pa.array([[s[k] for k in f] for f, s in zip(found, share)], pa.list_(pa.float64()))]
        return work

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("languages", ArrayType(StringType())), StructField("shares", ArrayType(DoubleType()))]
    return map_texts(docs, start, fields, carry)
