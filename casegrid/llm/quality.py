"""Quality rules: fixed rules on counts, then a classifier over hashed word and character n-grams.

The classifier is a logistic regression on the presence of hashed features, trained on labelled
documents and calibrated on a part of them that training leaves out. Documents are scored where
they are, in Arrow batches, against fixed thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField

from casegrid.llm.texts import (column, encoded, hash_strings, map_texts, mix, owners, split_words,
                                string_bytes, sums, window_hashes)

SYMBOLS = "[#*$%&|<>]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
TRIMMED = ".,;:!?\"'()[]"
#: Features by kind: word unigrams, word bigrams, character 4-grams.
BITS = 18
KINDS = 3
FEATURES = KINDS << BITS

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class QualityModel:
    """Feature weights and calibration of the two verdicts: well written, and toxic.

    A model without labelled documents has no weights; it calls every document well written.
    """

    weights: np.ndarray | None = None      # features x 2
    scale: np.ndarray | None = None        # slope and offset of the calibration, 2 x 2

    def probabilities(self, keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """P(well written) and P(toxic) for ``count`` documents with these features."""
        if self.weights is None:
            return np.ones(count), np.zeros(count)
        raw = _raw_scores(keys, count, self.weights)
        return tuple(_sigmoid(raw[:, k] * self.scale[k, 0] + self.scale[k, 1]) for k in (0, 1))


def repeated_words(codes: np.ndarray, starts: np.ndarray, size: int = 8) -> np.ndarray:
    """Words per document that lie in a window of ``size`` words found twice or more in it."""
    hashes, at = window_hashes(mix(codes + 1), starts, size)
    keys = hashes ^ mix(owners(starts)[at] + 7919)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + size, -1)
    return sums(np.cumsum(change[:-1]) > 0, starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines per document that have a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    distinct, codes = encoded(lists.flatten())
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    worded = pc.match_substring_regex(distinct, NOT_SPACE).to_numpy(zero_copy_only=False)[codes]
    keys = (owners(starts) * len(distinct) + codes)[worded]
    first = np.unique(keys) // max(len(distinct), 1)
    return sums(worded, starts) - np.bincount(first, minlength=len(texts))


def measures(texts: pa.Array, words: pa.Array, codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The arrays named in ``MEASURES``."""
    letters = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)
    return [np.diff(starts), sums(letters[codes], starts), symbols, repeated_lines(texts),
            repeated_words(codes, starts)]


def feature_keys(texts: pa.Array, words: pa.Array, codes: np.ndarray, starts: np.ndarray,
                 used: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct (document * FEATURES + feature) of the batch, of the ``used`` features or all.

    Words count in lower case and without punctuation around them; characters count as bytes.
    """
    bucket = lambda hashes: (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    def keys(owner: np.ndarray, feature: np.ndarray) -> np.ndarray:
        if used is not None:
            wanted = used[feature]
            owner, feature = owner[wanted], feature[wanted]
        return np.unique(owner * FEATURES + feature)

    owner = owners(starts)
    values = hash_strings(pc.utf8_lower(pc.utf8_trim(words, characters=TRIMMED)))[codes]
    pairs, at = window_hashes(values, starts, 2)
    found = [keys(owner, bucket(values)), keys(owner[at], (1 << BITS) + bucket(pairs))]
    data, ends = string_bytes(texts)
    place = owners(ends)
    for a in range(0, len(data) - 3, 1 << 20):  # in blocks, as one text may be very long
        b = min(a + (1 << 20), len(data) - 3)
        gram = sum(data[a + k:b + k].astype(np.uint32) << np.uint32(8 * k) for k in range(4))
        whole = place[a:b] == place[a + 3:b + 3]
        feature = (gram * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        found.append(keys(place[a:b][whole], (2 << BITS) + feature[whole].astype(np.int64)))
    return np.unique(np.concatenate(found))


def _raw_scores(keys: np.ndarray, count: int, weights: np.ndarray) -> np.ndarray:
    owner, feature = np.divmod(keys, FEATURES)
    return np.stack([np.bincount(owner, weights[feature, k], count) for k in range(weights.shape[1])], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, steps: int = 200,
                min_z: float = 5.0, penalty: float = 1e-3) -> QualityModel:
    """Trains the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id``, ``quality`` (1: well written) and ``toxic`` (1: toxic); rows with a
    null in them are left out. The sample is the labelled rows of smallest hashed id, so it is the
    same in every run. Features are hashed on the executors. A fifth of the sample calibrates.
    """
    chosen = (labels.select("doc_id", column("quality").cast("int").alias("quality"),
                            column("toxic").cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start():
        def work(texts):
            words, starts = split_words(texts)
            distinct, codes = encoded(words)
            keys = feature_keys(texts, distinct, codes, starts)
            owner = np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)
            return [[(keys[a:b] - k * FEATURES).astype(np.int32).tobytes()
                     for k, (a, b) in enumerate(zip(owner, owner[1:]))]]
        return work

    rows = map_texts(sample, start, [StructField("features", BinaryType())],
                     carry=["doc_id", "quality", "toxic"]).select("document.*", "features").collect()
    if not rows:
        return QualityModel()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    held = np.arange(len(rows)) % 5 == 4
    lists = [np.frombuffer(r.features, np.int32) for r in rows]
    truth = np.array([[r.quality, r.toxic] for r in rows], float) > 0
    pack = lambda which: np.concatenate([lists[i].astype(np.int64) + k * FEATURES for k, i in enumerate(which)]
                                        or [np.empty(0, np.int64)])
    train, test = np.flatnonzero(~held), np.flatnonzero(held)
    weights = _train(pack(train), truth[train], steps, min_z, penalty)
    if not len(test):
        return QualityModel(weights, np.array([[1.0, 0.0]] * 2))
    raw = _raw_scores(pack(test), len(test), weights)
    return QualityModel(weights, np.array([_calibrate(raw[:, k], truth[test, k]) for k in (0, 1)]))


def _train(keys: np.ndarray, truth: np.ndarray, steps: int, min_z: float, penalty: float) -> np.ndarray:
    """Logistic regression on the features whose presence differs between the classes.

    A feature takes part if the difference is at least ``min_z`` standard errors. Full-batch
    gradient steps with per-weight scaling (Adam).
    """
    owner, feature = np.divmod(keys, FEATURES)
    count, weights = len(truth), np.zeros((FEATURES, truth.shape[1]))
    everywhere = np.bincount(feature, minlength=FEATURES)
    for k in range(truth.shape[1]):
        positive = truth[:, k].sum()
        if not 0 < positive < count:
            continue
        there = np.bincount(feature[truth[owner, k]], minlength=FEATURES)
        rate = everywhere / count
        error = np.sqrt(rate * (1 - rate) * (1 / positive + 1 / (count - positive))) + 1e-9
        gap = np.abs(there / positive - (everywhere - there) / (count - positive))
        telling = ((gap >= min_z * error) & (everywhere > 1))[feature]
        used, own = np.unique(feature[telling], return_inverse=True)
        row = owner[telling]
        share = np.where(truth[:, k], 0.5 / positive, 0.5 / (count - positive))
        w, m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
        for step in range(1, steps + 1):
            miss = (_sigmoid(np.bincount(row, w[own], count) + w[-1]) - truth[:, k]) * share
            gradient = np.append(np.bincount(own, miss[row], len(used)), miss.sum()) + penalty * w
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
            w -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        weights[used, k] = w[:-1]
    return weights


def _calibrate(raw: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt scaling, by Newton steps)."""
    good, bad = truth.sum(), (~truth).sum()
    target = np.where(truth, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = max(raw.std(), 1e-9)
    x = np.stack([raw / spread, np.ones(len(raw))], axis=1)
    ab = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ ab)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        ab = ab - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * ab), -2, 2)
    return ab[0] / spread, ab[1]


def judge_quality(docs: DataFrame, model: QualityModel, carry: list[str] | None = None,
                  min_words: int = 20, max_repeat_percent: int = 30, min_good: float = 0.5,
                  max_toxic: float = 0.5) -> DataFrame:
    """Counts, both probabilities and the verdict for every document.

    Columns: ``document`` (the carried columns of ``docs``), those of ``MEASURES``,
    ``base_failed``, ``p_good``, ``p_toxic`` and ``kept``. A document fails the base rules with
    fewer than ``min_words`` words, or if over ``max_repeat_percent`` % of them lie in repeated
    windows. A null or empty text has no words, so it fails. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        used = None if shared.value.weights is None else shared.value.weights.any(axis=1)

        def work(texts):
            words, starts = split_words(texts)
            distinct, codes = encoded(words)
            counts = measures(texts, distinct, codes, starts)
            failed = (counts[0] < min_words) | (100 * counts[4] > max_repeat_percent * counts[0])
            good, toxic = shared.value.probabilities(feature_keys(texts, distinct, codes, starts, used), len(texts))
            return [*counts, failed, good, toxic, ~failed & (good >= min_good) & (toxic <= max_toxic)]
        return work

    fields = [*[StructField(m, LongType()) for m in MEASURES], StructField("base_failed", BooleanType()),
              StructField("p_good", DoubleType()), StructField("p_toxic", DoubleType()),
              StructField("kept", BooleanType())]
    return map_texts(docs, start, fields, carry)
