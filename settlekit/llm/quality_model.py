"""Scores document quality with a linear classifier over n-gram indicators.

Each n-gram that a text holds counts once, scaled by its naive Bayes weight:
the log of how much more often texts of one class hold it than the other's. A
linear support vector machine is then fitted to the scaled indicators by dual
coordinate descent, and a logistic curve turns its margins into scores.

The n-grams are words, and one to three consecutive word shapes: a word's
letters, digits and marks in order, each run as one sign, with a sign for a
word that repeats the one before it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.arrow import map_text, word_codes

BUCKET_BITS = 18
TRAIN_ROWS = 10_000  # labelled texts that the model is fitted to, picked by a hash of their key
EPOCHS = 15
COST = 1.0
_REPEAT = np.uint64(0x9E3779B97F4A7C15)


def shape(word: str) -> str:
    """``Hello,`` and ``Then,`` are ``Aa,``; a mark is itself, and a run of one kind one sign."""
    signs = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return "".join(sign for sign, _ in groupby(signs))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def indicators(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of n-grams that the texts hold, each once per text, and where each text's begin."""
    codes, starts, distinct = word_codes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    words = np.array([zlib.crc32(w.lower().encode()) for w in distinct], np.uint64)[codes]
    forms = np.array([zlib.crc32(shape(w).encode(), 1) for w in distinct], np.uint64)[codes]
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    forms = np.where(same, forms ^ _REPEAT, forms)
    grams, owners = [_mix(words), _mix(forms + np.uint64(1))], [owner, owner]
    chain = forms
    for n in (2, 3):
        chain = _mix(chain[:-1]) + forms[n - 1:] if len(chain) else chain
        inside = owner[n - 1:] == owner[:len(owner) - n + 1] if len(owner) >= n else np.zeros(0, bool)
        grams.append(_mix(chain[:len(inside)] + np.uint64(n))[inside])
        owners.append(owner[n - 1:][inside])
    shift = np.uint64(64 - BUCKET_BITS)
    cells = np.unique(np.concatenate(owners) << np.uint64(BUCKET_BITS) | np.concatenate(grams) >> shift)
    at = np.searchsorted(cells, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return (cells & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), at


@dataclass(frozen=True)
class QualityModel:
    """A weight for each bucket (naive Bayes and margin weights multiplied), and the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins(self.weights, self.bias, buckets, starts)
                                        + self.offset, -30, 30)))


def margins(weights: np.ndarray, bias: float, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's sum of weights, over the root of its number of n-grams, plus the bias."""
    sums = np.diff(np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])[starts])
    return sums / np.sqrt(np.maximum(1, np.diff(starts))) + bias


def fit(buckets: np.ndarray, starts: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fits the model to texts given by their n-grams; ``good`` tells those of the better class."""
    n, sign = len(good), np.where(good, 1.0, -1.0)
    if not n or good.all() or not good.any():
        share = (good.sum() + 1) / (n + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    owner = np.repeat(np.arange(n), np.diff(starts))
    held = [np.bincount(buckets[good[owner] == side], minlength=1 << BUCKET_BITS) + 1.0 for side in (True, False)]
    ratio = np.log(held[0] / held[0].sum()) - np.log(held[1] / held[1].sum())
    values = ratio[buckets] / np.sqrt(np.maximum(1, np.diff(starts)))[owner]
    # The bias is a feature of value 1. Both classes weigh the same in total.
    norm = np.bincount(owner, values ** 2, n) + 1
    limit = COST * np.where(good, n / (2 * good.sum()), n / (2 * (~good).sum()))
    weights, bias, alpha, rng = np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(n), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(n):
            at = slice(starts[i], starts[i + 1])
            gap = sign[i] * (weights[buckets[at]] @ values[at] + bias) - 1
            new = min(max(alpha[i] - gap / norm[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[buckets[at]] += step * values[at]
                bias += step
                alpha[i] = new
    weights *= ratio
    found = margins(weights, bias, buckets, starts)
    slope, offset = 1.0, 0.0
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):  # Newton steps of the logistic fit
        p = 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))
        q, d = p * (1 - p) + 1e-6, p - goal
        a, b, c = (q * found ** 2).sum() + 1e-3, (q * found).sum(), q.sum()
        g, h = (d * found).sum(), d.sum()
        slope, offset = slope - (c * g - b * h) / (a * c - b * b), offset - (a * h - b * g) / (a * c - b * b)
    return QualityModel(weights.astype(np.float32), float(bias), float(slope), float(offset))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAIN_ROWS) -> QualityModel:
    """Learns from at most ``rows`` labelled documents; rows without a label or text teach nothing.

    With no labels, or labels of one class only, every text gets the same score.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(rows))
    known = (docs.where(F.col(text).isNotNull()).select(key, text)
             .join(F.broadcast(picked), key))  # bounded by the limit above

    def make():
        def block(texts):
            buckets, starts = indicators(texts)
            return {"buckets": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(buckets))}

        return block

    table = map_text(known, text, "buckets array<int>", make, keep=[key, "_label"]).toArrow().sort_by(key)
    lists = table.column("buckets").combine_chunks()
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit(lists.flatten().to_numpy(), starts, table.column("_label").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``score``: how likely each whole text is of the better class. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: {"score": pa.array(shared.value.scores(*indicators(texts)), pa.float64())}

    return map_text(docs, text, "score double", make)
