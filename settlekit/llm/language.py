"""Language identification: multinomial naive Bayes over hashed letter n-grams.

Training counts the n-grams of labelled texts per language in Spark and keeps
a matrix of log probabilities (buckets by languages), whose size is fixed by
the number of buckets. Prediction looks the n-grams of many texts up at once
and sums their rows per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from settlekit.llm.arrow import map_text

UNDETERMINED = "und"
BUCKET_BITS = 15
TRAIN_ROWS = 5_000  # about so many training texts per language, picked by a hash of the text
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_HAS_LETTER = regex.compile(rb"[A-Za-z]").search
_HAS_WIDE_LETTER = regex.compile(r"\p{L}").search
_SPACE = 32


def _letter_table() -> np.ndarray:
    """Every code point as itself if it is a letter, else as a space."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.uint32)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and bool(_HAS_LETTER(text) or _HAS_WIDE_LETTER(text.decode()))


class Grams:
    """Buckets of the three-letter sequences of texts, runs of other characters as one space."""

    def __init__(self):
        self._letters = _letter_table()

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of all n-grams in a row, by text, and the text of each."""
        lowered = [" " if not t else f" {t.decode().lower()} " for t in texts]
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
        code = self._letters[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
        real = np.ones(len(code), bool)
        real[1:] = (code[1:] != _SPACE) | (code[:-1] != _SPACE) | (owner[1:] != owner[:-1])
        code, owner = code[real], owner[real]
        hashes = code * _FACTORS[0]
        pairs = hashes[1:] ^ (code[:-1] * _FACTORS[1])
        triples = pairs[1:] ^ (code[:-2] * _FACTORS[2])
        inside = owner[2:] == owner[:-2]
        mixed = triples[inside]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        return (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), owner[2:][inside]


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per language (rows) and bucket (columns), and each language's prior."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray

    def scores(self, buckets: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Posterior probabilities, one row per text."""
        total = np.stack([np.bincount(owner, row[buckets], n) for row in self.weights], 1) + self.priors
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def train(docs: DataFrame, text: str = "text", label: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learns from the rows whose text and label are not null.

    Of each language about ``rows`` texts are read, those with the smallest
    hashes of their text, so that the choice does not depend on file order.
    Rare languages are read whole. Copies of a text count once. An empty input gives a model without
    languages, which predicts ``und`` only.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    distinct = labelled.select("label", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["label"]: r["n"] for r in distinct.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0))
    languages = tuple(sorted(sizes))
    number = {lang: i for i, lang in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows / sizes[lang]))])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20)).distinct()

    def count(batches):
        grams, totals = Grams(), np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            labels = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            texts = batch.column(0).to_pylist()
            for i in range(0, len(texts), 500):
                buckets, owner = grams(texts[i:i + 500])
                totals += np.bincount(labels[i:][owner] << BUCKET_BITS | buckets,
                                      minlength=totals.size).reshape(totals.shape)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["cell", "n"])

    cells = (picked.select(F.col("text").cast("binary"), "label").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(len(languages) << BUCKET_BITS, 0.5)
    counts[cells["cell"].to_numpy(np.int64)] += cells["n"].to_numpy(np.int64)
    counts = counts.reshape(len(languages), -1)
    priors = np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values()))
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)), priors)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language.

    A null text, and one without a letter, gets ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        grams, known = Grams(), shared.value

        def block(texts):
            if not known.languages:
                return {"lang_pred": pa.array([UNDETERMINED] * len(texts)), "score": pa.array([0.0] * len(texts))}
            found = known.scores(*grams(texts), len(texts))
            best = found.argmax(1)
            fit = [has_letter(t) for t in texts]
            return {"lang_pred": pa.array([known.languages[b] if f else UNDETERMINED for b, f in zip(best, fit)]),
                    "score": pa.array(np.where(fit, found[np.arange(len(texts)), best], 0.0))}

        return block

    return map_text(docs, text, "lang_pred string, score double", make, block_bytes=2 << 20)


def remainder(column: Column | str, parts: int) -> Column:
    """A fold number: the CRC-32 of a value's text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")) if isinstance(column, str)
                  else F.crc32(column.cast("string").cast("binary")), F.lit(parts))
