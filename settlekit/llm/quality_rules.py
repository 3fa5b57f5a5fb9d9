"""Rejects repetitive or incompressible documents by how well they compress.

Each text is compressed whole and in fixed chunks. A text is rejected when a
ratio (bytes in, bytes out) leaves the band for its length: running prose
stays well inside, while repeated words and lines compress far better and
random or encoded data far worse. A base rule rejects texts of very few words
and those with many words in repeated five-word windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from settlekit.llm.arrow import map_text, per_text, word_codes

# Least ratio accepted, by text length in bytes and in a straight line between: over that of encoded
# data, under that of prose. The two cannot be told apart in texts below about 128 bytes.
LEAST = ((64, 0.8), (96, 0.9), (128, 0.98), (200, 1.14), (256, 1.19), (512, 1.3), (1024, 1.42), (2048, 1.47), (4096, 1.5))
# Greatest ratio accepted, in the same way: long texts share more of their vocabulary. Prose stays below,
# as do texts of one subject; lists, templates and texts that go round in circles lie above.
GREATEST = ((128, 1.5), (256, 1.75), (512, 1.9), (1024, 2.05), (2048, 2.2), (4096, 2.3), (8192, 2.45), (16384, 2.6),
            (65536, 2.9), (1 << 20, 3.2), (1 << 24, 3.5))
CHUNK_BYTES = 4096
CHUNK_BAND = (1.5, 2.8)
LEVEL = 3
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a letter


def repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a five-word window its text holds more than once."""
    n = len(codes) - WINDOW + 1
    covered = np.zeros(len(codes) + 1, np.int64)
    if n > 0:
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        at = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
        wide = codes.astype(np.int64)
        # Ranks of word pairs stay below the number of words, so that two fit into one integer.
        pair = np.unique(wide[:-1] << 32 | wide[1:], return_inverse=True)[1]
        four = np.unique(pair[at] << 32 | pair[at + 2], return_inverse=True)[1]
        five = np.unique(four << 32 | wide[at + 4], return_inverse=True)[1]
        key = five << 32 | owner[at]
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        np.add.at(covered, at[again], 1)
        np.add.at(covered, at[again] + WINDOW, -1)
    return per_text(np.cumsum(covered)[:-1] > 0, starts)


def compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float, bool]:
    """The whole text's ratio, the chunks' least and greatest, and whether all lie in their bands.

    The last chunk ends with the text, so it may overlap the one before it.
    """
    if not text:
        return 0.0, 0.0, 0.0, False
    size = len(text)
    ratio = size / len(compressor.compress(text))
    least = np.interp(size, *zip(*LEAST)) if size > LEAST[0][0] else 0.0
    most = np.interp(np.log2(size), *zip(*[(np.log2(n), limit) for n, limit in GREATEST]))
    starts = [*range(0, size - CHUNK_BYTES, CHUNK_BYTES), size - CHUNK_BYTES] if size >= CHUNK_BYTES else []
    chunks = [CHUNK_BYTES / len(compressor.compress(text[i:i + CHUNK_BYTES])) for i in starts] or [ratio]
    fits = least <= ratio <= most and (size < CHUNK_BYTES or (
        CHUNK_BAND[0] <= min(chunks) and max(chunks) <= CHUNK_BAND[1]))
    return ratio, min(chunks), max(chunks), bool(fits)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts, ratios and verdicts of each whole text.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` are counts; ``base_failed`` is true below ten words or
    with over a fifth of the words repeated; ``kept`` is false then, and where
    a compression ratio lies outside its band. A null text counts as empty.
    """
    def make():
        compressor = zstandard.ZstdCompressor(level=LEVEL)

        def block(texts):
            texts = [t or b"" for t in texts]
            codes, starts, _ = word_codes(texts)
            n_words, repeated = np.diff(starts), repeated_words(codes, starts)
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            failed = (n_words < 10) | (100 * repeated > 20 * n_words)
            ratios = [compression(t, compressor) for t in texts]
            return {
                "n_words": pa.array(n_words, pa.int64()),
                "word_chars": pa.array([len(t.translate(None, _NOT_COUNTED)) for t in texts], pa.int64()),
                "n_symbols": pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                "n_dup_lines": pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                "n_repeat_words": pa.array(repeated, pa.int64()),
                "base_failed": pa.array(failed),
                "kept": pa.array([r[3] and not f for r, f in zip(ratios, failed)], pa.bool_()),
                "ratio": pa.array([r[0] for r in ratios]),
                "least_chunk_ratio": pa.array([r[1] for r in ratios]),
                "greatest_chunk_ratio": pa.array([r[2] for r in ratios])}

        return block

    return map_text(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
                    "least_chunk_ratio double, greatest_chunk_ratio double", make)
