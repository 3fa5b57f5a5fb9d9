"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint sums up the hashes of a text's word shingles: a bit is set when
over half of the hashes have it. Texts with the same fingerprint are one
class, and only distinct fingerprints are compared.

Two fingerprints that differ in at most r bits agree on one of r + 1 stretches
of bits, so each is put into a bucket for each of its stretches and compared
within them. In a bucket the fingerprints are ordered by their number of set
bits and compared tile by tile, by exclusive-or and bit count; tiles whose
numbers of set bits lie further apart than r are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.arrow import map_text
from settlekit.llm.buckets import Links, split_buckets
from settlekit.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
TILE = 512


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A-Z in lower case; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()][:len(words) - size + 1]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())])
    # Set bits are counted in stretches, so that a long text needs no matrix of all its bits.
    each, ones = np.frombuffer(hashes, np.uint8).reshape(-1, 8), np.zeros(BITS, np.int64)
    for i in range(0, len(each), 1 << 14):
        ones += np.unpackbits(each[i:i + (1 << 14)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(each)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``, as 16 hexadecimal digits; null and wordless texts get zero."""
    def make():
        return lambda texts: {"fingerprint": pa.array(
            [f"{fingerprint(t or b'', shingle_words):016x}" for t in texts])}

    return map_text(docs, text, "fingerprint string", make,
                    keep=[c for c in docs.columns if c != text])


def close_pairs(prints: np.ndarray, own: np.ndarray, max_distance: int, links: Links, base: int,
                tile: int = TILE) -> None:
    """Links fingerprints within ``max_distance`` bits; ``own`` is each one's part of the bucket.

    If the rows come from two parts, only rows of different parts are compared.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    across = own.min() != own.max()
    sides = [order[own[order] == own.min()], order[own[order] == own.max()]] if across else [order, order]
    ones = np.bitwise_count(prints).astype(int)
    for i in range(0, len(sides[0]), tile):
        a = sides[0][i:i + tile]
        for j in range(0 if across else i, len(sides[1]), tile):
            b = sides[1][j:j + tile]
            if ones[b[0]] - ones[a[-1]] > max_distance:
                break
            if ones[a[0]] - ones[b[-1]] > max_distance:
                continue
            x, y = np.nonzero(np.bitwise_count(prints[a][:, None] ^ prints[b][None, :]) <= max_distance)
            links.add(base + a[x], base + b[y])


def _compare(max_distance: int):
    def run(batches):
        """Rows come sorted by bucket; those of one task fit in memory as two integers and a key."""
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        stretch, value, a, b, part, prints = (table.column(c).to_numpy() for c in (
            "stretch", "value", "part_a", "part_b", "part", "print"))
        new = np.ones(len(prints), bool)
        new[1:] = (np.diff(stretch) != 0) | (np.diff(value) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)
        starts = np.append(np.flatnonzero(new), len(prints))
        links, unsigned = Links(len(prints)), prints.astype(np.int64).view(np.uint64)
        for i in np.flatnonzero(np.diff(starts) > 1):
            lo, hi = starts[i], starts[i + 1]
            own = part[lo:hi]
            if a[lo] == b[lo] or own.min() != own.max():
                close_pairs(unsigned[lo:hi], own, max_distance, links, lo)
        linked = np.flatnonzero(links.least != np.arange(len(prints)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[links.least[linked]])],
                                         names=["a", "b"])

    return run


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits, directly or through others.

    ``prints`` has distinct fingerprints as signed integers in ``print``.
    Returns ``(a, b)``; within a task only as many links as rows are kept.
    """
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    stretches = F.array(*[F.struct(
        F.lit(i).alias("stretch"),
        F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    bucketed = prints.select("print", F.inline(stretches))
    keys = ["stretch", "value", "part_a", "part_b"]
    return (split_buckets(bucketed, ["stretch", "value"], "print").repartition(*keys)
            .sortWithinPartitions(*keys).select(*keys, "part", "print")
            .mapInArrow(_compare(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per document: ``key``, ``fingerprint`` and
    ``component_id``, the smallest key reachable through links (its own if it
    has none). Null texts and texts without words share the fingerprint zero.
    """
    marked = fingerprints(docs.select(key, text), shingle_words, text).checkpoint()
    number = F.conv("fingerprint", 16, -10).cast("long")
    classes = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).withColumn("print", number).checkpoint()
    groups = connected_components(similar_fingerprints(classes.select("print"), max_distance), "a", "b")
    labelled = classes.join(groups, F.col("print") == F.col("node"), "left")
    firsts = labelled.where("component is not null").groupBy("component").agg(F.min("first").alias("_least"))
    joined = (labelled.join(firsts, "component", "left")
              .select("fingerprint", F.coalesce("_least", "first").alias("component_id")))
    return marked.join(joined, "fingerprint").select(key, "fingerprint", "component_id")
