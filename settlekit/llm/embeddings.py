"""Links near-equal embedding vectors within their label.

Every vector is turned by one random rotation and stored as the signs of its
coordinates, with a correction factor: how well the signs stand for it. From
the signs of one vector and the turned other one follows an unbiased estimate
of their inner product, with a bound on its error. Pairs whose bound stays
below the threshold are settled by that; only the others are computed in full,
in double precision.

Equal vectors are one row with a count, and large labels are dealt into parts
that meet pair by pair, so memory stays bounded for a label of any size. The
estimates of a label grow with the square of its distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.buckets import Links, split_buckets
from settlekit.operators.graph import connected_components

THRESHOLD = 0.98
# Errors this many times their scale do not occur in practice (about once in 10^9 pairs).
CONFIDENCE = 6.0
PART_ROWS = 2048
TILE = 1024
CODE_BITS = 64  # at least; longer vectors get as many as they have dimensions


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same one for the same size everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turned vectors, their signs as bits, and the correction factor of each."""
    size = max(CODE_BITS, unit.shape[1])
    turned = np.pad(unit, ((0, 0), (0, size - unit.shape[1]))) @ rotation(size).T
    return turned.astype(np.float32), np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(size)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, confidence: float = CONFIDENCE):
    """Pairs of unit vectors (row of ``left``, row of ``right``) with an inner product of ``threshold`` or more."""
    turned = codes(left)[0]
    _, bits, factor = codes(right)
    size = turned.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(np.float32(size))
    error = confidence * np.sqrt(np.maximum(0, 1 - factor ** 2) / (size - 1)) / factor
    found = []
    for i in range(0, len(left), TILE):
        for j in range(0, len(right), TILE):
            estimate = turned[i:i + TILE] @ signs[j:j + TILE].T / factor[j:j + TILE].astype(np.float32)
            a, b = np.nonzero(estimate + error[j:j + TILE].astype(np.float32) >= threshold)
            for k in range(0, len(a), 1 << 16):
                x, y = a[k:k + (1 << 16)] + i, b[k:k + (1 << 16)] + j
                close = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
                found.append((x[close], y[close]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found)) or (
        np.zeros(0, np.int64),) * 2


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links of one pair of parts: how many each vector has, and the least one it is joined to."""
        own, ids, copies = (table.column(c).to_numpy() for c in ("part", "first", "copies"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = table.column("part_a")[0].as_py(), table.column("part_b")[0].as_py()
        order = np.argsort(ids)
        left, right = (order[own[order] == p] for p in (a, b))
        x, y = close_pairs(vectors[left], vectors[right], threshold) if len(left) and len(right) else ((), ())
        x, y = left[np.asarray(x, np.int64)], right[np.asarray(y, np.int64)]
        if a == b:  # each pair was seen from both sides, in which rounding may differ
            low, high = np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])
            pairs = np.unique(np.stack([low, high], 1)[low != high], axis=0)
            at = np.searchsorted(ids[order], pairs)
            x, y = order[at[:, 0]], order[at[:, 1]]
        n = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        links = Links(len(ids))
        links.add(x, y)
        return pa.table({"first": ids, "n": n.astype(np.int64), "joined": ids[links.least]})

    return run


def near_equal_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                       threshold: float = THRESHOLD) -> DataFrame:
    """Links vectors of the same label whose cosine is ``threshold`` or more.

    Returns one row per vector: ``key``, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (the least key reachable through links) and
    ``kept`` (whether that is its own). Vectors without a label, and those
    that are null, empty, zero or hold a null or non-finite component, link
    with nothing; neither do vectors of different length.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("key").isNotNull(), F.lit(False))
    distinct = (rows.where(sound).groupBy("label", "vector")
                .agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                .withColumn("size", F.size("vector")).checkpoint())
    found = (split_buckets(distinct, ["label", "size"], "first", PART_ROWS)
             .groupBy("label", "size", "part_a", "part_b")
             .applyInArrow(_compare(threshold), "first long, n long, joined long").checkpoint())
    groups = connected_components(found, "first", "joined")
    # The least vector of a component stands first among its copies, so its key is the least one.
    known = (distinct.join(found.groupBy("first").agg(F.sum("n").alias("n")), "first", "left")
             .join(groups, F.col("first") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    linked = rows.where(sound).join(known, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~sound).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))
