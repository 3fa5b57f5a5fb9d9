"""Whitens vectors: their principal components, each scaled to unit variance.

The covariance comes from one pass. Every task centres its vectors at their
own mean before it multiplies them, and such parts are merged with a
correction for the distance of their means, so a large common offset costs no
digits. Its eigenvectors are first taken in single precision and then refined
by matrix products in more than double precision, each step of which squares
the error. Eigenvalues too close together for such a step are separated by a
small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from settlekit.llm.arrow import blocks, free_name

MERGING_TASKS = 16
BLOCK_ENTRIES = 1 << 22
MOST_STEPS = 12
PRECISE = 2.0 ** -58
_PART = "size int, n long, total array<double>, products array<double>"


@dataclass
class Moments:
    """Number and sum of some vectors, and the products of their distances from their mean."""

    n: int
    total: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        total = vectors.sum(0)
        apart = vectors - total / len(vectors)
        return cls(len(vectors), total, apart.T @ apart)

    def merge(self, other: Moments) -> Moments:
        apart = self.total / self.n - other.total / other.n
        weight = self.n * other.n / (self.n + other.n)
        return Moments(self.n + other.n, self.total + other.total,
                       self.products + other.products + weight * np.outer(apart, apart))


@dataclass(frozen=True)
class Whitening:
    """Principal components as columns, by falling variance, with what they were fitted on."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """The share of all variance that each component has."""
        return [float(v / self.trace) for v in self.variances]


def _matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows whose vector is sound, with their vectors in double precision; vectors of one length at a time.

    Vectors that are null or empty, or hold a null or non-finite entry, are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for part in blocks(lengths.tolist(), BLOCK_ENTRIES):
        piece = lengths[part]
        flat = column.slice(part.start, part.stop - part.start).flatten().cast(pa.float64())
        entries = flat.to_numpy(zero_copy_only=False)  # null becomes NaN
        ends = np.cumsum(piece)
        for size in np.unique(piece[piece > 0]):
            rows = np.flatnonzero(piece == size)
            vectors = entries[(ends[rows] - size)[:, None] + np.arange(size)]
            sound = np.isfinite(vectors).all(1)
            if sound.any():
                yield rows[sound] + part.start, vectors[sound]


def _as_rows(found: dict[int, Moments]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(list(found), pa.int32()), pa.array([m.n for m in found.values()], pa.int64()),
        pa.array([m.total for m in found.values()], pa.list_(pa.float64())),
        pa.array([m.products.ravel() for m in found.values()], pa.list_(pa.float64()))],
        names=["size", "n", "total", "products"])


def _merged(rows: Iterable[dict]) -> dict[int, Moments]:
    """Parts by vector length, each length merged to one."""
    found: dict[int, Moments] = {}
    for row in rows:
        size = row["size"]
        part = Moments(row["n"], np.array(row["total"]), np.array(row["products"]).reshape(size, size))
        found[size] = found[size].merge(part) if size in found else part
    return found


def moments(vectors: DataFrame, vector: str) -> Moments | None:
    """The moments of a column's sound vectors, of those of the commonest length; None if there are none."""
    def part(batches):
        found: dict[int, Moments] = {}
        for batch in batches:
            for _, matrix in _matrices(batch.column(0)):
                size, new = matrix.shape[1], Moments.of(matrix)
                found[size] = found[size].merge(new) if size in found else new
        yield _as_rows(found)

    def merge(batches):
        yield _as_rows(_merged(row for batch in batches for row in batch.to_pylist()))

    parts = vectors.select(F.col(f"`{vector}`").alias("vector")).mapInArrow(part, _PART)
    # Only a few parts reach the driver, however many tasks read the table.
    found = _merged(r.asDict() for r in parts.repartition(MERGING_TASKS).mapInArrow(merge, _PART).collect())
    return max(found.values(), key=lambda m: (m.n, len(m.total)), default=None)


def _slices(a: np.ndarray, axis: int) -> list[np.ndarray]:
    """Three matrices that add up to ``a``, each with so few digits that products of them are exact."""
    bits = (53 - int(np.ceil(np.log2(max(2, a.shape[axis]))))) // 2
    found = []
    for _ in range(3):
        greatest = np.abs(a).max(axis, keepdims=True).astype(np.float64)
        unit = np.exp2(np.ceil(np.log2(np.where(greatest > 0, greatest, 1.0))) - bits)
        part = np.rint(a / unit).astype(np.float64) * unit
        found.append(part)
        a = a - part
    return found


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product in extended precision, made of exact products in double precision."""
    left, right = _slices(a, 1), _slices(b, 0)
    out = np.zeros((a.shape[0], b.shape[1]), np.longdouble)
    for i, j in ((2, 0), (1, 1), (0, 2), (1, 0), (0, 1), (0, 0)):  # the smallest first
        out += left[i] @ right[j]
    return out


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix, and its unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = (matrix / scale).astype(np.longdouble)
    a = (a + a.T) / 2
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size, rest = np.linalg.norm(a.astype(np.float64)), np.inf
    for _ in range(MOST_STEPS):
        off = np.eye(len(a)) - product(x.T, x)
        seen = product(x.T, product(a, x))
        values = np.diag(seen) / (1 - np.diag(off))
        bound = 2 * (np.linalg.norm((seen - np.diag(values)).astype(np.float64))
                     + size * np.linalg.norm(off.astype(np.float64)))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= bound
        step = np.where(close, off / 2, (seen + values[None, :] * off) / np.where(close, 1, gap))
        # Of a close pair's rotation only rounding may be left, which must not make the two less orthogonal.
        step = (step - step.T + off) / 2
        x = x + product(x, step)
        last, rest = rest, np.abs(step).max()
        # Neighbours within the bound are told apart inside the space they span together.
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1):
            if len(group) > 1:
                shifted = a - np.eye(len(a)) * values[group].mean()
                inner = product(x[:, group].T, product(shifted, x[:, group]))
                spread = np.abs(inner).max()
                if spread > PRECISE:
                    turn = np.linalg.eigh((inner / spread).astype(np.float64))[1]
                    x[:, group] = product(x[:, group], turn.astype(np.longdouble))
                    rest = max(rest, np.abs(np.abs(turn) - np.eye(len(group))).max())
        if rest <= PRECISE or rest > last / 2:
            break
    x = x + product(x, np.eye(len(a)) - product(x.T, x)) / 2
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening | None:
    """Fits the first ``components`` principal components; None if there is no sound vector.

    Null and empty vectors, those with a null or non-finite entry, and those of
    another length than most are not used. Components without variance, as
    among fewer vectors than dimensions, are left out.
    """
    known = moments(vectors, vector)
    if known is None:
        return None
    values, directions = eigen(known.products / known.n)
    trace = float(np.trace(known.products) / known.n)
    most = int((values[:components] > len(values) * np.finfo(np.float64).eps * trace).sum())
    return Whitening(known.n, known.total, values[:most], directions[:, :most], trace)


def whiten(vectors: DataFrame, vector: str, model: Whitening | None) -> DataFrame:
    """Adds ``whitened``: each vector's distance from the mean along every component, in standard deviations.

    Rows whose vector was not fit to be used by :func:`fit` are left out; so is
    every row without a model. A column of the new name is replaced.
    """
    kept = [c for c in vectors.columns if c.lower() != "whitened"]
    source = vectors.select(*[F.col(f"`{c}`") for c in kept],
                            F.col(f"`{vector}`").alias(free_name([*kept, "whitened"], "_vector")))
    schema = StructType([*source.schema[:len(kept)], *StructType.fromDDL("whitened array<double>")])
    if model is None:
        return source.where("false").select(*kept, F.lit(None).cast("array<double>").alias("whitened"))
    mean = model.total / model.n
    turned = model.components / np.sqrt(model.variances)

    def run(batches):
        for batch in batches:
            for rows, matrix in _matrices(batch.column(len(kept))):
                if matrix.shape[1] != len(mean):
                    continue
                new = (matrix - mean) @ turned
                ends = np.arange(len(rows) + 1, dtype=np.int32) * new.shape[1]
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(new.ravel()))
                same = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*same.columns[:len(kept)], found], names=[*kept, "whitened"])

    return source.mapInArrow(run, schema)


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most; None without any."""
    known = moments(whitened, "whitened")
    return None if known is None else float(np.abs(known.products / known.n - np.eye(len(known.total))).max())
