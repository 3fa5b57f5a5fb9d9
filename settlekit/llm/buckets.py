"""Compares the rows of each bucket with each other, however large the bucket.

Rows of a bucket may have to meet in pairs, but a bucket can hold a large part
of all rows. Buckets over a number of rows are therefore dealt into parts, and
each pair of parts becomes a bucket of its own, so that every two rows still
meet exactly once and no task holds more than two parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

PART_ROWS = 4096


def split_buckets(rows: DataFrame, keys: list[str], spread: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Adds ``part_a``, ``part_b`` (the bucket's pair of parts) and ``part`` (the row's own).

    ``spread`` is a column whose hash deals the rows of a large bucket. Two
    rows of different parts meet in one pair of parts; rows of the same part
    meet in the pair of that part with itself.
    """
    large = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > part_rows)
    parts = F.coalesce(F.ceil(F.col("_n") / part_rows), F.lit(1)).cast("int")
    return (rows.join(large, keys, "left").withColumn("_parts", parts)
            .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), spread), F.col("_parts")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("part_a", F.least("part", "_other")).withColumn("part_b", F.greatest("part", "_other"))
            .drop("_n", "_parts", "_other"))


class Links:
    """Which of n items are linked, directly or through others; labels are the least item."""

    def __init__(self, n: int):
        self.least = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Links the items of ``a`` to those of ``b``, one by one."""
        least = self.least
        while len(a):
            x, y = least[a], least[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while True:
                shorter = least[least]
                if np.array_equal(shorter, least):
                    break
                least[:] = shorter
