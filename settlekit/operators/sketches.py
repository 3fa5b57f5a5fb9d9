"""Approximate aggregates with stated error bounds.

All are Spark's mergeable sketches, so each is combined map-side and a hot
group (the marketplace merchant, a busy day) never gathers its raw values in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well
# inside a 5% relative error.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000, far inside 1% of n.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: str | Column, qs: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array of values present in the group at the requested quantiles."""
    return F.percentile_approx(c, list(qs), accuracy)
