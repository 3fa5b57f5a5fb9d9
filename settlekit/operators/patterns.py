"""Combinations of attribute values that go with an unusual outcome.

A combination is no more frequent than any value in it. So values that are too
rare on their own are blanked first, which leaves few distinct rows, and only
subsets of these are counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F


def _times(c: Column | int, factor: int) -> Column:
    return (F.lit(c) if isinstance(c, int) else c).cast("decimal(38,0)") * factor


def frequent_patterns(records: DataFrame, attributes: Sequence[str], outcome: str, least_share: Fraction,
                      least_lift: Fraction) -> DataFrame:
    """Patterns that hold for enough of the records with the outcome, and have it often enough.

    ``outcome`` is 1 or 0. A pattern fixes one or more attributes; NULL belongs to
    none. It is returned if at least ``least_share`` of all records with the outcome
    fit it, and its rate is at least ``least_lift`` times that of all records, both
    compared in whole numbers. Columns: the attributes, NULL where left open;
    ``records`` and ``failed``, its counts; ``failure_rate`` and ``lift``.
    """
    counted = records.groupBy(*attributes).agg(F.count("*").alias("records"), F.sum(outcome).cast("long").alias("failed"))
    counted = counted.checkpoint()
    total = counted.agg(F.sum("records").alias("records"), F.sum("failed").alias("failed")).first()
    if not total.failed:
        return counted.limit(0).select("*", F.lit(0.0).alias("failure_rate"), F.lit(0.0).alias("lift"))
    enough = _times(F.col("failed"), least_share.denominator) >= total.failed * least_share.numerator
    for name in attributes:
        # At least ``least_share`` of the failed records each, so these are few.
        frequent = (counted.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("failed").alias("failed"))
                    .where(enough).select(F.col(name).alias("_frequent")))
        counted = counted.join(frequent, F.col(name) == F.col("_frequent"), "left").withColumn(name, F.col("_frequent")).drop("_frequent")
    counted = counted.groupBy(*attributes).agg(F.sum("records").alias("records"), F.sum("failed").alias("failed"))
    subsets = [kept for n in range(1, len(attributes) + 1) for kept in combinations(attributes, n)]
    views = F.explode(F.array_compact(F.array(*[
        F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in kept]),
               F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(counted.schema[c].dataType)).alias(c) for c in attributes]))
        for kept in subsets]))).alias("pattern")
    rate, overall = F.col("failed") / F.col("records"), total.failed / total.records
    unusual = (_times(F.col("failed"), total.records * least_lift.denominator)
               >= _times(F.col("records"), total.failed * least_lift.numerator))
    return (counted.select(views, "records", "failed").groupBy(*[F.col(f"pattern.{c}").alias(c) for c in attributes])
            .agg(F.sum("records").alias("records"), F.sum("failed").alias("failed")).where(enough & unusual)
            .select("*", rate.alias("failure_rate"), (rate / overall).alias("lift")))
