"""Assignments that a join alone cannot express.

Subset assignment runs as a grouped pandas function over one transaction's
parts (groups independent by construction); one-to-one matching of the closest
rows is made of window functions.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from settlekit.functions.temporal import ntz


def _subset_within(cents: list[int], target: int, tol: int) -> tuple[int, ...] | None:
    """Indices of a subset of two or more parts whose sum is within ``tol`` of
    ``target``: all parts if they fit, else the fitting subset with most
    parts, ties to the smallest difference, then the earliest indices.

    Sums are taken from the last part back. For each sum that can still lead to
    the target, the most parts that give it are kept, and one bit a part says
    whether that takes the part. Time grows with parts times cents, not with the
    number of subsets.
    """
    if len(cents) < 2:
        return None
    if abs(sum(cents) - target) <= tol:
        return tuple(range(len(cents)))
    lowest = sum(c for c in cents if c < 0)
    size = min(sum(c for c in cents if c > 0), target + tol - lowest) - lowest + 1
    if lowest > target + tol or lowest + size <= target - tol:
        return None
    most = np.full(size, -1, np.int32)  # the place of a sum is its distance from the lowest one
    most[-lowest] = 0
    takes = []
    for c in reversed(cents):
        taken = np.full(size, -1, np.int32)
        if abs(c) < size:
            taken[max(c, 0):size + min(c, 0)] = most[max(-c, 0):size - max(c, 0)]
        taken[taken >= 0] += 1
        better = (taken >= 0) & (taken >= most)
        most = np.where(better, taken, most)
        takes.append(np.packbits(better))
    fits = [(-int(most[s - lowest]), abs(s - target), s) for s in range(target - tol, target + tol + 1)
            if 0 <= s - lowest < size and most[s - lowest] >= 2]
    found = []
    for count, difference, left in fits:
        if (count, difference) == min(fits)[:2]:
            chosen = []
            for i, (c, bits) in enumerate(zip(cents, reversed(takes))):
                place = left - lowest
                if bits[place >> 3] >> (7 - (place & 7)) & 1:
                    chosen.append(i)
                    left -= c
            found.append(tuple(chosen))
    return min(found, default=None)


def assign_parts(parts: pd.DataFrame, tolerance: Decimal) -> pd.DataFrame:
    """For one transaction's unmatched settled parts, the subset paying its amount."""
    parts = parts.sort_values("settlement_id", kind="mergesort").reset_index(drop=True)
    target = int(Decimal(parts["amount"].iloc[0]) * 100)
    cents = [int(Decimal(p) * 100) for p in parts["part_amount"]]
    chosen = _subset_within(cents, target, int(tolerance * 100))
    if chosen is None:
        return parts.iloc[0:0].assign(parts=[], parts_total=[], difference=[])
    out = parts.iloc[list(chosen)].copy()
    total = sum(Decimal(x) for x in out["part_amount"])
    out["parts"] = len(out)
    out["parts_total"] = total
    out["difference"] = total - Decimal(parts["amount"].iloc[0])
    return out


def closest_pairs(starts: DataFrame, ends: DataFrame, group: str, at: str, within_us: int) -> DataFrame:
    """Pairs each end with a start at or before it, the closest pairs first, each row once.

    ``starts`` and ``ends`` have the columns ``group``, ``at`` (a timestamp)
    and ``id``; only rows of equal group are paired, at most ``within_us``
    microseconds apart. Of equally close pairs, the one with the smaller end
    id, then start id, comes first. Returns ``start_id`` and ``end_id``.

    Taking the closest pairs first matches starts and ends like brackets, so
    no pair of candidates is ever listed: a running count of open brackets
    gives each row its depth, and at one depth every end belongs to the start
    just before it. Counts are summed per stretch of time first, so a group
    with very many rows is spread over many tasks.
    """
    rows = (starts.select(F.col(group).alias("g"), F.col(at).alias("at"), F.lit(1).alias("step"),
                          F.col("id").alias("start_id"))
            .unionByName(ends.select(F.col(group).alias("g"), F.col(at).alias("at"), F.lit(-1).alias("step"),
                                     F.col("id").alias("end_id")), allowMissingColumns=True))
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("at"))
    rows = rows.withColumn("stretch", F.floor(micros / F.lit(within_us)))
    order = [F.col("at"), F.col("step").desc(), F.col("start_id").desc(), F.col("end_id")]
    earlier = Window.partitionBy("g").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("g", "stretch").agg(F.sum("step").alias("n"))
              .select("g", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    running = Window.partitionBy("g", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # A start opens its depth and the matching end closes the same one.
    depth = F.col("before") + F.col("open") + F.when(F.col("step") < 0, 1).otherwise(0)
    placed = (rows.withColumn("open", F.sum("step").over(running)).join(before, ["g", "stretch"])
              .withColumn("depth", depth))
    # An end may belong to a start of the stretch before its own.
    seen = F.when(F.col("step") > 0, F.array(F.col("stretch"), F.col("stretch") + 1)).otherwise(F.array("stretch"))
    at_depth = Window.partitionBy("g", "depth", "seen").orderBy(*order)
    pairs = placed.withColumn("seen", F.explode(seen)).select(
        "step", "at", "end_id", F.lag("start_id").over(at_depth).alias("start_id"),
        F.lag("at").over(at_depth).alias("start_at"))
    close = F.timestamp_diff("MICROSECOND", F.col("start_at"), F.col("at")) <= within_us
    return pairs.where((F.col("step") < 0) & F.col("start_id").isNotNull() & close).select("start_id", "end_id")
