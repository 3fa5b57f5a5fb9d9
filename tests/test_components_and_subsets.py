"""Connected components, settlement subsets, closest pairs and type conversion on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal
from itertools import combinations

from settlekit.operators.assignment import _subset_within, closest_pairs
from settlekit.operators.graph import connected_components
from settlekit.operators.quality import convert_types


def test_long_chains_hubs_and_odd_edges(spark):
    order = [(i * 367) % 600 for i in range(600)]  # a chain that visits its numbers out of order
    edges = list(zip(order, order[1:])) + [(1000, i) for i in range(1001, 1400)] + [(7, 7), (None, 3), (2000, 2000)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    assert got == {i: 0 for i in range(600)} | {i: 1000 for i in range(1000, 1400)}


def test_the_same_tie_wins_with_any_number_of_parts():
    parts = [40, 30, 30, 20]  # 50 cents: (1, 3) and (2, 3) fit equally well
    for more in range(0, 16):
        assert _subset_within(parts + [900] * more, 50, 5) == (1, 3)


def test_subsets_equal_trying_every_one():
    rng = random.Random(11)
    for _ in range(400):
        parts = [rng.randrange(-3, 12) for _ in range(rng.randrange(2, 9))]
        target, tol = rng.randrange(-2, 40), rng.randrange(3)
        fits = [(-len(s), abs(sum(parts[i] for i in s) - target), s) for n in range(2, len(parts) + 1)
                for s in combinations(range(len(parts)), n) if abs(sum(parts[i] for i in s) - target) <= tol]
        whole = abs(sum(parts) - target) <= tol
        want = tuple(range(len(parts))) if whole else min(fits)[2] if fits else None
        assert _subset_within(parts, target, tol) == want


def test_sixty_parts_take_no_time():
    rng = random.Random(3)
    parts = [rng.randrange(100, 40_000) for _ in range(60)]
    start = time.perf_counter()
    found = _subset_within(parts, sum(parts[::2]), 5)
    assert time.perf_counter() - start < 1
    assert len(found) >= 30 and abs(sum(parts[i] for i in found) - sum(parts[::2])) <= 5


def test_closest_pairs_equal_taking_pairs_in_order(spark):
    # Made-up times of few values in two groups, so that many pairs are equally close.
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    for _ in range(6):
        starts = [(rng.choice("ab"), t0 + dt.timedelta(hours=rng.randrange(30)), i) for i in range(40)]
        ends = [(rng.choice("ab"), t0 + dt.timedelta(hours=rng.randrange(30)), i) for i in range(40)]
        limit, used_start, used_end, want = dt.timedelta(hours=4), set(), set(), set()
        for _, e, s in sorted((y - x, e, s) for g, x, s in starts for h, y, e in ends
                              if g == h and dt.timedelta(0) <= y - x <= limit):
            if s not in used_start and e not in used_end:
                used_start.add(s)
                used_end.add(e)
                want.add((s, e))
        schema = "grp string, at timestamp_ntz, id int"
        got = closest_pairs(spark.createDataFrame(starts, schema), spark.createDataFrame(ends, schema),
                            "grp", "at", 4 * 3_600_000_000).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_type_conversion_cuts_off_what_does_not_fit(spark):
    df = spark.sql("SELECT -1.99BD AS a, 12345.6BD AS b, 'SETTLED' AS c, timestamp_ntz'2024-01-02 23:59:59' AS d, true AS e")
    row = convert_types(df, {"a": "decimal(5,1)", "b": "decimal(4,0)", "c": "varchar(3)", "d": "date"}).first()
    assert tuple(row) == (Decimal("-1.9"), None, "SET", dt.date(2024, 1, 2), True)
