"""Misspelt ids and nearest amounts against comparing every pair, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from settlekit.operators.proposals import nearest_amounts, nearly_equal_ids

T0 = dt.datetime(2024, 1, 1)


def one_apart(a, b):
    """Whether one inserted, removed or replaced character makes the two equal."""
    short, long = sorted((a, b), key=len)
    cut = [long[:i] + long[i + 1:] for i in range(len(long))]
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
    return a == b or replaced or len(long) == len(short) + 1 and short in cut


def test_misspelt_ids_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab1", k=rng.randrange(6))) for _ in range(60)] + [None]
    ids = ["".join(rng.choices("ab1", k=rng.randrange(6))) for _ in range(60)] + [None]
    got = nearly_equal_ids(spark.createDataFrame([(t,) for t in texts], "text string"),
                           spark.createDataFrame([(i,) for i in ids], "id string")).collect()
    want = {(a, b) for a in texts for b in ids if a is not None and b is not None and one_apart(a, b)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_nearest_amounts_equal_comparing_every_pair(spark):
    rng = random.Random(9)

    def made_up(prefix, n):
        return [(f"{prefix}{i}", rng.choice([None, *(Decimal(c) / 100 for c in range(-3, 15))]),
                 rng.choice([None, *(T0 + dt.timedelta(hours=h) for h in range(0, 60))])) for i in range(n)]

    probes, rows = made_up("p", 80), made_up("r", 80)
    want = {}
    for p, amount, at in probes:
        fits = [(abs(a - amount), at - t, r) for r, a, t in rows if None not in (a, t, amount, at)
                and abs(a - amount) <= Decimal("0.05") and dt.timedelta(0) <= at - t <= dt.timedelta(hours=7)]
        if fits:
            want[p] = (len(fits), min(fits)[2])
    schema = "id string, amount decimal(28,2), at timestamp_ntz"
    got = nearest_amounts(spark.createDataFrame(probes, schema), spark.createDataFrame(rows, schema), Decimal("0.05"), 7)
    assert {r.id: (r.candidates, r.best) for r in got.collect()} == want


def test_forms_of_ids_are_not_broadcast(spark):
    few = spark.createDataFrame([("txn1",), ("txn2",)], "text string")
    pairs = nearly_equal_ids(few, few.withColumnRenamed("text", "id"))
    assert len(pairs.collect()) == 4
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
