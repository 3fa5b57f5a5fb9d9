"""Breaks in a series, payout days and distinct users of recent periods."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from statistics import median

import pytest

from settlekit.operators.breaks import best_division
from settlekit.plans import payouts, trends
from tests.compare import assert_same_rows


def plain_division(values, least, penalty):
    """Of all divisions, the cheapest."""
    n, found = len(values), []
    for k in range(n // least or 1):
        for breaks in combinations(range(1, n), k):
            edges = [0, *breaks, n]
            if k == 0 or min(b - a for a, b in zip(edges, edges[1:])) >= least:
                cost = penalty * k + sum(abs(v - median(values[a:b])) for a, b in zip(edges, edges[1:]) for v in values[a:b])
                found.append((round(cost, 9), k, [0, *breaks]))
    return min(found)[2]


def test_divisions_equal_trying_all():
    rng = random.Random(6)
    for _ in range(300):
        values = [rng.randrange(4) + rng.choice([0, 0, 5]) * (i > 5) for i in range(rng.randrange(1, 12))]
        least = rng.randrange(1, 4)
        assert best_division(values, least, 2.0) == plain_division(values, least, 2.0)


def test_a_shift_is_dated_to_its_day_and_steady_series_have_none():
    rng = random.Random(1)
    steady = [2 + rng.gauss(0, 0.05) for _ in range(200)]
    assert best_division(steady, 28, 3.0) == [0]
    assert best_division([v + (i >= 90) * 0.4 for i, v in enumerate(steady)], 28, 3.0) == [0, 90]


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_payout_days_and_breaks(spark, request, where):
    root, duck = request.getfixturevalue(where), request.getfixturevalue({"sf001": "duck001", "odd": "duck_odd"}[where])
    assert_same_rows(payouts.merchant_payout_days(spark, root), duck, payouts.MERCHANT_PAYOUT_DAYS_SQL)
    days = duck.execute(f"SELECT merchant_id, count(*), min(payout_date) FROM ({payouts.MERCHANT_PAYOUT_DAYS_SQL}) "
                        "WHERE shortfall_pct IS NOT NULL GROUP BY 1").fetchall()
    periods = payouts.payout_fee_breaks(spark, root).collect()
    for merchant, n, first in days:
        own = sorted((p for p in periods if p.merchant_id == merchant), key=lambda p: p.valid_from)
        assert sum(p.days for p in own) == n and own[0].valid_from == first and own[-1].valid_to is None
        assert [p.valid_to for p in own[:-1]] == [p.valid_from for p in own[1:]]
    assert {p.merchant_id for p in periods} == {d[0] for d in days}


def test_trends_are_close_to_exact_counts(spark, sf001, duck001):
    facts = duck001.execute("""SELECT CAST(txn_time AS DATE), user_id FROM (
        SELECT * FROM txn_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
        created_at DESC NULLS LAST) = 1) WHERE status = 'SUCCESS' AND txn_time IS NOT NULL""").fetchall()
    got = trends.active_user_trends(spark, sf001).collect()
    assert len(got) == 3 * len({day for day, _ in facts})
    for r in got:
        inside = [user for day, user in facts if r.activity_date - dt.timedelta(r.window_days) < day <= r.activity_date]
        assert r.transactions == len(inside)
        assert abs(r.active_users - len(set(inside) - {None})) <= 0.05 * len(set(inside))


def test_changed_transactions_renew_their_days(spark, tmp_path):
    schema = "transaction_id string, user_id string, txn_time timestamp_ntz, status string"
    day = [dt.datetime(2024, 1, d) for d in range(1, 31)]
    before = spark.createDataFrame([("a", "u", day[0], "SUCCESS"), ("b", "v", day[1], "SUCCESS"), ("c", None, day[1], "SUCCESS"),
                                    ("d", "w", day[20], "PENDING"), ("e", "x", None, "SUCCESS")], schema)
    after = spark.createDataFrame([("a", "u", day[1], "SUCCESS"), ("b", "v", day[1], "SUCCESS"), ("c", None, day[1], "SUCCESS"),
                                   ("d", "w", day[20], "SUCCESS"), ("e", "x", None, "SUCCESS")], schema)
    path = f"{tmp_path}/days"
    trends.store_summaries(before, path, 0)
    days = trends.changed_days(before, after, after.where("transaction_id IN ('a', 'd')"))
    trends.store_summaries(after, path, 1, days)
    got = {(r.activity_date.day, r.window_days): (r.transactions, round(r.active_users)) for r in
           trends.trends(trends.summaries(spark, path)).collect()}
    assert got == {(2, 7): (3, 2), (2, 28): (3, 2), (2, 91): (3, 2), (21, 7): (1, 1), (21, 28): (4, 3), (21, 91): (4, 3)}
