"""Month-end books: closed months stay, and a month can be booked again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from settlekit.plans.closing import book

SCHEMA = ("settlement_id string, transaction_id string, amount decimal(28,2), settled_time timestamp_ntz, status string, "
          "created_at timestamp_ntz, landed_at timestamp_ntz")


def test_corrections_are_booked_when_they_land(spark, tmp_path):
    day = lambda month, d: dt.datetime(2024, month, d)
    row = lambda i, amount, settled, status, landed: (i, "t", amount and Decimal(amount), settled, status, landed, landed)
    january = [row("a", 10, day(1, 5), "SETTLED", day(1, 6)), row("b", 5, day(1, 7), "PENDING", day(1, 8))]
    february = [row("a", 12, day(1, 5), "SETTLED", day(2, 1)), row("b", 5, day(1, 7), "SETTLED", day(2, 2))]
    more = [row("a", 12, day(1, 5), "SETTLED", day(2, 3)), row("c", None, None, "SETTLED", day(2, 9))]
    march = [row("a", 12, day(1, 5), "RETURNED", day(3, 1))]
    undone = [row("a", 12, day(1, 5), "SETTLED", day(3, 2))]  # leaves nothing to book in March
    path, landed, got = f"{tmp_path}/books", [], []
    for new in (january, february, more, more, march, undone):
        landed += new
        rows = book(spark.createDataFrame(landed, SCHEMA), path).collect()
        got.append({(r.booked_month.month, r.payout_month and r.payout_month.month): (r.payouts_change, int(r.amount_change))
                    for r in rows})
    first = {(1, 1): (1, 10)}
    second = first | {(2, 1): (1, 7)}
    third = second | {(2, None): (1, 0)}
    assert got == [first, second, third, third, third | {(3, 1): (-1, -12)}, third]
