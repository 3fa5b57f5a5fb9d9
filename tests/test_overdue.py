"""Overdue payouts against a plain count of hours, on made-up landings in several runs."""

from __future__ import annotations

import datetime as dt
import random

from settlekit.streaming import overdue, silver
from settlekit.workspace import new_workdir

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "transaction_id string, status string, landed_at timestamp_ntz"


def hours(n):
    return T0 + dt.timedelta(hours=n)


def plain(sales, payouts):
    now, out = max(r[2] for r in sales + payouts), set()
    for t in {r[0] for r in sales if r[0] and r[1] == "SUCCESS"}:
        due = min(at for i, s, at in sales if i == t and s == "SUCCESS") + dt.timedelta(hours=72)
        paid = min((at for i, s, at in payouts if i == t and s == "SETTLED"), default=None)
        if due <= now and (paid is None or paid >= due):
            out.add((t, due, paid))
    return out


def test_alerts_equal_a_plain_count_after_every_run(spark):
    rng, work = random.Random(4), new_workdir(spark, "overdue-test")
    sales = [(f"t{rng.randrange(90)}", rng.choice(["SUCCESS", "SUCCESS", "success", None]), hours(rng.randrange(3000)))
             for _ in range(150)] + [(None, "SUCCESS", T0), ("early", "SUCCESS", hours(2000)), ("exact", "SUCCESS", hours(100))]
    payouts = [(f"t{rng.randrange(120)}", rng.choice(["SETTLED", "PENDING"]), hours(rng.randrange(3000)))
               for _ in range(150)] + [("early", "SETTLED", hours(10)), ("exact", "SETTLED", hours(172)), ("exact", "SETTLED", hours(900))]
    state = []
    for first, last in ((0, 1000), (1000, 1001), (1001, 2500), (2500, 3000)):
        inside = [[r for r in rows if hours(first) <= r[2] < hours(last)] for rows in (sales, payouts)]
        for name, rows in zip("sp", inside):
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        streams = [silver.read_file_stream(spark, f"{work}/{n}", spark.read.parquet(f"{work}/{n}").schema) for n in "sp"]
        overdue.raise_alerts(*streams, f"{work}/alerts", f"{work}/checkpoint")
        landed = [[r for r in rows if r[2] < hours(last)] for rows in (sales, payouts)]
        got = overdue.current_alerts(spark, f"{work}/alerts", *[spark.read.parquet(f"{work}/{n}") for n in "sp"]).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(*landed)
        state.append(spark.read.format("statestore").option("joinSide", "left").load(f"{work}/checkpoint").count())
    assert state[-1] < 20  # only transactions of the last days wait


def test_nothing_landed(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert overdue.current_alerts(spark, f"{new_workdir(spark, 'overdue-test')}/alerts", nothing, nothing).count() == 0
