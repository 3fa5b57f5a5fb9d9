"""Golden cases for pairing and classification: each threshold, NULL and fan-out rule.

All rows are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from settlekit.operators import matching as m
from settlekit.plans import reports

T1 = dt.datetime(2024, 1, 1, 23, 0)
T2 = dt.datetime(2024, 1, 2, 23, 0)
H = dt.timedelta(hours=1)

TXN_SCHEMA = ("transaction_id string, user_id string, merchant_id string, amount decimal(28,2), "
              "txn_time timestamp_ntz, status string, created_at timestamp_ntz, channel string")
STL_SCHEMA = ("settlement_id string, transaction_id string, amount decimal(28,2), "
              "settled_time timestamp_ntz, status string, created_at timestamp_ntz, "
              "bank_reference string")
DIM_SCHEMA_U = "user_id string, user_name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
DIM_SCHEMA_M = ("merchant_id string, merchant_name string, valid_from timestamp_ntz, "
                "valid_to timestamp_ntz")


def _txn(i, at, amount=D("100.00"), status="SUCCESS", user="usr1", merchant="mer1"):
    return (f"txn{i:02d}", user, merchant, amount, at, status, at, "web")


def _stl(sid, tid, amount, at, hours, status="SETTLED"):
    settled = None if hours is None else at + hours * H
    return (sid, tid, None if amount is None else D(amount), settled, status, settled, None)


@pytest.fixture(scope="module")
def golden(spark):
    txns = [_txn(i, T1) for i in range(1, 11)] + [_txn(i, T2) for i in (11, 12, 13, 14)]
    txns += [_txn(15, T2, status="FAILED"), _txn(16, T2, user="usr9"),
             _txn(17, T2, merchant="mer9"), _txn(18, T2, amount=None)]
    stls = [
        _stl("stl01", "txn01", "100.00", T1, 2), _stl("stl02", "txn02", "100.01", T1, 24),
        _stl("stl03", "txn03", "99.98", T1, 24), _stl("stl04", "txn04", "100.05", T1, 24),
        _stl("stl05", "txn05", "100.06", T1, 24), _stl("stl06", "txn06", "100.00", T1, 71),
        _stl("stl07", "txn07", "100.00", T1, 72), _stl("stl08", "txn08", "100.03", T1, 120),
        _stl("stl10", "txn10", "100.00", T1, 2, "PENDING"),
        _stl("stl11a", "txn11", "100.00", T2, 2), _stl("stl11b", "txn11", "100.00", T2, 26),
        _stl("stl12a", "txn12", "60.00", T2, 2), _stl("stl12b", "txn12", "40.00", T2, 2),
        _stl("stl13", "txn13", "100.00", T2, -30), _stl("stl14", "txn14", "100.00", T2, None),
        _stl("stl15", "txn15", "100.00", T2, 2), _stl("stl16", "txn16", "100.00", T2, 2),
        _stl("stl17", "txn17", "100.00", T2, 2), _stl("stl18", "txn18", "100.00", T2, 2),
        _stl("stl99", "txn99", "100.00", T2, 2),
    ]
    t = spark.createDataFrame(txns, TXN_SCHEMA)
    s = spark.createDataFrame(stls, STL_SCHEMA)
    u = spark.createDataFrame([("usr1", "Ann", T1 - 100 * H, None)], DIM_SCHEMA_U)
    mm = spark.createDataFrame([("mer1", "Shop", T1 - 100 * H, None)], DIM_SCHEMA_M)
    return t, s, u, mm


EXPECTED = {
    ("txn01", "stl01"): ("MATCHED", 0, D("0.00")),
    ("txn02", "stl02"): ("MATCHED", 1, D("0.01")),
    ("txn03", "stl03"): ("AMOUNT_MISMATCH", 1, D("0.02")),
    ("txn04", "stl04"): ("AMOUNT_MISMATCH", 1, D("0.05")),
    ("txn05", None): ("NO_MATCH_FOUND", None, None),
    ("txn06", "stl06"): ("MATCHED", 2, D("0.00")),
    ("txn07", "stl07"): ("DELAYED_SETTLEMENT", 3, D("0.00")),
    ("txn08", "stl08"): ("DELAYED_SETTLEMENT", 5, D("0.03")),
    ("txn09", None): ("NO_MATCH_FOUND", None, None),
    ("txn10", None): ("NO_MATCH_FOUND", None, None),
    ("txn11", "stl11a"): ("MATCHED", 0, D("0.00")),
    ("txn11", "stl11b"): ("MATCHED", 1, D("0.00")),
    ("txn12", None): ("NO_MATCH_FOUND", None, None),
    ("txn13", "stl13"): ("MATCHED", -1, D("0.00")),
    ("txn14", "stl14"): ("MATCHED", None, D("0.00")),
    ("txn18", None): ("NO_MATCH_FOUND", None, None),
}


def test_each_rule(golden):
    t, s, u, mm = golden
    rows = m.reconcile(t, s, u, mm).collect()
    got = {(r.txn_id, r.settlement_id): (r.reconciliation_status, r.settle_delay_days,
                                         r.amount_variance) for r in rows}
    assert len(rows) == len(got) == 16
    assert got == EXPECTED


def test_result_types(golden):
    t, s, u, mm = golden
    types = dict(m.reconcile(t, s, u, mm).dtypes)
    assert types == {"txn_id": "string", "Transaction_Amount": "decimal(28,2)",
                     "txn_time": "timestamp_ntz", "settlement_id": "string",
                     "Settlement_Amount": "decimal(28,2)", "settled_time": "timestamp_ntz",
                     "settle_delay_days": "bigint", "amount_variance": "decimal(29,2)",
                     "reconciliation_status": "string"}


def test_status_summary_and_kpis(golden):
    t, s, u, mm = golden
    a = m.reconcile(t, s, u, mm)
    summary = [tuple(r) for r in reports.status_summary_of(a).collect()]
    assert summary == [
        ("MATCHED", 7, D("700.00"), D("700.01"), D("0.01"), 0.5, -1, 2),
        ("NO_MATCH_FOUND", 5, D("400.00"), None, None, None, None, None),
        ("AMOUNT_MISMATCH", 2, D("200.00"), D("200.03"), D("0.07"), 1.0, 1, 1),
        ("DELAYED_SETTLEMENT", 2, D("200.00"), D("200.03"), D("0.03"), 4.0, 3, 5),
    ]
    k = reports.kpis_of(a).first()
    assert tuple(k)[:6] == (16, 7, 43.75, D("400.00"), 2, 2)
    assert k.avg_settlement_delay == pytest.approx(1.3)


def test_kpis_on_empty_input(golden):
    t, s, u, mm = golden
    empty = m.reconcile(t.limit(0), s, u, mm)
    assert tuple(reports.kpis_of(empty).first()) == (0, None, None, None, None, None, None)


def test_daily_trend_newest_first(golden):
    t, s, u, mm = golden
    rows = [tuple(r) for r in reports.daily_trend_of(m.reconcile(t, s, u, mm)).collect()]
    assert rows == [(dt.date(2024, 1, 2), 6, 4, 66.67, D("500.00")),
                    (dt.date(2024, 1, 1), 10, 3, 30.0, D("1000.00"))]


def test_dimension_fan_out(spark, golden):
    t, s, u, mm = golden
    three = spark.createDataFrame([("usr1", "A", T1 - 9 * H, T1 - 5 * H),
                                   ("usr1", "B", T1 - 5 * H, T1 - 1 * H),
                                   ("usr1", "A", T1 - 1 * H, None)], DIM_SCHEMA_U)
    one = t.where(F.col("transaction_id") == "txn01")
    assert m.confirmed(one, three, mm).count() == 3
    current = m.DEFAULT_RULES.with_dim_versions("current")
    assert m.confirmed(one, three, mm, current).count() == 1


def test_join_is_keyed_not_nested_loop(golden):
    t, s, u, mm = golden
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        m.reconcile(t, s, u, mm).explain("formatted")
    plan = out.getvalue()
    assert "NestedLoop" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
