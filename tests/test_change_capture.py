"""Type 1 and type 2 change capture: ordering, late rows, replay, composite keys.

Rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from settlekit.operators.cdc import history, latest_state

SCHEMA = "user_id string, user_name string, seq int"


def _hist(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    rows = [(r.user_id, r.user_name, r.valid_from, r.valid_to)
            for r in history(df, ["user_id"], ["seq"], ["user_name"]).collect()]
    return sorted(rows, key=lambda r: (r[0], r[2]))


def _latest(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted((tuple(r) for r in latest_state(df, ["user_id"], ["seq"]).collect()),
                  key=lambda r: r[0])


BATCH0 = [("usr1", "A", 10), ("usr2", "X", 10)]
BATCH1 = [("usr1", "A", 30), ("usr2", "Y", 20), ("usr2", None, 30)]
BATCH2 = [("usr1", "B", 20)]


def test_type1_nulls_overwrite_and_late_rows_keep_order(spark):
    assert _latest(spark, BATCH0 + BATCH1) == [("usr1", "A", 30), ("usr2", None, 30)]
    assert _latest(spark, BATCH0 + BATCH1 + BATCH2) == [("usr1", "A", 30), ("usr2", None, 30)]


def test_type2_late_row_splits_interval(spark):
    assert _hist(spark, BATCH0 + BATCH1) == [
        ("usr1", "A", 10, None),
        ("usr2", "X", 10, 20), ("usr2", "Y", 20, 30), ("usr2", None, 30, None)]
    assert _hist(spark, BATCH0 + BATCH1 + BATCH2) == [
        ("usr1", "A", 10, 20), ("usr1", "B", 20, 30), ("usr1", "A", 30, None),
        ("usr2", "X", 10, 20), ("usr2", "Y", 20, 30), ("usr2", None, 30, None)]
    # A replayed batch changes nothing.
    assert _hist(spark, BATCH0 + BATCH1 + BATCH2 + BATCH2) == _hist(
        spark, BATCH0 + BATCH1 + BATCH2)


def test_composite_key_keeps_both(spark):
    df = spark.createDataFrame([("stl1", "txn1", 1), ("stl1", "txn2", 1)],
                               "settlement_id string, transaction_id string, seq int")
    assert latest_state(df, ["settlement_id", "transaction_id"], ["seq"]).count() == 2


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["A", "B", None]),
              st.integers(0, 5)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_type2_intervals_never_overlap_and_open_equals_type1(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    h = history(df, ["user_id"], ["seq"], ["user_name"]).collect()
    by_key = {}
    for r in h:
        by_key.setdefault(r.user_id, []).append(r)
    latest = {r.user_id: r for r in latest_state(df, ["user_id"], ["seq"]).collect()}
    for key, versions in by_key.items():
        versions.sort(key=lambda r: (r.valid_from, r.valid_to is None,
                                     r.valid_to if r.valid_to is not None else 0))
        opened = [v for v in versions if v.valid_to is None]
        assert len(opened) == 1
        assert opened[0].user_name == latest[key].user_name
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, cut=st.integers(0, 12))
def test_type1_any_split_equals_one_batch(spark, rows, cut):
    whole = _latest(spark, rows)
    first = spark.createDataFrame(rows[:cut] or [rows[0]], SCHEMA)
    state = latest_state(first, ["user_id"], ["seq"])
    rest = spark.createDataFrame(rows[cut:] or [rows[0]], SCHEMA)
    merged = latest_state(state.unionByName(rest), ["user_id"], ["seq"])
    assert sorted((tuple(r) for r in merged.collect()), key=lambda r: r[0]) == whole


def test_timestamp_sequences(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("u", "A", t0), ("u", "A", t0)],
                               "user_id string, user_name string, seq timestamp_ntz")
    assert history(df, ["user_id"], ["seq"], ["user_name"]).count() == 1


@settings(max_examples=25, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 4))
def test_chunked_history_equals_plain(spark, rows, width):
    df = spark.createDataFrame(rows, SCHEMA)
    plain = history(df, ["user_id"], ["seq"], ["user_name"]).collect()
    chunked = history(df, ["user_id"], ["seq"], ["user_name"],
                      chunk=F.floor(F.col("seq") / width)).collect()
    assert sorted(map(tuple, chunked), key=str) == sorted(map(tuple, plain), key=str)
