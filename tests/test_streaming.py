"""Streaming building blocks on small made-up landed files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from settlekit.plans.pipeline import PipelineLayout, stream_reconciliation, stream_to_silver
from settlekit.plans.reconciliation import GoldInputs, analysis_of
from settlekit.sources.tables import read_table
from settlekit.streaming import orphan_watch, results, silver
from settlekit.streaming.gold import FLOWS, FlowState, apply_batch
from settlekit.streaming.versions import write_version

T0 = dt.datetime(2024, 1, 1)
USER_SCHEMA = ("user_id string, user_name string, email string, created_date date, "
               "landed_at timestamp_ntz, run_label string")


def _users(spark, rows, with_country=False):
    schema = USER_SCHEMA + (", country string" if with_country else "")
    return spark.createDataFrame(rows, schema)


def test_silver_drains_resume_and_admit_new_columns(spark):
    root = tempfile.mkdtemp(prefix="silver-")
    landing, sink, ckpt = f"{root}/landing", f"{root}/silver", f"{root}/ckpt"
    d = dt.date(2024, 1, 1)
    _users(spark, [("u1", "Ann", None, d, T0, "r1"), ("u1", "Ann", None, d, T0, "r1")]
           ).write.parquet(f"{landing}/r1")
    first = silver.to_silver(spark, landing, sink, ckpt)
    assert first.count() == 2
    _users(spark, [("u2", "Bo", "b@x.io", d, T0 + dt.timedelta(days=1), "r2", "DE")],
           with_country=True).write.parquet(f"{landing}/r2")
    second = silver.to_silver(spark, landing, sink, ckpt)
    rows = sorted((r.user_id, r.country) for r in second.collect())
    assert rows == [("u1", None), ("u1", None), ("u2", "DE")]
    again = silver.to_silver(spark, landing, sink, ckpt)
    assert again.count() == 3


SEQ_SCHEMA = ("user_id string, user_name string, email string, created_date date, "
              "country string, landed_at timestamp_ntz, run_label string, user_key string")


def _batch(spark, rows):
    full = [(u, n, None, None, None, T0 + dt.timedelta(hours=h), f"r{h}", None)
            for u, n, h in rows]
    return spark.createDataFrame(full, SEQ_SCHEMA)


def test_change_capture_batches_late_rows_and_replay(spark):
    state = FlowState(spark, FLOWS["users"], tempfile.mkdtemp(prefix="flow-"))
    apply_batch(state, _batch(spark, [("usr1", "A", 10), ("usr2", "X", 10)]), 0)
    apply_batch(state, _batch(spark, [("usr1", "A", 30), ("usr2", "Y", 20),
                                      ("usr2", None, 30)]), 1)
    late = _batch(spark, [("usr1", "B", 20)])
    apply_batch(state, late, 2)
    apply_batch(state, late, 2)

    def hours(ts):
        return None if ts is None else int((ts - T0).total_seconds() // 3600)

    dim = sorted(((r.user_id, r.user_name, hours(r.valid_from), hours(r.valid_to))
                  for r in state.read("dim_users").collect()), key=lambda r: (r[0], r[2]))
    assert dim == [("usr1", "A", 10, 20), ("usr1", "B", 20, 30), ("usr1", "A", 30, None),
                   ("usr2", "X", 10, 20), ("usr2", "Y", 20, 30), ("usr2", None, 30, None)]
    side = sorted((r.user_id, r.user_name) for r in state.read("silver_users").collect()
                  if r.user_id)
    assert side == [("usr1", "A"), ("usr2", None)]
    # A base in the place of the log changes nothing, nor do batches after it.
    state.log.compact(2)
    apply_batch(state, _batch(spark, [("usr3", "Z", 5)]), 3)
    after = sorted((r.user_id, r.user_name, hours(r.valid_from), hours(r.valid_to))
                   for r in state.read("dim_users").where("user_id <> 'usr3'").collect() if r.user_name)
    assert after == sorted(d for d in dim if d[1])
    assert state.read("silver_users").count() == 3


def test_a_small_batch_writes_only_its_own_rows(spark):
    state = FlowState(spark, FLOWS["users"], tempfile.mkdtemp(prefix="flow-"))
    apply_batch(state, _batch(spark, [(f"usr{i}", "A", 10) for i in range(500)]), 0)
    apply_batch(state, _batch(spark, [("usr1", "B", 20)]), 1)
    assert spark.read.parquet(f"{state.root}/changes/v=1").count() == 1
    assert state.read("silver_users").count() == 500


def _payments(spark, rows, with_channel=False):
    full = [(k, h, T0 + dt.timedelta(hours=h), T0, *(["web"] if with_channel else [])) for k, h in rows]
    return spark.createDataFrame(full, "transaction_id string, amount int, landed_at timestamp_ntz, created_at timestamp_ntz"
                                 + (", channel string" if with_channel else ""))


def test_the_log_of_a_fact_is_merged_without_a_shuffle(spark):
    state = FlowState(spark, FLOWS["transactions"], tempfile.mkdtemp(prefix="flow-"))
    apply_batch(state, _payments(spark, [(f"t{i}", 1) for i in range(200)]), 0)
    for _ in range(2):  # the second one is a replay
        apply_batch(state, _payments(spark, [(f"t{i}", 2) for i in range(100, 300)], with_channel=True), 1)
    merged = state.read("silver_transactions")
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    rows = {r.transaction_id: (r.amount, r.channel) for r in merged.collect()}
    assert merged.count() == len(rows) == 300
    assert rows == {f"t{i}": (1, None) if i < 100 else (2, "web") for i in range(300)}
    # Versions that were stored without buckets are merged too, and so is a base.
    write_version(_payments(spark, [("t0", 3), ("t300", 3)]), f"{state.root}/changes", 2)
    assert state.read("silver_transactions").where("amount = 3").count() == 2
    state.log.compact(2)
    apply_batch(state, _payments(spark, [("t0", 4)]), 3)
    after = state.read("silver_transactions")
    assert after.count() == 301 and after.where("transaction_id = 't0'").first().amount == 4


def test_silver_remembers_archived_columns_and_rejects_other_types(spark):
    root, d = tempfile.mkdtemp(prefix="silver-"), dt.date(2024, 1, 1)
    _users(spark, [("u1", "Ann", None, d, T0, "r1", "DE")], with_country=True).write.parquet(f"{root}/old/r1")
    silver.to_silver(spark, f"{root}/old", f"{root}/silver", f"{root}/ckpt")
    # Later files land in a folder without the old ones, and without the column.
    _users(spark, [("u2", "Bo", None, d, T0, "r2")]).write.parquet(f"{root}/new/r2")
    table = silver.read_table_files(spark, f"{root}/silver")
    schema = silver.remembered_schema(silver.landed_schema(spark, f"{root}/new"), table)
    assert "country" in schema.names
    spark.range(1).withColumnRenamed("id", "user_id").write.parquet(f"{root}/wrong/r3")
    with pytest.raises(ValueError, match="user_id"):
        silver.remembered_schema(silver.landed_schema(spark, f"{root}/wrong"), table)


def test_null_key_parts_are_set_aside(spark):
    state = FlowState(spark, FLOWS["settlements"], tempfile.mkdtemp(prefix="flow-"))
    rows = spark.createDataFrame(
        [("s1", "t1", T0), ("s1", None, T0), ("s2", "t2", T0)],
        "settlement_id string, transaction_id string, landed_at timestamp_ntz").select(
        "settlement_id", "transaction_id", F.lit(None).cast("decimal(28,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("settled_time"),
        F.lit("SETTLED").alias("status"), F.col("landed_at").alias("created_at"),
        F.lit(None).cast("string").alias("bank_reference"), "landed_at",
        F.lit("r").alias("run_label"))
    apply_batch(state, rows, 0)
    assert state.read("fact_settlements").count() == 2
    assert [r.settlement_id for r in state.set_aside().collect()] == ["s1"]


@pytest.mark.parametrize("compacted", [False, True])
def test_orphan_watch_flags_late_transactions(spark, compacted):
    watch = orphan_watch.OrphanWatch(spark, tempfile.mkdtemp(prefix="watch-"))
    h = dt.timedelta(hours=1)
    events = spark.createDataFrame([
        ("S", "s1", "t1", T0), ("S", "s2", "t2", T0), ("S", "s3", "t3", T0),
        ("T", None, "t1", T0 + 10 * h), ("T", None, "t2", T0 + 80 * h),
        ("S", "s4", "t4", T0 + 100 * h)],
        "kind string, settlement_id string, transaction_id string, landed_at timestamp_ntz")
    watch.apply(events.where(F.col("landed_at") <= T0 + 10 * h), 0)
    if compacted:
        watch.settlements.compact(0)
        watch.transactions.compact(0)
    watch.apply(events.where(F.col("landed_at") > T0 + 10 * h), 1)
    final = {(r.settlement_id, r.txn_first_landed_at) for r in watch.final().collect()}
    assert final == {("s2", T0 + 80 * h), ("s3", None), ("s4", None)}
    alerted = {r.settlement_id for r in watch.alerts().collect()}
    assert alerted == {"s2", "s3"}


def test_results_read_from_bases_equal_a_full_analysis(spark, sf0001, monkeypatch):
    monkeypatch.setattr(results, "COMPACT_EVERY", 2)
    g, state = GoldInputs.from_feeds(spark, sf0001), results.ResultsState(spark, tempfile.mkdtemp(prefix="results-"))
    ids = g.transactions.select("transaction_id")
    # Before its settlements landed, every transaction is without a payout.
    unpaid = GoldInputs(g.transactions, g.settlements.limit(0), g.users, g.merchants)
    state.refresh(unpaid, ids)
    state.refresh(unpaid, ids.where("transaction_id < 'txn_8'"))
    assert results.newest_base(spark, state.root) == 1
    want = analysis_of(unpaid).count()
    assert state.results().count() == want and state.current("kpis").first().n == want
    state.refresh(g, ids.where("transaction_id >= 'txn_4'"))
    mixed = sorted(map(tuple, state.results().collect()), key=str)
    low, high = F.col("txn_id") < "txn_4", F.col("txn_id") >= "txn_4"
    assert mixed == sorted(map(tuple, [*analysis_of(unpaid).where(low).collect(), *analysis_of(g).where(high).collect()]), key=str)
    assert state.current("kpis").first().n == len(mixed)


def test_stored_targets_are_read_without_merging_the_log(spark):
    state = FlowState(spark, FLOWS["transactions"], tempfile.mkdtemp(prefix="flow-"))

    def rows(*ids):
        return spark.createDataFrame([(i, T0, T0, "r") for i in ids],
                                     "transaction_id string, created_at timestamp_ntz, landed_at timestamp_ntz, run_label string")

    def merges():
        plan = state.read("fact_transactions")._jdf.queryExecution().optimizedPlan().toString()
        return "Aggregate" in plan

    apply_batch(state, rows("t1", "t2", "t3", "t4", "t4"), 0)
    assert merges()
    state.store_if_grown()
    assert not merges() and state.read("fact_transactions").count() == 4
    apply_batch(state, rows("t5"), 1)
    state.store_if_grown()  # one row in four is too little to write the table again
    assert merges() and state.read("fact_transactions").count() == 5
    state.store()
    assert not merges() and state.read("fact_transactions").count() == 5


def test_changes_of_all_flows_are_reconciled_once_per_drain(spark, sf0001):
    layout, split = PipelineLayout(tempfile.mkdtemp(prefix="drain-")), F.lit("2024-04-01").cast("timestamp_ntz")
    for part in (F.col("landed_at") < split, F.col("landed_at") >= split):
        for table in ("user_feed", "merchant_feed", "txn_feed", "settlement_feed"):
            read_table(spark, sf0001, table).where(part).write.mode("append").parquet(layout.landed(table))
            stream_to_silver(spark, layout, table)
        state = stream_reconciliation(spark, layout)
    assert state.last() == 1
    want = analysis_of(GoldInputs.from_feeds(spark, sf0001))
    assert sorted(map(tuple, state.results().collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # Changes that were captured before a stop, and not reconciled, are taken in by the next refresh.
    missed = results.ResultsState(spark, f"{layout.root}/results")
    assert missed.taken() == dict.fromkeys(("users", "merchants", "transactions", "settlements"), 1)
    apply_batch(FlowState(spark, FLOWS["transactions"], layout.gold("transactions")), read_table(spark, sf0001, "txn_feed").limit(5), 2)
    after = stream_reconciliation(spark, layout)
    assert after.last() == 2 and after.taken()["transactions"] == 2
    assert after.results().count() == want.count()
