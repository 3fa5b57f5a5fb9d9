"""Quarantined and missed rows, and outcomes over time against reconciling again at each instant."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from settlekit.functions.temporal import ntz
from settlekit.plans import outcomes, screening
from settlekit.plans.reconciliation import GoldInputs, current_analysis_of
from settlekit.sources.tables import FEED_TABLES, read_table
from settlekit.workspace import new_workdir

KEY = ("txn_id", "settlement_id", "reconciliation_status")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_outcomes_at_an_instant_equal_the_reconciliation_of_what_had_landed(spark, request, folder):
    root = request.getfixturevalue(folder)
    feeds = {t: read_table(spark, root, t) for t in FEED_TABLES}
    history = outcomes.outcome_history(feeds).cache()
    assert history.where("valid_from >= valid_to").isEmpty()
    for instant in ("2024-02-10 02:00:00", "2024-04-01 13:00:00", "2030-01-01 00:00:00"):
        at = ntz(instant)
        then = GoldInputs.from_frames(*[feeds[t].where(F.col("landed_at") <= at) for t in (
            "txn_feed", "settlement_feed", "user_feed", "merchant_feed")])
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert Counter(map(tuple, valid.select(*KEY).collect())) == Counter(
            map(tuple, current_analysis_of(then).select(*KEY).collect()))


def test_outcome_periods_of_a_key_are_as_long_as_they_can_be(spark, sf0001):
    rows = outcomes.reconciliation_outcome_history(spark, sf0001).orderBy("txn_id", "settlement_id", "valid_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert a.valid_to is not None and a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or a.reconciliation_status != b.reconciliation_status


def test_clean_rows_and_quarantine_are_all_rows(spark, odd):
    for table in FEED_TABLES:
        rows, work = read_table(spark, odd, table), new_workdir(spark, "test-quarantine")
        failed = screening.quarantine(rows, screening.failing_rules(table), f"{work}/clean", f"{work}/failed")
        clean = spark.read.parquet(f"{work}/clean")
        assert clean.columns == rows.columns
        both = clean.unionByName(failed.drop("reasons"))
        assert both.exceptAll(rows).isEmpty() and rows.exceptAll(both).isEmpty()


def test_a_second_backfill_lands_nothing(spark, sf0001):
    path = f"{new_workdir(spark, 'test-backfill')}/rows"
    rows = read_table(spark, sf0001, "txn_feed")
    first = screening.backfill(rows, "created_at", screening.TXN_CONTENT, path)
    files, n = first.inputFiles(), first.count()
    again = screening.backfill(rows, "created_at", screening.TXN_CONTENT, path)
    assert n > 0 and again.count() == n and sorted(again.inputFiles()) == sorted(files)
