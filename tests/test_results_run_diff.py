"""The restatement diff equals two independent recomputations compared by hand."""

from __future__ import annotations

import duckdb

from settlekit.plans import activity
from settlekit.plans.reconciliation import RECONCILIATION_CURRENT_DIMS_SQL
from settlekit.sources.tables import FEED_TABLES, table_path


def _statuses(folder: str, cutoff: str | None) -> dict:
    con = duckdb.connect()
    where = f"WHERE landed_at < TIMESTAMP '{cutoff}'" if cutoff else ""
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}') "
                    f"{where}")
    rows = con.execute(f"SELECT txn_id, settlement_id, reconciliation_status FROM "
                       f"({RECONCILIATION_CURRENT_DIMS_SQL})").fetchall()
    return {(t, s): st for t, s, st in rows}


def test_diff_equals_brute_force(spark, sf001):
    old = _statuses(sf001, "2024-04-01 00:00:00")
    new = _statuses(sf001, None)
    want = set()
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            want.add((*key, old.get(key), new.get(key)))
    got = {tuple(r) for r in activity.results_run_diff(spark, sf001).collect()}
    assert got == want and want
