"""Incremental runs: after any run the results equal a full recomputation over
the rows landed so far; resuming and rerunning change nothing."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from settlekit.functions.temporal import ntz
from settlekit.plans import incremental as inc
from settlekit.plans.reconciliation import RECONCILIATION_ANALYSIS_SQL
from settlekit.sources.tables import FEED_TABLES, read_table, table_path
from settlekit.workspace import new_workdir
from tests.compare import assert_same_rows


def _duck_upto(folder: str, day) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}') "
                    f"WHERE CAST(landed_at AS DATE) <= DATE '{day.isoformat()}'")
    return con


@pytest.fixture(scope="module")
def runs(spark, sf001):
    feeds = {n: read_table(spark, sf001, n) for n in FEED_TABLES}
    log = inc.RunLog(spark, new_workdir(spark, "test-runs"))
    # The first call comes at noon: the second one takes that day up again, then goes on.
    noon = ntz("2024-04-03 12:00:00")
    inc.reconcile_runs({n: f.where(F.col("landed_at") <= noon) for n, f in feeds.items()}, log)
    inc.reconcile_runs(feeds, log)
    return feeds, log


@pytest.mark.parametrize("day", [dt.date(2024, 2, 15), dt.date(2024, 4, 3), dt.date(2024, 4, 4), dt.date(2030, 1, 1)])
def test_results_after_a_run_equal_full_recompute(runs, sf001, day):
    _, log = runs
    run = (day - dt.date(1970, 1, 1)).days
    assert_same_rows(log.results(run), _duck_upto(sf001, day), RECONCILIATION_ANALYSIS_SQL)


def test_another_call_writes_nothing(runs):
    feeds, log = runs
    before = sorted(log.results().inputFiles())
    inc.reconcile_runs(feeds, log)
    assert sorted(log.results().inputFiles()) == before
    assert set(inc.landing_runs(feeds)) <= log.processed()
