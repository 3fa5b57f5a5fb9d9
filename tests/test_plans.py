"""Physical-plan properties: pushed filters, pruned columns, no Python in hot paths; and how results are stored."""

from __future__ import annotations

import contextlib
import io

import pyarrow.parquet as pq

from settlekit.plans import audits, reconciliation, reports, steps
from settlekit.plans.results_table import save_results
from settlekit.sources.tables import CODEC


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cursor_bound_reaches_the_scan(spark, sf001):
    plan = _plan(steps.rows_past_mark(spark, sf001))
    assert "GreaterThan(created_at" in plan


def test_orphan_check_reads_only_the_id_column(spark, sf001):
    plan = _plan(audits.orphan_settlements(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string>" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (reconciliation.reconciliation_analysis(spark, sf001),
               reports.status_summary(spark, sf001),
               reports.merchant_settlement_lag(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan and "NestedLoop" not in plan


def test_the_results_table_is_stored_as_compactly_as_the_kept_tables(spark, tmp_path):
    pair = spark.sql("""SELECT 't1' AS txn_id, 's1' AS settlement_id, 1.00BD AS Transaction_Amount, 1.00BD AS Settlement_Amount,
                               0L AS settle_delay_days, 0.00BD AS amount_variance, 'MATCHED' AS reconciliation_status""")
    table = save_results(spark, pair, "compact_results", str(tmp_path / "results"))
    assert [tuple(map(str, r)) for r in table.collect()] == [("t1", "s1", "1.00", "1.00", "0", "MATCHED", "0.00")]
    for file in (tmp_path / "results").glob("*.parquet"):
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression.lower() == CODEC
