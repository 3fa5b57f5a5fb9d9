"""Each batch job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from settlekit.plans import (activity, audits, closing, gold, investigation, ledger, reconciliation as rec, reports, screening,
                             steps)
from tests.compare import assert_same_rows

CASES = [
    (gold.fact_transactions_latest, gold.FACT_TRANSACTIONS_LATEST_SQL, False),
    (gold.fact_settlements_latest, gold.FACT_SETTLEMENTS_LATEST_SQL, False),
    (gold.silver_users_latest, gold.SILVER_USERS_LATEST_SQL, False),
    (gold.silver_merchants_latest, gold.SILVER_MERCHANTS_LATEST_SQL, False),
    (gold.dim_users_history, gold.DIM_USERS_HISTORY_SQL, False),
    (gold.dim_merchants_history, gold.DIM_MERCHANTS_HISTORY_SQL, False),
    (rec.confirmed_transactions, rec.CONFIRMED_TRANSACTIONS_SQL, False),
    (rec.settled_transactions, rec.SETTLED_TRANSACTIONS_SQL, False),
    (rec.reconciliation_analysis, rec.RECONCILIATION_ANALYSIS_SQL, False),
    (rec.matched_transactions, rec.MATCHED_TRANSACTIONS_SQL, False),
    (rec.reconciliation_current_dims, rec.RECONCILIATION_CURRENT_DIMS_SQL, False),
    (rec.point_in_time_reconciliation, rec.POINT_IN_TIME_RECONCILIATION_SQL, False),
    (reports.detail_report, reports.DETAIL_REPORT_SQL, True),
    (reports.status_summary, reports.STATUS_SUMMARY_SQL, True),
    (reports.reconciliation_kpis, reports.RECONCILIATION_KPIS_SQL, False),
    (reports.daily_match_trend, reports.DAILY_MATCH_TREND_SQL, True),
    (reports.daily_status_breakdown, reports.DAILY_STATUS_BREAKDOWN_SQL, False),
    (reports.settlement_delay_histogram, reports.SETTLEMENT_DELAY_HISTOGRAM_SQL, False),
    (reports.unmatched_reasons, reports.UNMATCHED_REASONS_SQL, False),
    (reports.merchant_reconciliation_summary, reports.MERCHANT_RECONCILIATION_SUMMARY_SQL, False),
    (reports.top_merchants_unmatched_amount, reports.TOP_MERCHANTS_UNMATCHED_AMOUNT_SQL, True),
    (reports.channel_match_rates, reports.CHANNEL_MATCH_RATES_SQL, False),
    (reports.merchant_settlement_lag, reports.MERCHANT_SETTLEMENT_LAG_SQL, False),
    (audits.orphan_settlements, audits.ORPHAN_SETTLEMENTS_SQL, False),
    (audits.duplicate_settlements, audits.DUPLICATE_SETTLEMENTS_SQL, False),
    (audits.replayed_landing_rows, audits.REPLAYED_LANDING_ROWS_SQL, False),
    (audits.status_reconciliation, audits.STATUS_RECONCILIATION_SQL, False),
    (audits.status_conflicts, audits.STATUS_CONFLICTS_SQL, False),
    (audits.validate_emails, audits.VALIDATE_EMAILS_SQL, False),
    (audits.invalid_email_users_by_country, audits.INVALID_EMAIL_USERS_BY_COUNTRY_SQL, False),
    (audits.drop_columns, audits.DROP_COLUMNS_SQL, False),
    (audits.user_key_collisions, audits.USER_KEY_COLLISIONS_SQL, False),
    (audits.fanout_inflation_report, audits.FANOUT_INFLATION_REPORT_SQL, False),
    (audits.daily_settled_amount, audits.DAILY_SETTLED_AMOUNT_SQL, False),
    (audits.status_transition_counts, audits.STATUS_TRANSITION_COUNTS_SQL, False),
    (audits.orphan_reference_repair, audits.ORPHAN_REFERENCE_REPAIR_SQL, False),
    (audits.landing_run_audit, audits.LANDING_RUN_AUDIT_SQL, False),
    (audits.stale_current_transactions, audits.STALE_CURRENT_TRANSACTIONS_SQL, False),
    (activity.late_transaction_arrivals, activity.LATE_TRANSACTION_ARRIVALS_SQL, False),
    (activity.user_transaction_summary, activity.USER_TRANSACTION_SUMMARY_SQL, False),
    (activity.merchant_daily_volume, activity.MERCHANT_DAILY_VOLUME_SQL, False),
    (activity.unsettled_aging_buckets, activity.UNSETTLED_AGING_BUCKETS_SQL, False),
    (activity.partial_settlement_candidates, activity.PARTIAL_SETTLEMENT_CANDIDATES_SQL, False),
    (activity.duplicate_payouts, activity.DUPLICATE_PAYOUTS_SQL, False),
    (activity.user_snapshot_as_of, activity.USER_SNAPSHOT_AS_OF_SQL, False),
    (activity.user_change_frequency, activity.USER_CHANGE_FREQUENCY_SQL, False),
    (steps.rows_past_mark, steps.ROWS_PAST_MARK_SQL, False),
    (steps.landed_increment, steps.ROWS_PAST_MARK_SQL, False),
    (steps.converted_transactions, steps.CONVERTED_TRANSACTIONS_SQL, False),
    (steps.registered_transactions, steps.TRANSACTIONS_SQL, False),
    (steps.successful_transactions, steps.SUCCESSFUL_TRANSACTIONS_SQL, False),
    (steps.transactions_with_users, steps.TRANSACTIONS_WITH_USERS_SQL, False),
    (steps.transactions_with_merchants, steps.TRANSACTIONS_WITH_MERCHANTS_SQL, False),
    (steps.duplicate_settlement_keys, steps.DUPLICATE_SETTLEMENT_KEYS_SQL, False),
    (steps.published_analysis, rec.RECONCILIATION_ANALYSIS_SQL, False),
    (ledger.bank_batch_reconciliation, ledger.BANK_BATCH_RECONCILIATION_SQL, False),
    (ledger.merchant_receivable_ledger, ledger.MERCHANT_RECEIVABLE_LEDGER_SQL, False),
    (ledger.reconciliation_cube, ledger.RECONCILIATION_CUBE_SQL, False),
    (screening.quality_quarantine, screening.QUALITY_QUARANTINE_SQL, False),
    (screening.missed_rows_backfill, screening.MISSED_ROWS_BACKFILL_SQL, False),
    (investigation.orphan_payout_investigation, investigation.ORPHAN_PAYOUT_INVESTIGATION_SQL, False),
    (closing.month_end_close, closing.MONTH_END_CLOSE_SQL, False),
    (investigation.failure_patterns, investigation.FAILURE_PATTERNS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), duck001, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), duck_odd, sql, ordered)
