"""What the bank keeps of each merchant's money, by day and over time.

- ``merchant_payout_days``: card payouts and bulk payouts in one daily record.
- ``payout_fee_breaks``: the days on which the share kept began to differ.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.functions.temporal import exact_hours_between
from settlekit.operators import matching as m
from settlekit.operators.breaks import best_division
from settlekit.operators.cdc import latest_state
from settlekit.plans import gold
from settlekit.plans.gold import GOLD_TABLES_SQL
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_table

LEAST_PERIOD = 28  # payout days
BREAK_COST = 3.0  # percentage points


def merchant_payout_days(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and payout day: payouts, money paid, median share kept and median waiting time."""
    sales = m.with_status(gold.fact_transactions_latest(spark, root), DEFAULT_RULES.success_status).select(
        "transaction_id", "merchant_id", F.col("amount").alias("expected"), F.col("txn_time").alias("start"))
    cards = sales.join(m.settled(gold.fact_settlements_latest(spark, root)).select(
        "transaction_id", F.col("amount").alias("paid"), F.col("settled_time").alias("end")), "transaction_id")
    bulk = latest_state(read_table(spark, root, "bulk_payout_feed"), ["merchant_id", "sales_date"], ["landed_at"]).select(
        "merchant_id", F.col("sales_total").alias("expected"), F.col("sales_date").cast("timestamp_ntz").alias("start"),
        F.col("paid_total").alias("paid"), F.col("paid_at").alias("end"))
    payouts = cards.drop("transaction_id").unionByName(bulk).dropna()
    kept = F.when(F.col("expected") > 0, ((F.col("expected") - F.col("paid")) * 100).cast("double") / F.col("expected").cast("double"))
    return payouts.groupBy("merchant_id", F.to_date("end").alias("payout_date")).agg(
        F.count("*").alias("payouts"), F.sum("paid").cast("decimal(38,2)").alias("paid_total"),
        F.median(kept).alias("shortfall_pct"), F.median(exact_hours_between("start", "end")).alias("delay_hours"))


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    """The periods of one merchant's days."""
    days = days.sort_values("payout_date", ignore_index=True)
    starts = best_division(days["shortfall_pct"].tolist(), LEAST_PERIOD, BREAK_COST)
    ends = [*starts[1:], len(days)]
    return pd.DataFrame({
        "merchant_id": days["merchant_id"][0], "valid_from": [days["payout_date"][s] for s in starts],
        "valid_to": [*(days["payout_date"][s] for s in starts[1:]), None], "days": [e - s for s, e in zip(starts, ends)],
        "fee_pct": [days["shortfall_pct"][s:e].median() for s, e in zip(starts, ends)]})


def payout_fee_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the bank kept an unchanged share of a merchant's money.

    A merchant has one row a day here, so its whole series is small.
    """
    days = merchant_payout_days(spark, root).where("shortfall_pct IS NOT NULL").select(
        "merchant_id", "payout_date", "shortfall_pct")
    return days.groupBy("merchant_id").applyInPandas(
        _periods, "merchant_id string, valid_from date, valid_to date, days long, fee_pct double")


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

MERCHANT_PAYOUT_DAYS_SQL = f"""WITH {GOLD_TABLES_SQL}, payouts AS (
  SELECT merchant_id, t.amount AS expected, txn_time AS since, s.amount AS paid, settled_time AS until
  FROM fact_transactions t JOIN fact_settlements s USING (transaction_id) WHERE t.status = 'SUCCESS' AND s.status = 'SETTLED'
  UNION ALL
  SELECT merchant_id, sales_total, CAST(sales_date AS TIMESTAMP), paid_total, paid_at FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id, sales_date ORDER BY landed_at DESC, sales_total DESC NULLS LAST,
      paid_total DESC NULLS LAST, paid_at DESC NULLS LAST, run_label DESC) AS rn FROM bulk_payout_feed) WHERE rn = 1)
SELECT merchant_id, CAST(until AS DATE) AS payout_date, count(*) AS payouts, sum(paid) AS paid_total,
       median(CASE WHEN expected > 0 THEN CAST((expected - paid) * 100 AS DOUBLE) / CAST(expected AS DOUBLE) END) AS shortfall_pct,
       median((epoch_us(until) - epoch_us(since)) / 3600000000.0) AS delay_hours
FROM payouts WHERE merchant_id IS NOT NULL AND expected IS NOT NULL AND since IS NOT NULL AND paid IS NOT NULL
  AND until IS NOT NULL GROUP BY 1, 2"""
