"""Approximate statistics: distinct users, lag percentiles, amount quartiles,
heavy merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.functions.temporal import calendar_date, exact_hours_between
from settlekit.operators.sketches import approx_distinct, approx_quantiles
from settlekit.plans import gold
from settlekit.plans.reconciliation import reconciliation_analysis
from settlekit.rules import DEFAULT_RULES

SUCCESS = DEFAULT_RULES.success_status
# Share of successful transactions that makes a merchant heavy.
HEAVY_SHARE = 0.01


def _successful(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_transactions_latest(spark, root).where(F.col("status") == F.lit(SUCCESS))


def approx_daily_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact successful transactions and estimated distinct users."""
    t = _successful(spark, root).where(F.col("txn_time").isNotNull())
    return t.groupBy(calendar_date("txn_time").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        approx_distinct("user_id").cast("double").alias("approx_distinct_users"))


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per reconciliation status: median, 90th and 99th percentile lag in hours."""
    a = reconciliation_analysis(spark, root).where(
        F.col("settled_time").isNotNull() & F.col("txn_time").isNotNull())
    lag = exact_hours_between("txn_time", "settled_time")
    g = a.groupBy("reconciliation_status").agg(
        F.count(F.lit(1)).alias("pairs"), approx_quantiles(lag, [0.5, 0.9, 0.99]).alias("q"))
    return g.select("reconciliation_status", "pairs",
                    F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p90_lag_hours"),
                    F.col("q")[2].alias("p99_lag_hours"))


def approx_amount_quantiles_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: quartiles of successful transaction amounts."""
    t = _successful(spark, root).where(
        F.col("amount").isNotNull() & F.col("merchant_id").isNotNull())
    g = t.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        approx_quantiles("amount", [0.25, 0.5, 0.75]).alias("q"))
    return g.select("merchant_id", "txn_count", F.col("q")[0].alias("p25_amount"),
                    F.col("q")[1].alias("p50_amount"), F.col("q")[2].alias("p75_amount"))


def approx_heavy_merchants(spark: SparkSession, root: str,
                           share: float = HEAVY_SHARE) -> DataFrame:
    """Merchants carrying at least ``share`` of successful transactions.

    Per-merchant counts are exact (a grouped count, combined map-side), so
    the reported shares carry no estimation error; the total comes from a
    scalar subquery.
    """
    t = _successful(spark, root)
    total = t.select(F.count(F.lit(1))).scalar()
    counts = t.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("c"))
    est = F.col("c") / total
    return counts.where(est >= F.lit(share)).select("merchant_id", est.alias("est_share"))
