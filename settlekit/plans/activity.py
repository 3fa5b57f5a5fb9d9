"""Activity summaries, payout checks and dimension-history queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.functions.arithmetic import amount_variance, dec
from settlekit.functions.temporal import calendar_date, ntz, whole_days_between, whole_hours_between
from settlekit.operators.cdc import snapshot_as_of
from settlekit.operators.quality import count_if
from settlekit.plans import gold
from settlekit.plans.gold import GOLD_TABLES_SQL as _G
from settlekit.plans.reconciliation import GoldInputs, current_analysis_of
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_table

SETTLED = DEFAULT_RULES.settled_status
SUCCESS = DEFAULT_RULES.success_status

# Cut-off instant of the unsettled aging report.
AGING_AS_OF = dt.datetime(2024, 7, 1)
# Instant of the user snapshot.
SNAPSHOT_AS_OF = dt.datetime(2024, 4, 1)
# Landing cut-off of the "old" side of the restatement diff.
RESTATEMENT_CUTOFF = dt.datetime(2024, 4, 1)


def _successful(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_transactions_latest(spark, root).where(F.col("status") == F.lit(SUCCESS))


def late_transaction_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction day: transactions written to the source more than 24 h late."""
    t = gold.fact_transactions_latest(spark, root).where(
        F.col("txn_time").isNotNull() & F.col("created_at").isNotNull())
    lag = whole_hours_between("txn_time", "created_at")
    return t.groupBy(calendar_date("txn_time").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        count_if(lag > 24).alias("late_count"),
        F.max(lag).alias("max_lag_hours"),
        count_if(F.col("created_at") < F.col("txn_time")).alias("negative_lag_count"))


def user_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: successful transactions, amount, first and last activity, merchants."""
    return _successful(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.min("txn_time").alias("first_txn_time"),
        F.max("txn_time").alias("last_txn_time"),
        F.count_distinct("merchant_id").alias("distinct_merchants"))


def merchant_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and day: successful transaction count, amount and refunds.

    A plain grouped sum: partial aggregation before the shuffle folds the
    hot merchant's rows where they are read.
    """
    t = _successful(spark, root).where(F.col("txn_time").isNotNull())
    return t.groupBy("merchant_id", calendar_date("txn_time").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("amount"),
        count_if(F.col("amount") < 0).alias("refund_count"))


def unsettled_aging_buckets(spark: SparkSession, root: str,
                            as_of: dt.datetime = AGING_AS_OF) -> DataFrame:
    """Confirmed transactions without a settled payout, aged in day buckets."""
    t = _successful(spark, root)
    users = read_table(spark, root, "user_feed").select("user_id")
    merchants = read_table(spark, root, "merchant_feed").select("merchant_id")
    paid = gold.fact_settlements_latest(spark, root).where(
        F.col("status") == F.lit(SETTLED)).select("transaction_id")
    open_ = (t.join(users, "user_id", "left_semi").join(merchants, "merchant_id", "left_semi")
             .join(paid, "transaction_id", "left_anti"))
    age = whole_days_between(F.col("txn_time"), ntz(as_of))
    bucket = (F.when(F.col("txn_time").isNull(), F.lit("unknown"))
              .when(age <= 2, F.lit("0-2")).when(age <= 7, F.lit("3-7"))
              .when(age <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    return open_.groupBy(bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))


def _paid_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _successful(spark, root).where(F.col("amount").isNotNull()).select(
        "transaction_id", "amount")
    s = gold.fact_settlements_latest(spark, root).where(
        F.col("status") == F.lit(SETTLED)).select(
        "transaction_id", F.col("amount").alias("paid"))
    return t.join(s, "transaction_id")


def partial_settlement_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions paid in settled parts that only together match the amount."""
    tol = dec(DEFAULT_RULES.tolerance)
    p = _paid_pairs(spark, root).where(F.col("paid").isNotNull())
    g = p.groupBy("transaction_id", "amount").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("paid").alias("parts_total"),
        F.max(amount_variance("paid", "amount") <= tol).alias("_one_fits"))
    diff = (F.col("parts_total") - F.col("amount")).cast("decimal(38,2)")
    return g.where((F.col("parts") >= 2) & ~F.col("_one_fits") & (F.abs(diff) <= tol)).select(
        "transaction_id", "amount", "parts", "parts_total", diff.alias("difference"))


def duplicate_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions paid in full two or more times, and the overpayment."""
    tol = dec(DEFAULT_RULES.tolerance)
    p = _paid_pairs(spark, root).where(amount_variance("paid", "amount") <= tol)
    g = p.groupBy("transaction_id", "amount").agg(
        F.count(F.lit(1)).alias("payouts"), F.sum("paid").alias("paid_total"))
    return g.where(F.col("payouts") >= 2).select(
        "transaction_id", "amount", "payouts", "paid_total",
        (F.col("paid_total") - F.col("amount")).cast("decimal(38,2)").alias("overpaid"))


def user_snapshot_as_of(spark: SparkSession, root: str,
                        instant: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Every user as they were at ``instant``, from the type 2 history."""
    h = gold.dim_users_history(spark, root)
    return snapshot_as_of(h, ntz(instant)).select(
        "user_id", "user_name", "email", "created_date", "country", "valid_from", "valid_to")


def user_change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per user: versions, renames, email changes, first and last version start."""
    h = gold.dim_users_history(spark, root)
    w = Window.partitionBy("user_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in
          ("valid_from", "created_date", "user_name", "email", "country")])
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    steps = h.select(
        "user_id", "valid_from",
        (has_prev & ~F.col("user_name").eqNullSafe(F.lag("user_name").over(w))).alias("_rn"),
        (has_prev & ~F.col("email").eqNullSafe(F.lag("email").over(w))).alias("_em"))
    return steps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        count_if(F.col("_rn")).alias("name_changes"),
        count_if(F.col("_em")).alias("email_changes"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"))


def results_run_diff(spark: SparkSession, root: str,
                     cutoff: dt.datetime = RESTATEMENT_CUTOFF) -> DataFrame:
    """Pairs whose outcome changed between the rows landed before ``cutoff`` and now."""
    feeds = [read_table(spark, root, n) for n in
             ("txn_feed", "settlement_feed", "user_feed", "merchant_feed")]
    early = [f.where(F.col("landed_at") < ntz(cutoff)) for f in feeds]
    old = current_analysis_of(GoldInputs.from_frames(*early)).select(
        "txn_id", "settlement_id", F.col("reconciliation_status").alias("old_status")).alias("o")
    new = current_analysis_of(GoldInputs.from_frames(*feeds)).select(
        "txn_id", "settlement_id", F.col("reconciliation_status").alias("new_status")).alias("n")
    cond = (F.col("o.txn_id") == F.col("n.txn_id")) & F.col("o.settlement_id").eqNullSafe(
        F.col("n.settlement_id"))
    j = old.join(new, cond, "full")
    return j.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        F.coalesce("o.txn_id", "n.txn_id").alias("txn_id"),
        F.when(F.col("o.txn_id").isNotNull(), F.col("o.settlement_id"))
        .otherwise(F.col("n.settlement_id")).alias("settlement_id"),
        "old_status", "new_status")


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

LATE_TRANSACTION_ARRIVALS_SQL = f"""WITH {_G}
SELECT CAST(txn_time AS DATE) AS transaction_date, count(*) AS transactions,
       count(*) FILTER (WHERE date_sub('hour', txn_time, created_at) > 24) AS late_count,
       max(date_sub('hour', txn_time, created_at)) AS max_lag_hours,
       count(*) FILTER (WHERE created_at < txn_time) AS negative_lag_count
FROM fact_transactions WHERE txn_time IS NOT NULL AND created_at IS NOT NULL GROUP BY 1"""

USER_TRANSACTION_SUMMARY_SQL = f"""WITH {_G}
SELECT user_id, count(*) AS txn_count, sum(amount) AS total_amount,
       min(txn_time) AS first_txn_time, max(txn_time) AS last_txn_time,
       count(DISTINCT merchant_id) AS distinct_merchants
FROM fact_transactions WHERE status = 'SUCCESS' GROUP BY user_id"""

MERCHANT_DAILY_VOLUME_SQL = f"""WITH {_G}
SELECT merchant_id, CAST(txn_time AS DATE) AS transaction_date, count(*) AS txn_count,
       sum(amount) AS amount, count(*) FILTER (WHERE amount < 0) AS refund_count
FROM fact_transactions WHERE status = 'SUCCESS' AND txn_time IS NOT NULL GROUP BY 1, 2"""

UNSETTLED_AGING_BUCKETS_SQL = f"""WITH {_G}, o AS (
  SELECT *, date_sub('day', txn_time, TIMESTAMP '2024-07-01 00:00:00') AS age
  FROM fact_transactions t
  WHERE status = 'SUCCESS'
    AND user_id IN (SELECT user_id FROM user_feed)
    AND merchant_id IN (SELECT merchant_id FROM merchant_feed)
    AND transaction_id NOT IN (SELECT transaction_id FROM fact_settlements
                               WHERE status = 'SETTLED'))
SELECT CASE WHEN txn_time IS NULL THEN 'unknown' WHEN age <= 2 THEN '0-2'
            WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
       count(*) AS transactions, sum(amount) AS amount
FROM o GROUP BY 1"""

_PAIRS_SQL = f"""WITH {_G}, p AS (
  SELECT t.transaction_id, t.amount, s.amount AS paid
  FROM fact_transactions t JOIN fact_settlements s ON t.transaction_id = s.transaction_id
  WHERE t.status = 'SUCCESS' AND t.amount IS NOT NULL AND s.status = 'SETTLED')"""

PARTIAL_SETTLEMENT_CANDIDATES_SQL = f"""{_PAIRS_SQL}, g AS (
  SELECT transaction_id, amount, count(*) AS parts, sum(paid) AS parts_total,
         bool_or(abs(paid - amount) <= 0.05) AS one_fits
  FROM p WHERE paid IS NOT NULL GROUP BY 1, 2)
SELECT transaction_id, amount, parts, parts_total,
       (parts_total - amount)::DECIMAL(38,2) AS difference
FROM g WHERE parts >= 2 AND NOT one_fits AND abs(parts_total - amount) <= 0.05"""

DUPLICATE_PAYOUTS_SQL = f"""{_PAIRS_SQL}
SELECT transaction_id, amount, count(*) AS payouts, sum(paid) AS paid_total,
       (sum(paid) - amount)::DECIMAL(38,2) AS overpaid
FROM p WHERE abs(paid - amount) <= 0.05 GROUP BY 1, 2 HAVING count(*) >= 2"""

USER_SNAPSHOT_AS_OF_SQL = f"""WITH {_G}
SELECT user_id, user_name, email, created_date, country, valid_from, valid_to
FROM dim_users WHERE valid_from <= TIMESTAMP '2024-04-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-04-01 00:00:00')"""

USER_CHANGE_FREQUENCY_SQL = f"""WITH {_G}, s AS (
  SELECT user_id, valid_from,
    lag(1) OVER w IS NOT NULL AND user_name IS DISTINCT FROM lag(user_name) OVER w AS rn,
    lag(1) OVER w IS NOT NULL AND email IS DISTINCT FROM lag(email) OVER w AS em
  FROM dim_users
  WINDOW w AS (PARTITION BY user_id ORDER BY valid_from, created_date NULLS FIRST,
               user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST))
SELECT user_id, count(*) AS version_count, count(*) FILTER (WHERE rn) AS name_changes,
       count(*) FILTER (WHERE em) AS email_changes, min(valid_from) AS first_valid_from,
       max(valid_from) AS last_valid_from
FROM s GROUP BY user_id"""
