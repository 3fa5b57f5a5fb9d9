"""Money views for accounting: bank batches, merchant balances and the star-schema cube.

- ``bank_batch_reconciliation``: each bank payout batch, split into the money
  that transactions explain and the money they do not.
- ``merchant_receivable_ledger``: per merchant and day what was earned, what
  was settled and what the bank still owes.
- ``reconciliation_cube``: match rates and amounts by month, merchant category
  and user country, with every subtotal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from settlekit.functions.arithmetic import amount_variance, dec, percentage
from settlekit.functions.temporal import calendar_date
from settlekit.operators import matching as m
from settlekit.operators.cdc import open_versions
from settlekit.plans import gold
from settlekit.plans.reconciliation import ANALYSIS_TABLES_SQL as _T
from settlekit.plans.reconciliation import GoldInputs
from settlekit.rules import DEFAULT_RULES, MatchRules

# What a payout can turn out to be; the first that fits counts.
PAYOUT_CLASSES = ("matched", "off_amount", "unsuccessful", "orphan")
CUBE_AXES = ("month", "category", "country")


def _sum(amount: Column) -> Column:
    """A total in which a missing amount counts as zero."""
    return F.sum(F.coalesce(amount, dec(0))).cast("decimal(38,2)")


def bank_batches_of(settlements: DataFrame, transactions: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """One row per bank reference (NULL is one too) with its total, whole and by payout class."""
    known = transactions.select("transaction_id", F.col("status").alias("_status"), F.col("amount").alias("_amount"),
                                F.lit(True).alias("_known"))
    kind = (F.when(F.col("_known").isNull(), "orphan")
            .when(~F.col("_status").eqNullSafe(F.lit(rules.success_status)), "unsuccessful")
            .when(amount_variance("amount", "_amount") <= dec(rules.tolerance), "matched")
            .otherwise("off_amount"))
    paid = m.settled(settlements, rules).join(known, "transaction_id", "left").withColumn("_kind", kind)
    return paid.groupBy("bank_reference").agg(
        F.count(F.lit(1)).alias("payouts"), _sum(F.col("amount")).alias("paid_total"),
        *[_sum(F.when(F.col("_kind") == c, F.col("amount"))).alias(f"{c}_total") for c in PAYOUT_CLASSES])


def bank_batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each bank payout batch with its explained and unexplained money."""
    return bank_batches_of(gold.fact_settlements_latest(spark, root), gold.fact_transactions_latest(spark, root))


def receivables_of(transactions: DataFrame, settlements: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Per merchant and day with a sale or payout: earned, settled and the balance so far.

    Days are summed before the running balance, so its window holds one row
    per merchant and day, however many transactions the merchant has.
    """
    sold = m.with_status(transactions, rules.success_status).where(
        F.col("merchant_id").isNotNull() & F.col("txn_time").isNotNull())
    paid = (m.settled(settlements, rules).where(F.col("settled_time").isNotNull())
            .select("transaction_id", "settled_time", F.col("amount").alias("paid"))
            .join(sold.select("transaction_id", "merchant_id"), "transaction_id"))
    entries = sold.select("merchant_id", calendar_date("txn_time").alias("ledger_date"), F.col("amount").alias("earned"),
                          dec(0).alias("settled")).unionByName(
        paid.select("merchant_id", calendar_date("settled_time").alias("ledger_date"), dec(0).alias("earned"),
                    F.col("paid").alias("settled")))
    days = entries.groupBy("merchant_id", "ledger_date").agg(
        _sum(F.col("earned")).alias("earned"), _sum(F.col("settled")).alias("settled"))
    so_far = Window.partitionBy("merchant_id").orderBy("ledger_date").rowsBetween(Window.unboundedPreceding, 0)
    owed = F.sum(F.col("earned") - F.col("settled")).over(so_far).cast("decimal(38,2)")
    return days.select("merchant_id", "ledger_date", "earned", "settled", owed.alias("balance"))


def merchant_receivable_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's daily ledger of money earned, settled and still owed."""
    return receivables_of(gold.fact_transactions_latest(spark, root), gold.fact_settlements_latest(spark, root))


def cube_of(g: GoldInputs) -> DataFrame:
    """Transactions, amounts and match rates for every subset of month, category and country.

    Rows are summed per full combination first; the subtotals are made from
    those sums, not from the transactions.
    """
    rules = DEFAULT_RULES.with_dim_versions("current")
    rows = m.reconcile_weighted(m.confirmed_weighted(g.transactions, g.users, g.merchants, rules), g.settlements,
                                rules, extra=("user_id", "merchant_id"))
    each = rows.groupBy("txn_id", "Transaction_Amount", "txn_time", "user_id", "merchant_id").agg(
        F.max((F.col("reconciliation_status") == m.MATCHED).cast("long")).alias("matched"))
    placed = (each.join(open_versions(g.merchants).select("merchant_id", "category"), "merchant_id")
              .join(open_versions(g.users).select("user_id", "country"), "user_id")
              .withColumn("month", F.trunc(calendar_date("txn_time"), "month").cast("date")))
    cells = placed.groupBy(*CUBE_AXES).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Transaction_Amount").alias("total"), F.sum("matched").alias("good"))
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_AXES])
    sums = cells.cube(*CUBE_AXES).agg(
        level.alias("level"), F.sum("n").alias("transactions"), F.sum("total").cast("decimal(38,2)").alias("amount"),
        F.sum("good").alias("matched"))
    return sums.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *CUBE_AXES,
                       "transactions", "amount", "matched", percentage("matched", "transactions").alias("match_rate"))


def reconciliation_cube(spark: SparkSession, root: str) -> DataFrame:
    """Match rates and amounts by month, merchant category and user country, with subtotals."""
    return cube_of(GoldInputs.from_feeds(spark, root))


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

BANK_BATCH_RECONCILIATION_SQL = f"""WITH {_T}, p AS (
  SELECT s.bank_reference, coalesce(s.amount, 0) AS paid,
         CASE WHEN t.transaction_id IS NULL THEN 'orphan'
              WHEN t.status IS DISTINCT FROM 'SUCCESS' THEN 'unsuccessful'
              WHEN abs(s.amount - t.amount) <= 0.05 THEN 'matched' ELSE 'off_amount' END AS kind
  FROM settled s LEFT JOIN fact_transactions t ON s.transaction_id = t.transaction_id)
SELECT bank_reference, count(*) AS payouts, sum(paid) AS paid_total,
       coalesce(sum(paid) FILTER (WHERE kind = 'matched'), 0) AS matched_total,
       coalesce(sum(paid) FILTER (WHERE kind = 'off_amount'), 0) AS off_amount_total,
       coalesce(sum(paid) FILTER (WHERE kind = 'unsuccessful'), 0) AS unsuccessful_total,
       coalesce(sum(paid) FILTER (WHERE kind = 'orphan'), 0) AS orphan_total
FROM p GROUP BY bank_reference"""

MERCHANT_RECEIVABLE_LEDGER_SQL = f"""WITH {_T}, sold AS (
  SELECT * FROM fact_transactions
  WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL AND txn_time IS NOT NULL
), entries AS (
  SELECT merchant_id, CAST(txn_time AS DATE) AS ledger_date, coalesce(amount, 0) AS earned, 0 AS settled FROM sold
  UNION ALL
  SELECT t.merchant_id, CAST(s.settled_time AS DATE), 0, coalesce(s.amount, 0)
  FROM settled s JOIN sold t ON s.transaction_id = t.transaction_id WHERE s.settled_time IS NOT NULL)
SELECT merchant_id, ledger_date, sum(earned) AS earned, sum(settled) AS settled,
       sum(sum(earned) - sum(settled)) OVER (PARTITION BY merchant_id ORDER BY ledger_date) AS balance
FROM entries GROUP BY merchant_id, ledger_date"""

RECONCILIATION_CUBE_SQL = f"""WITH {_T}, each AS (
  SELECT txn_id, bool_or(reconciliation_status = 'MATCHED') AS matched FROM current_analysis GROUP BY txn_id
), placed AS (
  SELECT e.matched, t.amount, CAST(date_trunc('month', t.txn_time) AS DATE) AS month, m.category, u.country
  FROM each e JOIN fact_transactions t ON e.txn_id = t.transaction_id
  JOIN dim_merchants m ON t.merchant_id = m.merchant_id AND m.valid_to IS NULL
  JOIN dim_users u ON t.user_id = u.user_id AND u.valid_to IS NULL
), sums AS (
  SELECT concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
                   CASE WHEN grouping(category) = 0 THEN 'category' END,
                   CASE WHEN grouping(country) = 0 THEN 'country' END) AS level,
         month, category, country, count(*) AS transactions, sum(amount) AS amount,
         count(*) FILTER (WHERE matched) AS matched
  FROM placed GROUP BY CUBE (month, category, country))
SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level, month, category, country, transactions, amount,
       matched, ((20000 * matched + transactions) // (2 * transactions))::DOUBLE / 100 AS match_rate
FROM sums"""
