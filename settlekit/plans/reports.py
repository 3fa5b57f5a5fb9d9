"""Reports over the reconciliation analysis.

Every report is one aggregation (map-side partial, then a final merge by
its grouping key) or one sort over the analysis rows; hot merchants and
days are combined before the shuffle, and global totals come from scalar
subqueries rather than single-partition windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from settlekit.functions.arithmetic import percentage
from settlekit.functions.temporal import calendar_date, whole_hours_between
from settlekit.operators import matching as m
from settlekit.plans.reconciliation import ANALYSIS_TABLES_SQL as _T
from settlekit.plans.reconciliation import GoldInputs, reconciliation_analysis, weighted_analysis
from settlekit.rules import DEFAULT_RULES


def _is(status: str) -> Column:
    return F.col("reconciliation_status") == F.lit(status)


def _count_if(cond: Column, copies: Column | None = None) -> Column:
    # sum(when) keeps NULL on empty input, as the KPI row requires.
    return F.sum(F.when(cond, F.lit(1) if copies is None else copies).otherwise(F.lit(0)))


# The builders below take the analysis either with one row per copy or, as the
# jobs pass it, with a column that says how often each row counts.

def _copies(analysis: DataFrame) -> Column:
    return (F.col(m.COPIES) if m.COPIES in analysis.columns else F.lit(1)).cast("long")


def _total(value: str | Column, copies: Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.sum((value * copies).cast("decimal(38,2)")).cast("decimal(38,2)")


def _mean(value: Column, copies: Column) -> Column:
    return F.sum(value * copies) / F.sum(F.when(value.isNotNull(), copies))


# -- builders over an analysis DataFrame ---------------------------------------------

def detail_report_of(analysis: DataFrame) -> DataFrame:
    return (analysis.select("txn_id", "settlement_id", "Transaction_Amount", "Settlement_Amount",
                            "settle_delay_days", "amount_variance", "reconciliation_status")
            .orderBy(F.col("reconciliation_status").asc(), F.col("txn_id").asc(),
                     F.col("settlement_id").asc_nulls_first()))


def status_summary_of(analysis: DataFrame) -> DataFrame:
    n = _copies(analysis)
    return (analysis.groupBy("reconciliation_status").agg(
        F.sum(n).alias("transaction_count"),
        _total("Transaction_Amount", n).alias("total_txn_amount"),
        _total("Settlement_Amount", n).alias("total_settlement_amount"),
        _total("amount_variance", n).alias("total_variance"),
        _mean(F.col("settle_delay_days"), n).alias("avg_delay_days"),
        F.min("settle_delay_days").alias("min_delay_days"),
        F.max("settle_delay_days").alias("max_delay_days"),
    ).orderBy(F.col("transaction_count").desc(), F.col("reconciliation_status").asc()))


def kpis_of(analysis: DataFrame) -> DataFrame:
    n = _copies(analysis)
    unmatched = F.when(_is(m.NO_MATCH), F.coalesce("Transaction_Amount", F.lit(0))).otherwise(F.lit(0))
    agg = analysis.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total_transactions"),
        _count_if(_is(m.MATCHED), n).alias("matched_count"),
        _total(unmatched, n).alias("unmatched_amount"),
        _count_if(_is(m.DELAYED), n).alias("delayed_count"),
        _count_if(_is(m.MISMATCH), n).alias("mismatch_count"),
        _mean(F.when(F.col("settlement_id").isNotNull(), F.col("settle_delay_days")), n)
        .alias("avg_settlement_delay"),
    )
    return agg.select("total_transactions", "matched_count",
                      percentage("matched_count", "total_transactions")
                      .alias("match_rate_percentage"),
                      "unmatched_amount", "delayed_count", "mismatch_count",
                      "avg_settlement_delay")


def daily_trend_of(analysis: DataFrame) -> DataFrame:
    n = _copies(analysis)
    agg = analysis.groupBy(calendar_date("txn_time").alias("transaction_date")).agg(
        F.sum(n).alias("daily_transactions"),
        _count_if(_is(m.MATCHED), n).alias("daily_matched"),
        _total("Transaction_Amount", n).alias("daily_total_amount"),
    )
    return agg.select("transaction_date", "daily_transactions", "daily_matched",
                      percentage("daily_matched", "daily_transactions").alias("daily_match_rate"),
                      "daily_total_amount").orderBy(F.col("transaction_date").desc_nulls_last())


def daily_status_breakdown_of(analysis: DataFrame) -> DataFrame:
    n = _copies(analysis)
    return analysis.groupBy(calendar_date("txn_time").alias("transaction_date"),
                            "reconciliation_status").agg(
        F.sum(n).alias("row_count"),
        _total("Transaction_Amount", n).alias("txn_amount"),
        _total("Settlement_Amount", n).alias("settlement_amount"),
        _total("amount_variance", n).alias("variance"),
    )


def delay_histogram_of(analysis: DataFrame) -> DataFrame:
    n = _copies(analysis)
    paired = analysis.where(F.col("settle_delay_days").isNotNull())
    total = paired.select(F.sum(n)).scalar()
    agg = paired.groupBy("settle_delay_days").agg(
        F.sum(n).alias("pair_count"),
        _total("Settlement_Amount", n).alias("settlement_amount"),
    )
    return agg.select("settle_delay_days", "pair_count",
                      (F.col("settle_delay_days") > F.lit(DEFAULT_RULES.delay_limit_days))
                      .alias("delayed"),
                      "settlement_amount",
                      percentage(F.col("pair_count"), total).alias("share_percent"))


def unmatched_reasons_of(g: GoldInputs) -> DataFrame:
    """One row per unmatched confirmed transaction with the reason it is unmatched.

    Works on the weighted analysis (one row per unpaired transaction), so no
    de-duplication of dimension fan-out is needed.
    """
    cw = m.confirmed_weighted(g.transactions, g.users, g.merchants)
    weighted = m.reconcile_weighted(cw, g.settlements)
    open_txns = weighted.where(_is(m.NO_MATCH)).select("txn_id", "Transaction_Amount")
    per_txn = g.settlements.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("settlement_count"),
        F.max(F.col("status") == F.lit(DEFAULT_RULES.settled_status)).alias("_any_settled"),
    )
    j = open_txns.join(per_txn, open_txns["txn_id"] == per_txn["transaction_id"], "left")
    count = F.coalesce(F.col("settlement_count"), F.lit(0)).cast("long")
    reason = (F.when(count == 0, F.lit("MISSING_SETTLEMENT"))
              .when(~F.coalesce(F.col("_any_settled"), F.lit(False)), F.lit("NOT_SETTLED"))
              .otherwise(F.lit("OUT_OF_TOLERANCE")))
    return j.select("txn_id", "Transaction_Amount", count.alias("settlement_count"),
                    reason.alias("reason"))


# -- merchant and channel views over the open-version analysis -------------------------

def current_with_merchant(g: GoldInputs) -> DataFrame:
    """reconciliation_current_dims rows carrying merchant_id and channel."""
    rules = DEFAULT_RULES.with_dim_versions("current")
    cw = m.confirmed_weighted(g.transactions, g.users, g.merchants, rules, extra=("channel",))
    out = m.reconcile_weighted(cw, g.settlements, rules, extra=("merchant_id", "channel"))
    return out.drop(m.COPIES)


def merchant_summary_of(g: GoldInputs) -> DataFrame:
    rows = current_with_merchant(g)
    agg = rows.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_is(m.MATCHED)).alias("matched"),
        _count_if(_is(m.DELAYED)).alias("delayed"),
        _count_if(_is(m.MISMATCH)).alias("mismatched"),
        _count_if(_is(m.NO_MATCH)).alias("unmatched"),
        F.sum(F.when(_is(m.NO_MATCH), F.coalesce("Transaction_Amount", F.lit(0))).otherwise(F.lit(0)))
        .cast("decimal(38,2)").alias("unmatched_amount"),
    )
    names = g.merchants.where(F.col("valid_to").isNull()).select("merchant_id", "merchant_name")
    return agg.join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "rows", "matched", "delayed", "mismatched", "unmatched",
        percentage("matched", "rows").alias("match_rate"), "unmatched_amount")


def top_unmatched_of(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` merchants with the largest unmatched amount (a distributed top-k)."""
    top = summary.orderBy(F.col("unmatched_amount").desc(), F.col("merchant_id").asc()).limit(n)
    w = Window.orderBy(F.col("unmatched_amount").desc(), F.col("merchant_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "merchant_id", "merchant_name",
                      "unmatched", "unmatched_amount")


def channel_rates_of(g: GoldInputs) -> DataFrame:
    rows = current_with_merchant(g)
    agg = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(_is(m.MATCHED)).alias("matched"),
        _count_if(_is(m.NO_MATCH)).alias("unmatched"),
    )
    return agg.select("channel", "rows", "matched", "unmatched",
                      percentage("matched", "rows").alias("match_rate"))


def merchant_lag_of(g: GoldInputs) -> DataFrame:
    """Per merchant: pairs, lower-median and maximum lag in whole hours, and >= 72 h.

    The median is exact without gathering a merchant's lags in one task: lags
    are whole hours, so they are first counted per (merchant, lag) with a
    map-side combine, and the median is read off the running count of that
    small histogram.
    """
    rows = current_with_merchant(g).where(
        F.col("settlement_id").isNotNull() & F.col("settled_time").isNotNull()
        & F.col("txn_time").isNotNull())
    lag = whole_hours_between("txn_time", "settled_time")
    hist = rows.groupBy("merchant_id", lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy("merchant_id")
    w_run = w_all.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select("merchant_id", "lag", "n",
                         F.sum("n").over(w_run).alias("_at_or_below"),
                         F.sum("n").over(w_all).alias("_pairs"))
    return ranked.groupBy("merchant_id").agg(
        F.first("_pairs").alias("pairs"),
        F.min(F.when(F.col("_at_or_below") * 2 >= F.col("_pairs"), F.col("lag")))
        .alias("median_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.sum(F.when(F.col("lag") >= 72, F.col("n")).otherwise(F.lit(0))).alias("over_72h"),
    ).select("merchant_id", F.col("pairs").cast("long").alias("pairs"), "median_lag_hours",
             "max_lag_hours", F.col("over_72h").cast("long").alias("over_72h"))


# -- jobs over a root folder ------------------------------------------------------------

def detail_report(spark: SparkSession, root: str) -> DataFrame:
    """Audit listing of every reconciliation row, by status, transaction, settlement."""
    return detail_report_of(reconciliation_analysis(spark, root))


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per status: rows, amount and variance totals, delay statistics; largest first."""
    return status_summary_of(weighted_analysis(GoldInputs.from_feeds(spark, root)))


def reconciliation_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The one-row headline figures of the reconciliation."""
    return kpis_of(weighted_analysis(GoldInputs.from_feeds(spark, root)))


def daily_match_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction date: rows, matched rows, match rate, amount; newest first."""
    return daily_trend_of(weighted_analysis(GoldInputs.from_feeds(spark, root)))


def daily_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction date and status: rows and amount totals."""
    return daily_status_breakdown_of(weighted_analysis(GoldInputs.from_feeds(spark, root)))


def settlement_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Paired settlements per whole-day delay, with their share of all pairs."""
    return delay_histogram_of(weighted_analysis(GoldInputs.from_feeds(spark, root)))


def unmatched_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each unmatched confirmed transaction is unmatched."""
    return unmatched_reasons_of(GoldInputs.from_feeds(spark, root))


def merchant_reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: rows by outcome, match rate and unmatched amount."""
    return merchant_summary_of(GoldInputs.from_feeds(spark, root))


def top_merchants_unmatched_amount(spark: SparkSession, root: str) -> DataFrame:
    """The twenty merchants with the largest unmatched transaction amount."""
    return top_unmatched_of(merchant_summary_of(GoldInputs.from_feeds(spark, root)))


def channel_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation outcomes per sales channel."""
    return channel_rates_of(GoldInputs.from_feeds(spark, root))


def merchant_settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: median and worst settlement lag in hours."""
    return merchant_lag_of(GoldInputs.from_feeds(spark, root))


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

def _rate(part: str, whole: str) -> str:
    # 100 * part / whole rounded half up, in exact integer arithmetic.
    return (f"CASE WHEN {whole} > 0 THEN "
            f"((20000 * {part} + {whole}) // (2 * {whole}))::DOUBLE / 100 END")


DETAIL_REPORT_SQL = f"""WITH {_T}
SELECT txn_id, settlement_id, Transaction_Amount, Settlement_Amount, settle_delay_days,
       amount_variance, reconciliation_status
FROM analysis ORDER BY reconciliation_status, txn_id, settlement_id NULLS FIRST"""

STATUS_SUMMARY_SQL = f"""WITH {_T}
SELECT reconciliation_status, count(*) AS transaction_count,
       sum(Transaction_Amount) AS total_txn_amount,
       sum(Settlement_Amount) AS total_settlement_amount,
       sum(amount_variance)::DECIMAL(38,2) AS total_variance,
       avg(settle_delay_days) AS avg_delay_days, min(settle_delay_days) AS min_delay_days,
       max(settle_delay_days) AS max_delay_days
FROM analysis GROUP BY reconciliation_status
ORDER BY transaction_count DESC, reconciliation_status"""

RECONCILIATION_KPIS_SQL = f"""WITH {_T}, k AS (
  SELECT count(*) AS total_transactions,
    sum(CASE WHEN reconciliation_status = 'MATCHED' THEN 1 ELSE 0 END)::BIGINT AS matched_count,
    sum(CASE WHEN reconciliation_status = 'NO_MATCH_FOUND' THEN Transaction_Amount ELSE 0 END)
      ::DECIMAL(38,2) AS unmatched_amount,
    sum(CASE WHEN reconciliation_status = 'DELAYED_SETTLEMENT' THEN 1 ELSE 0 END)::BIGINT
      AS delayed_count,
    sum(CASE WHEN reconciliation_status = 'AMOUNT_MISMATCH' THEN 1 ELSE 0 END)::BIGINT
      AS mismatch_count,
    avg(CASE WHEN settlement_id IS NOT NULL THEN settle_delay_days END) AS avg_settlement_delay
  FROM analysis)
SELECT total_transactions, matched_count,
       {_rate('matched_count', 'total_transactions')} AS match_rate_percentage,
       unmatched_amount, delayed_count, mismatch_count, avg_settlement_delay FROM k"""

DAILY_MATCH_TREND_SQL = f"""WITH {_T}, d AS (
  SELECT CAST(txn_time AS DATE) AS transaction_date, count(*) AS daily_transactions,
    sum(CASE WHEN reconciliation_status = 'MATCHED' THEN 1 ELSE 0 END)::BIGINT AS daily_matched,
    sum(Transaction_Amount) AS daily_total_amount
  FROM analysis GROUP BY 1)
SELECT transaction_date, daily_transactions, daily_matched,
       {_rate('daily_matched', 'daily_transactions')} AS daily_match_rate, daily_total_amount
FROM d ORDER BY transaction_date DESC NULLS LAST"""

DAILY_STATUS_BREAKDOWN_SQL = f"""WITH {_T}
SELECT CAST(txn_time AS DATE) AS transaction_date, reconciliation_status, count(*) AS row_count,
       sum(Transaction_Amount) AS txn_amount, sum(Settlement_Amount) AS settlement_amount,
       sum(amount_variance)::DECIMAL(38,2) AS variance
FROM analysis GROUP BY 1, 2"""

SETTLEMENT_DELAY_HISTOGRAM_SQL = f"""WITH {_T}, h AS (
  SELECT settle_delay_days, count(*) AS pair_count, sum(Settlement_Amount) AS settlement_amount
  FROM analysis WHERE settle_delay_days IS NOT NULL GROUP BY 1),
  n AS (SELECT sum(pair_count) AS total FROM h)
SELECT settle_delay_days, pair_count, settle_delay_days > 2 AS delayed, settlement_amount,
       {_rate('pair_count', 'total')} AS share_percent
FROM h, n"""

UNMATCHED_REASONS_SQL = f"""WITH {_T}, u AS (
  SELECT DISTINCT txn_id, Transaction_Amount FROM analysis
  WHERE reconciliation_status = 'NO_MATCH_FOUND'),
  s AS (SELECT transaction_id, count(*) AS n, bool_or(status = 'SETTLED') AS any_settled
        FROM fact_settlements GROUP BY 1)
SELECT u.txn_id, u.Transaction_Amount, coalesce(s.n, 0)::BIGINT AS settlement_count,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'MISSING_SETTLEMENT'
            WHEN NOT coalesce(s.any_settled, false) THEN 'NOT_SETTLED'
            ELSE 'OUT_OF_TOLERANCE' END AS reason
FROM u LEFT JOIN s ON u.txn_id = s.transaction_id"""

MERCHANT_RECONCILIATION_SUMMARY_SQL = f"""WITH {_T}, a AS (
  SELECT merchant_id, count(*) AS rows,
    sum(CASE WHEN reconciliation_status = 'MATCHED' THEN 1 ELSE 0 END)::BIGINT AS matched,
    sum(CASE WHEN reconciliation_status = 'DELAYED_SETTLEMENT' THEN 1 ELSE 0 END)::BIGINT
      AS delayed,
    sum(CASE WHEN reconciliation_status = 'AMOUNT_MISMATCH' THEN 1 ELSE 0 END)::BIGINT
      AS mismatched,
    sum(CASE WHEN reconciliation_status = 'NO_MATCH_FOUND' THEN 1 ELSE 0 END)::BIGINT
      AS unmatched,
    sum(CASE WHEN reconciliation_status = 'NO_MATCH_FOUND' THEN Transaction_Amount ELSE 0 END)
      ::DECIMAL(38,2) AS unmatched_amount
  FROM current_analysis GROUP BY merchant_id)
SELECT a.merchant_id, m.merchant_name, rows, matched, delayed, mismatched, unmatched,
       {_rate('matched', 'rows')} AS match_rate, unmatched_amount
FROM a LEFT JOIN (SELECT * FROM dim_merchants WHERE valid_to IS NULL) m
  ON a.merchant_id = m.merchant_id"""

TOP_MERCHANTS_UNMATCHED_AMOUNT_SQL = f"""WITH s AS ({MERCHANT_RECONCILIATION_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY unmatched_amount DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, merchant_name, unmatched, unmatched_amount
FROM s ORDER BY unmatched_amount DESC, merchant_id LIMIT 20"""

CHANNEL_MATCH_RATES_SQL = f"""WITH {_T}, a AS (
  SELECT channel, count(*) AS rows,
    sum(CASE WHEN reconciliation_status = 'MATCHED' THEN 1 ELSE 0 END)::BIGINT AS matched,
    sum(CASE WHEN reconciliation_status = 'NO_MATCH_FOUND' THEN 1 ELSE 0 END)::BIGINT
      AS unmatched
  FROM current_analysis GROUP BY channel)
SELECT channel, rows, matched, unmatched, {_rate('matched', 'rows')} AS match_rate FROM a"""

MERCHANT_SETTLEMENT_LAG_SQL = f"""WITH {_T}, l AS (
  SELECT merchant_id, date_sub('hour', txn_time, settled_time) AS lag
  FROM current_analysis
  WHERE settlement_id IS NOT NULL AND settled_time IS NOT NULL AND txn_time IS NOT NULL),
  r AS (SELECT merchant_id, lag, row_number() OVER (PARTITION BY merchant_id ORDER BY lag) AS rn,
               count(*) OVER (PARTITION BY merchant_id) AS n FROM l)
SELECT merchant_id, max(n)::BIGINT AS pairs,
       min(CASE WHEN 2 * rn >= n THEN lag END) AS median_lag_hours,
       max(lag) AS max_lag_hours, sum(CASE WHEN lag >= 72 THEN 1 ELSE 0 END)::BIGINT AS over_72h
FROM r GROUP BY merchant_id"""
