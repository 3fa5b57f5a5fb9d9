"""The reconciliation analysis and its views.

``reconciliation_analysis`` pairs every confirmed transaction with its
settled payouts within the amount tolerance and classifies each pair; the
other jobs here are its variants (open dimension versions only, or the
versions valid when the transaction happened) and the views it is built on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.operators import matching as m
from settlekit.plans import gold
from settlekit.rules import DEFAULT_RULES, MatchRules
from settlekit.sources.tables import read_table

CONFIRMED_VIEW = "vw_confirmed_transactions"
SETTLED_VIEW = "vw_settled_transactions"
ANALYSIS_VIEW = "vw_reconciliation_analysis"


@dataclass(frozen=True)
class GoldInputs:
    """The four gold tables the reconciliation reads."""

    transactions: DataFrame
    settlements: DataFrame
    users: DataFrame
    merchants: DataFrame

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str) -> "GoldInputs":
        return cls.from_frames(read_table(spark, root, "txn_feed"),
                               read_table(spark, root, "settlement_feed"),
                               read_table(spark, root, "user_feed"),
                               read_table(spark, root, "merchant_feed"))

    @classmethod
    def from_frames(cls, txn: DataFrame, stl: DataFrame, users: DataFrame,
                    merchants: DataFrame) -> "GoldInputs":
        return cls(gold.build_fact_transactions(txn), gold.build_fact_settlements(stl),
                   gold.build_dim_users(users), gold.build_dim_merchants(merchants))


def analysis_of(g: GoldInputs, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    return m.reconcile(g.transactions, g.settlements, g.users, g.merchants, rules)


def weighted_analysis(g: GoldInputs, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """The analysis with a count in the place of repeated rows, for aggregates."""
    return m.reconcile_weighted(m.confirmed_weighted(g.transactions, g.users, g.merchants, rules),
                                g.settlements, rules)


def publish_views(g: GoldInputs, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Publishes the confirmed, settled and analysis views; returns the analysis."""
    m.confirmed(g.transactions, g.users, g.merchants, rules).createOrReplaceTempView(
        CONFIRMED_VIEW)
    m.settled(g.settlements, rules).createOrReplaceTempView(SETTLED_VIEW)
    analysis = analysis_of(g, rules)
    analysis.createOrReplaceTempView(ANALYSIS_VIEW)
    return analysis


def confirmed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions with known user and merchant, once per version pair."""
    g = GoldInputs.from_feeds(spark, root)
    out = m.confirmed(g.transactions, g.users, g.merchants)
    out.createOrReplaceTempView(CONFIRMED_VIEW)
    return out


def settled_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current settlements whose status is exactly SETTLED."""
    out = m.settled(gold.fact_settlements_latest(spark, root))
    out.createOrReplaceTempView(SETTLED_VIEW)
    return out


def reconciliation_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every confirmed row paired with its settled payouts within tolerance, classified."""
    out = analysis_of(GoldInputs.from_feeds(spark, root))
    out.createOrReplaceTempView(ANALYSIS_VIEW)
    return out


def current_analysis_of(g: GoldInputs) -> DataFrame:
    return analysis_of(g, DEFAULT_RULES.with_dim_versions("current"))


def reconciliation_current_dims(spark: SparkSession, root: str) -> DataFrame:
    """As the analysis, joining only open dimension versions (no fan-out)."""
    return current_analysis_of(GoldInputs.from_feeds(spark, root))


def matched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows whose status is MATCHED."""
    a = reconciliation_analysis(spark, root)
    return a.where(F.col("reconciliation_status") == m.MATCHED)


def _version_at(facts: DataFrame, hist: DataFrame, key: str, attr: str) -> DataFrame:
    """For each fact row, ``attr`` of the ``key`` version valid at its ``txn_time``.

    The version whose half-open interval holds txn_time; before every
    version, the earliest; NULL txn_time, the open version. An equi-join on
    the key (few versions per key) filtered by these bounds picks exactly one.
    """
    w = Window.partitionBy(key).orderBy(F.col("valid_from"), F.col("valid_to").asc_nulls_last())
    h = (hist.select(key, attr, "valid_from", "valid_to")
         .withColumn("_rank", F.row_number().over(w))
         .alias("h"))
    f = facts.alias("f")
    t = F.col("f.txn_time")
    inside = (F.col("h.valid_from") <= t) & (
        F.col("h.valid_to").isNull() | (F.col("h.valid_to") > t))
    # txn_time before the first version: its earliest version.
    before_all = (F.col("h._rank") == 1) & (t < F.col("h.valid_from"))
    open_for_null = t.isNull() & F.col("h.valid_to").isNull()
    cond = (F.col(f"f.{key}") == F.col(f"h.{key}")) & (
        (t.isNotNull() & (inside | before_all)) | open_for_null)
    return facts.alias("f").join(h, cond, "inner").select("f.*", F.col(f"h.{attr}").alias(attr))


def point_in_time_of(g: GoldInputs, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    ok = m.with_status(g.transactions, rules.success_status).select(*m.CONFIRMED_COLUMNS)
    with_user = _version_at(ok, g.users, "user_id", "user_name")
    with_both = _version_at(with_user, g.merchants, "merchant_id", "merchant_name")
    weighted = with_both.withColumn(m.COPIES, F.lit(1).cast("long"))
    out = m.reconcile_weighted(weighted, g.settlements, rules,
                               extra=("user_name", "merchant_name"))
    return out.drop(m.COPIES)


def point_in_time_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction reconciled against the user and merchant versions valid
    when it happened, with their names as of then."""
    return point_in_time_of(GoldInputs.from_feeds(spark, root))


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

ANALYSIS_TABLES_SQL = gold.GOLD_TABLES_SQL + """,
confirmed AS (
  SELECT t.transaction_id, t.user_id, t.merchant_id, t.amount, t.txn_time, t.status,
         t.created_at
  FROM fact_transactions t
  JOIN dim_users u ON t.user_id = u.user_id
  JOIN dim_merchants m ON t.merchant_id = m.merchant_id
  WHERE t.status = 'SUCCESS'
), settled AS (
  SELECT * FROM fact_settlements WHERE status = 'SETTLED'
), pairs AS (
  SELECT c.transaction_id AS txn_id, c.amount AS Transaction_Amount, c.txn_time,
         s.settlement_id, s.amount AS Settlement_Amount, s.settled_time,
         date_sub('day', c.txn_time, s.settled_time) AS settle_delay_days,
         abs(c.amount - s.amount) AS amount_variance
  FROM confirmed c LEFT JOIN settled s
    ON c.transaction_id = s.transaction_id AND abs(c.amount - s.amount) <= 0.05
), analysis AS (
  SELECT *, CASE WHEN settlement_id IS NULL THEN 'NO_MATCH_FOUND'
                 WHEN settle_delay_days > 2 THEN 'DELAYED_SETTLEMENT'
                 WHEN amount_variance > 0.01 THEN 'AMOUNT_MISMATCH'
                 ELSE 'MATCHED' END AS reconciliation_status
  FROM pairs
), current_confirmed AS (
  SELECT t.transaction_id, t.user_id, t.merchant_id, t.amount, t.txn_time, t.status,
         t.created_at, t.channel
  FROM fact_transactions t
  WHERE t.status = 'SUCCESS'
    AND t.user_id IN (SELECT user_id FROM dim_users WHERE valid_to IS NULL)
    AND t.merchant_id IN (SELECT merchant_id FROM dim_merchants WHERE valid_to IS NULL)
), current_analysis AS (
  SELECT c.transaction_id AS txn_id, c.amount AS Transaction_Amount, c.txn_time,
         s.settlement_id, s.amount AS Settlement_Amount, s.settled_time,
         date_sub('day', c.txn_time, s.settled_time) AS settle_delay_days,
         abs(c.amount - s.amount) AS amount_variance,
         CASE WHEN s.settlement_id IS NULL THEN 'NO_MATCH_FOUND'
              WHEN date_sub('day', c.txn_time, s.settled_time) > 2 THEN 'DELAYED_SETTLEMENT'
              WHEN abs(c.amount - s.amount) > 0.01 THEN 'AMOUNT_MISMATCH'
              ELSE 'MATCHED' END AS reconciliation_status,
         c.merchant_id, c.channel
  FROM current_confirmed c LEFT JOIN settled s
    ON c.transaction_id = s.transaction_id AND abs(c.amount - s.amount) <= 0.05
)"""

CONFIRMED_TRANSACTIONS_SQL = f"WITH {ANALYSIS_TABLES_SQL} SELECT * FROM confirmed"
SETTLED_TRANSACTIONS_SQL = f"WITH {ANALYSIS_TABLES_SQL} SELECT * FROM settled"
RECONCILIATION_ANALYSIS_SQL = f"WITH {ANALYSIS_TABLES_SQL} SELECT * FROM analysis"
MATCHED_TRANSACTIONS_SQL = (f"WITH {ANALYSIS_TABLES_SQL} SELECT * FROM analysis "
                            "WHERE reconciliation_status = 'MATCHED'")
RECONCILIATION_CURRENT_DIMS_SQL = (
    f"WITH {ANALYSIS_TABLES_SQL} SELECT * EXCLUDE (merchant_id, channel) FROM current_analysis")

POINT_IN_TIME_RECONCILIATION_SQL = f"""WITH {ANALYSIS_TABLES_SQL},
ranked_users AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY valid_from,
                               valid_to NULLS LAST) AS rk FROM dim_users
), ranked_merchants AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY valid_from,
                               valid_to NULLS LAST) AS rk FROM dim_merchants
), pit AS (
  SELECT t.*, u.user_name, m.merchant_name
  FROM fact_transactions t
  JOIN ranked_users u ON t.user_id = u.user_id AND (
    (t.txn_time IS NOT NULL AND ((u.valid_from <= t.txn_time
        AND (u.valid_to IS NULL OR u.valid_to > t.txn_time))
      OR (u.rk = 1 AND t.txn_time < u.valid_from)))
    OR (t.txn_time IS NULL AND u.valid_to IS NULL))
  JOIN ranked_merchants m ON t.merchant_id = m.merchant_id AND (
    (t.txn_time IS NOT NULL AND ((m.valid_from <= t.txn_time
        AND (m.valid_to IS NULL OR m.valid_to > t.txn_time))
      OR (m.rk = 1 AND t.txn_time < m.valid_from)))
    OR (t.txn_time IS NULL AND m.valid_to IS NULL))
  WHERE t.status = 'SUCCESS'
)
SELECT c.transaction_id AS txn_id, c.amount AS Transaction_Amount, c.txn_time,
       s.settlement_id, s.amount AS Settlement_Amount, s.settled_time,
       date_sub('day', c.txn_time, s.settled_time) AS settle_delay_days,
       abs(c.amount - s.amount) AS amount_variance,
       CASE WHEN s.settlement_id IS NULL THEN 'NO_MATCH_FOUND'
            WHEN date_sub('day', c.txn_time, s.settled_time) > 2 THEN 'DELAYED_SETTLEMENT'
            WHEN abs(c.amount - s.amount) > 0.01 THEN 'AMOUNT_MISMATCH'
            ELSE 'MATCHED' END AS reconciliation_status,
       c.user_name, c.merchant_name
FROM pit c LEFT JOIN settled s
  ON c.transaction_id = s.transaction_id AND abs(c.amount - s.amount) <= 0.05"""
