"""Explains money that does not reconcile.

- ``orphan_payout_investigation``: the transaction that each orphan payout most
  likely pays, by a misspelt reference or else by amount and time.
- ``failure_patterns``: combinations of bank, rail, channel and other attributes
  in which payments fail to reconcile unusually often.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.operators import matching as m
from settlekit.operators.cdc import latest_state, open_versions
from settlekit.operators.patterns import frequent_patterns
from settlekit.operators.proposals import nearest_amounts, nearly_equal_ids
from settlekit.operators.quality import normalised_text, orphans
from settlekit.plans.reconciliation import ANALYSIS_TABLES_SQL, GoldInputs, current_analysis_of
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_table

PAYOUT_WITHIN_HOURS = 72
PATTERN_COLUMNS = ("acquirer", "rail", "payout_currency", "attempts", "channel", "category", "country")
LEAST_SHARE = Fraction(2, 100)
LEAST_LIFT = Fraction(3, 2)


def orphan_payout_investigation(spark: SparkSession, root: str) -> DataFrame:
    """One row per settled payout of an unknown transaction, with the proposed one and what speaks for it."""
    g = GoldInputs.from_feeds(spark, root)
    ids = read_table(spark, root, "txn_feed").select(F.col("transaction_id").alias("id"))
    payouts = orphans(m.settled(g.settlements), ids, "transaction_id", "id").select(
        "settlement_id", "transaction_id", "amount", F.col("settled_time").alias("at"),
        normalised_text(F.col("transaction_id")).alias("text"))
    similar = nearly_equal_ids(payouts, ids).groupBy("text").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("id") != F.col("text"), "id")).getField("id").alias("by_id"))
    known = payouts.join(similar, "text", "left")
    unpaid = current_analysis_of(g).where(F.col("reconciliation_status") == m.NO_MATCH).select(
        F.col("txn_id").alias("id"), F.col("Transaction_Amount").alias("amount"), F.col("txn_time").alias("at")).distinct()
    key = F.struct("settlement_id", "transaction_id")
    near = nearest_amounts(known.where("by_id IS NULL").select(key.alias("id"), "amount", "at"), unpaid,
                           DEFAULT_RULES.tolerance, PAYOUT_WITHIN_HOURS)
    near = near.select("id.settlement_id", "id.transaction_id", "candidates", "best")
    return known.join(near, ["settlement_id", "transaction_id"], "left").select(
        "settlement_id", "transaction_id",
        F.when(F.col("by_id").isNotNull(), "REFERENCE").when(F.col("best").isNotNull(), "AMOUNT").otherwise("NONE").alias("evidence"),
        F.coalesce("n", "candidates", F.lit(0)).cast("long").alias("candidates"), F.coalesce("by_id", "best").alias("proposed_txn_id"))


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Attribute combinations that hold for many failed payments and fail far more often than most."""
    g = GoldInputs.from_feeds(spark, root)
    matched = F.max((F.col("reconciliation_status") == m.MATCHED).cast("int"))
    outcomes = current_analysis_of(g).groupBy(F.col("txn_id").alias("transaction_id")).agg((1 - matched).alias("failed"))
    route = latest_state(read_table(spark, root, "route_feed"), ["transaction_id"], ["landed_at"]).select(
        "transaction_id", "acquirer", "rail", "payout_currency", "attempts")
    records = (outcomes.join(g.transactions.select("transaction_id", "user_id", "merchant_id", "channel"), "transaction_id")
               .join(route, "transaction_id", "left")
               .join(open_versions(g.merchants).select("merchant_id", "category"), "merchant_id", "left")
               .join(open_versions(g.users).select("user_id", "country"), "user_id", "left"))
    return frequent_patterns(records, PATTERN_COLUMNS, "failed", LEAST_SHARE, LEAST_LIFT)


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

ORPHAN_PAYOUT_INVESTIGATION_SQL = f"""WITH {ANALYSIS_TABLES_SQL}, ids AS (SELECT DISTINCT transaction_id AS id FROM txn_feed),
payouts AS (
  SELECT settlement_id, transaction_id, amount, settled_time, lower(trim(transaction_id, E' \\t\\r\\n')) AS clean
  FROM fact_settlements WHERE status = 'SETTLED' AND transaction_id NOT IN (SELECT id FROM ids)
), similar_ids AS (
  SELECT clean, count(*) AS n, first(id ORDER BY id <> clean, id) AS id
  FROM (SELECT DISTINCT clean FROM payouts), ids WHERE abs(length(clean) - length(id)) < 2 AND levenshtein(clean, id) <= 1 GROUP BY 1
), unpaid AS (
  SELECT DISTINCT t.transaction_id AS id, t.amount, t.txn_time FROM fact_transactions t
  WHERE t.status = 'SUCCESS' AND user_id IN (SELECT user_id FROM user_feed) AND merchant_id IN (SELECT merchant_id FROM merchant_feed)
    AND NOT EXISTS (SELECT 1 FROM fact_settlements s WHERE s.status = 'SETTLED' AND s.transaction_id = t.transaction_id
                    AND abs(s.amount - t.amount) <= 0.05)
), near AS (
  SELECT settlement_id, transaction_id, count(*) AS n,
         first(id ORDER BY abs(u.amount - p.amount), settled_time - txn_time, id) AS id
  FROM payouts p JOIN unpaid u ON abs(u.amount - p.amount) <= 0.05 AND txn_time <= settled_time
    AND txn_time >= settled_time - INTERVAL 72 HOURS GROUP BY 1, 2)
SELECT p.settlement_id, p.transaction_id,
       CASE WHEN s.id IS NOT NULL THEN 'REFERENCE' WHEN near.id IS NOT NULL THEN 'AMOUNT' ELSE 'NONE' END AS evidence,
       coalesce(s.n, near.n, 0) AS candidates, coalesce(s.id, near.id) AS proposed_txn_id
FROM payouts p LEFT JOIN similar_ids s USING (clean) LEFT JOIN near ON near.settlement_id = p.settlement_id
  AND near.transaction_id = p.transaction_id"""

_FITS = ", ".join(PATTERN_COLUMNS)
FAILURE_PATTERNS_SQL = f"""WITH {ANALYSIS_TABLES_SQL}, outcomes AS (
  SELECT t.transaction_id, max(t.user_id) AS user_id, max(t.merchant_id) AS merchant_id, max(t.channel) AS channel,
    CASE WHEN bool_or(coalesce(abs(s.amount - t.amount) <= 0.01
      AND coalesce(epoch_us(s.settled_time) - epoch_us(t.txn_time) < 3 * 86400000000, true), false)) THEN 0 ELSE 1 END AS failed
  FROM fact_transactions t LEFT JOIN fact_settlements s ON s.transaction_id = t.transaction_id AND s.status = 'SETTLED'
  WHERE t.status = 'SUCCESS' AND user_id IN (SELECT user_id FROM user_feed) AND merchant_id IN (SELECT merchant_id FROM merchant_feed)
  GROUP BY 1
), route AS (
  SELECT * FROM route_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
    acquirer DESC NULLS LAST, rail DESC NULLS LAST, payout_currency DESC NULLS LAST, attempts DESC NULLS LAST, run_label DESC) = 1
), records AS (
  SELECT failed, {_FITS} FROM outcomes LEFT JOIN route USING (transaction_id)
  LEFT JOIN (SELECT merchant_id, category FROM dim_merchants WHERE valid_to IS NULL) USING (merchant_id)
  LEFT JOIN (SELECT user_id, country FROM dim_users WHERE valid_to IS NULL) USING (user_id)
), total AS (SELECT count(*) AS records, sum(failed) AS failed FROM records
), found AS (
  SELECT {_FITS}, count(*) AS records, sum(failed) AS failed,
         {', '.join(f'grouping({c}) AS open_{c}' for c in PATTERN_COLUMNS)}
  FROM records GROUP BY CUBE ({_FITS}))
SELECT {', '.join(f'f.{c}' for c in PATTERN_COLUMNS)}, f.records, f.failed, f.failed / f.records AS failure_rate,
       (f.failed / f.records) / (t.failed / t.records) AS lift
FROM found f, total t
WHERE {' AND '.join(f'(open_{c} = 1 OR f.{c} IS NOT NULL)' for c in PATTERN_COLUMNS)}
  AND {' + '.join(f'open_{c}' for c in PATTERN_COLUMNS)} < {len(PATTERN_COLUMNS)}
  AND f.failed > 0 AND f.failed * 100 >= t.failed * 2 AND f.failed * t.records * 2 >= t.failed * f.records * 3"""
