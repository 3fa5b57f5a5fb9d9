"""When each reconciliation outcome began and ended, as rows landed.

Nothing is reconciled again per landing. Each transaction and each settlement
has a state over time, which changes where a row of it lands; a pair exists
while both states hold, and a transaction is unmatched while it is confirmed
and has no pair. All steps are joins and windows by transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.functions.arithmetic import amount_variance, dec
from settlekit.functions.temporal import whole_days_between
from settlekit.operators import matching as m
from settlekit.operators.cdc import latest_state
from settlekit.rules import DEFAULT_RULES, MatchRules
from settlekit.sources.tables import FEED_TABLES, read_table

_KEY = ("txn_id", "settlement_id")


def states_over_time(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's state after every landing that has rows of it, with ``since`` and ``until`` (NULL: still)."""
    landed = latest_state(changes, [*keys, "landed_at"], ["created_at"])
    following = Window.partitionBy(*keys).orderBy("landed_at")
    return landed.withColumn("until", F.lead("landed_at").over(following)).withColumnRenamed("landed_at", "since")


def _lasting(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def confirmed_periods(txn: DataFrame, users: DataFrame, merchants: DataFrame, rules: MatchRules) -> DataFrame:
    """When each transaction was successful, with its user and merchant known."""
    states = m.with_status(states_over_time(txn, ["transaction_id"]), rules.success_status)
    for rows, key in ((users, "user_id"), (merchants, "merchant_id")):
        states = states.join(rows.groupBy(key).agg(F.min("landed_at").alias(f"_{key}")), key)
    return _lasting(states.select("transaction_id", "amount", "txn_time", "until",
                                  F.greatest("since", "_user_id", "_merchant_id").alias("since")))


def paired_periods(confirmed: DataFrame, settlements: DataFrame, rules: MatchRules) -> DataFrame:
    """When each transaction was paired with a settled payout, and with which outcome."""
    keyed = settlements.where(F.col("settlement_id").isNotNull() & F.col("transaction_id").isNotNull())
    paid = m.settled(states_over_time(keyed, ["settlement_id", "transaction_id"]), rules)
    t, s = confirmed.alias("t"), paid.alias("s")
    pairs = t.join(s, (F.col("t.transaction_id") == F.col("s.transaction_id"))
                   & (amount_variance("t.amount", "s.amount") <= dec(rules.tolerance)))
    outcome = m.classify(F.col("s.settlement_id"), whole_days_between("t.txn_time", "s.settled_time"),
                         amount_variance("t.amount", "s.amount"), rules)
    # An open end is NULL, which least() passes over.
    return _lasting(pairs.select(
        F.col("t.transaction_id").alias("txn_id"), "s.settlement_id", outcome.alias("reconciliation_status"),
        F.greatest("t.since", "s.since").alias("since"), F.least("t.until", "s.until").alias("until")))


def unmatched_periods(confirmed: DataFrame, pairs: DataFrame) -> DataFrame:
    """When each transaction was confirmed and had no pair, by counting both as they begin and end."""
    def steps(periods: DataFrame, key: str, column: str) -> DataFrame:
        other = "paired" if column == "confirmed" else "confirmed"
        ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias(column)),
                       F.struct(F.col("until").alias("at"), F.lit(-1).alias(column)))
        return periods.select(F.col(key).alias("txn_id"), F.inline(ends)).where("at is not null").withColumn(
            other, F.lit(0))

    moments = (steps(confirmed, "transaction_id", "confirmed").unionByName(steps(pairs, "txn_id", "paired"))
               .groupBy("txn_id", "at").agg(F.sum("confirmed").alias("confirmed"), F.sum("paired").alias("paired")))
    order = Window.partitionBy("txn_id").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    between = moments.select("txn_id", F.col("at").alias("since"), F.lead("at").over(order).alias("until"),
                             F.sum("confirmed").over(so_far).alias("confirmed"), F.sum("paired").over(so_far).alias("paired"))
    return between.where("confirmed > 0 and paired = 0").select(
        "txn_id", F.lit(None).cast("string").alias("settlement_id"), F.lit(m.NO_MATCH).alias("reconciliation_status"),
        "since", "until")


def unbroken(periods: DataFrame) -> DataFrame:
    """Joins periods of one key and outcome that follow each other without a gap."""
    order = Window.partitionBy(*_KEY).orderBy("since")
    goes_on = (F.lag("until").over(order) == F.col("since")) & (
        F.lag("reconciliation_status").over(order) == F.col("reconciliation_status"))
    begins = periods.withColumn("_new", F.when(goes_on, 0).otherwise(1))
    numbered = begins.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_KEY, "reconciliation_status", "_run").agg(
        F.min("since").alias("valid_from"),
        F.when(~F.bool_or(F.col("until").isNull()), F.max("until")).alias("valid_to")).drop("_run")


def outcome_history(feeds: dict[str, DataFrame], rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Every outcome of every transaction and payout, with the landings at which it began and ended.

    At any instant, the rows valid then are the reconciliation (open dimension
    versions) over what had landed by then.
    """
    confirmed = confirmed_periods(feeds["txn_feed"], feeds["user_feed"], feeds["merchant_feed"], rules)
    pairs = paired_periods(confirmed, feeds["settlement_feed"], rules)
    return unbroken(pairs.unionByName(unmatched_periods(confirmed, pairs)))


def reconciliation_outcome_history(spark: SparkSession, root: str) -> DataFrame:
    """When each transaction became matched, late, mismatched or unmatched, over all landings."""
    return outcome_history({t: read_table(spark, root, t) for t in FEED_TABLES})
