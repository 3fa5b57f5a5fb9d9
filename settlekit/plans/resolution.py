"""Identity resolution and re-matching of unpaired money.

- ``user_identity_clusters``: accounts linked by a shared email, transitively.
- ``orphan_settlement_rematch``: orphan settlements proposed for unmatched
  transactions of equal amount settled shortly after them.
- ``split_settlement_assignment``: settled parts that jointly pay an
  unmatched transaction.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from settlekit.functions.arithmetic import dec
from settlekit.functions.temporal import MICROS_PER_HOUR, exact_hours_between
from settlekit.operators import matching as m
from settlekit.operators.assignment import assign_parts, closest_pairs
from settlekit.operators.graph import connected_components
from settlekit.operators.quality import normalised_text, orphans
from settlekit.plans import gold
from settlekit.plans.reconciliation import GoldInputs, current_analysis_of
from settlekit.rules import DEFAULT_RULES
from settlekit.workspace import checkpoint_root
from settlekit.sources.tables import read_table

# Longest gap, in hours, between a transaction and a settlement proposed for it.
REMATCH_WINDOW_HOURS = 72


def user_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each user with the least user_id of its email-linked cluster and the cluster size."""
    checkpoint_root(spark)
    users = read_table(spark, root, "user_feed").select("user_id").distinct()
    hist = gold.dim_users_history(spark, root)
    email = normalised_text(F.col("email"))
    shared = (hist.select("user_id", email.alias("email_norm"))
              .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != "")).distinct().checkpoint())
    # Linking each user to the least one of an email joins them all, without pairs.
    least = shared.groupBy("email_norm").agg(F.min("user_id").alias("least_user"))
    groups = connected_components(shared.join(least, "email_norm"), "user_id", "least_user")
    labels = users.join(groups, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size")


def orphan_settlement_rematch(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one proposals between orphan settlements and unmatched transactions.

    Candidates share the exact amount and are settled 0-72 hours after the
    transaction. They are taken in ascending gap, then settlement_id, orphan
    transaction id and txn_id, each kept when neither its orphan nor its
    transaction was kept before.
    """
    g = GoldInputs.from_feeds(spark, root)
    settled = m.with_status(g.settlements, DEFAULT_RULES.settled_status)
    o = orphans(settled, read_table(spark, root, "txn_feed").select("transaction_id"), "transaction_id").where(
        F.col("amount").isNotNull() & F.col("settled_time").isNotNull()).select(
        "amount", F.col("settled_time").alias("at"),
        F.struct("settlement_id", F.col("transaction_id").alias("orphan_transaction_id"), "amount",
                 "settled_time").alias("id"))
    t = (current_analysis_of(g).where(
        (F.col("reconciliation_status") == m.NO_MATCH) & F.col("Transaction_Amount").isNotNull()
        & F.col("txn_time").isNotNull())
        .select(F.col("Transaction_Amount").alias("amount"), F.col("txn_time").alias("at"),
                F.struct("txn_id", "txn_time").alias("id")).distinct())
    pairs = closest_pairs(t, o, "amount", "at", REMATCH_WINDOW_HOURS * MICROS_PER_HOUR)
    return pairs.select("end_id.settlement_id", "end_id.orphan_transaction_id", "start_id.txn_id", "end_id.amount",
                        exact_hours_between("start_id.txn_time", "end_id.settled_time").alias("gap_hours"))


_SPLIT_SCHEMA = StructType([
    StructField("transaction_id", StringType()), StructField("amount", DecimalType(28, 2)),
    StructField("settlement_id", StringType()), StructField("part_amount", DecimalType(28, 2)),
    StructField("settled_time", TimestampNTZType()), StructField("parts", LongType()),
    StructField("parts_total", DecimalType(38, 2)), StructField("difference", DecimalType(38, 2))])


def split_settlement_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Settled parts assigned to the unmatched transaction they jointly pay.

    For every unmatched confirmed transaction (open dimension versions), its
    settled parts that were not paired on their own are searched for a subset
    of two or more whose amounts sum to the transaction amount within the
    tolerance. One row per assigned part. Sums per transaction settle the cases
    where all parts fit, or none can; only the others are searched.
    """
    g = GoldInputs.from_feeds(spark, root)
    open_txns = current_analysis_of(g).where(
        (F.col("reconciliation_status") == m.NO_MATCH) & F.col("Transaction_Amount").isNotNull()
    ).select(F.col("txn_id").alias("transaction_id"),
             F.col("Transaction_Amount").alias("amount")).distinct()
    parts = m.with_status(g.settlements, DEFAULT_RULES.settled_status).where(
        F.col("amount").isNotNull()).select(
        "transaction_id", "settlement_id", F.col("amount").alias("part_amount"), "settled_time")
    cands = open_txns.join(parts, "transaction_id")
    tol, part = DEFAULT_RULES.tolerance, F.col("part_amount")
    sums = cands.groupBy("transaction_id", "amount").agg(
        F.count("*").alias("parts"), F.sum("part_amount").alias("parts_total"),
        F.sum(F.when(part > 0, part).otherwise(0)).alias("_most"), F.sum(F.when(part < 0, part).otherwise(0)).alias("_least"))
    difference = F.col("parts_total") - F.col("amount")
    fit = F.abs(difference) <= dec(tol)
    known = cands.join(sums.drop("amount"), "transaction_id").where("parts > 1")
    whole = known.where(fit).withColumn("difference", difference).select(
        *[F.col(f.name).cast(f.dataType) for f in _SPLIT_SCHEMA.fields])
    unclear = known.where(~fit & (F.col("parts") > 2) & (F.col("_most") >= F.col("amount") - dec(tol))
                          & (F.col("_least") <= F.col("amount") + dec(tol))).select(*cands.columns)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = assign_parts(pdf, Decimal(tol))
        return out[[f.name for f in _SPLIT_SCHEMA.fields]]

    return whole.unionByName(unclear.groupBy("transaction_id").applyInPandas(solve, _SPLIT_SCHEMA))
