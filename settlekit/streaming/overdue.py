"""Alerts for successful transactions that are not paid out in time.

Transactions and settlements are joined as streams, in the order in which they
landed. A transaction waits in the join's state until the watermark passes its
deadline; if no payout met it by then, it comes out alone and is stored as an
alert. State on both sides is dropped once it can meet nothing any more, so it
holds days of data however long the streams run.

The join sees payouts that landed at most ``LOOKBACK`` before their transaction,
and its watermark trails the newest rows. Both are made up for when alerts are
read: the few transactions whose deadline lies between are added, and every alert
is held against the payouts of its transaction, which also tells when it cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from settlekit.functions.temporal import ntz
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_if_stored
from settlekit.streaming.silver import drain

DEADLINE = "INTERVAL 72 HOURS"
LOOKBACK = "INTERVAL 30 DAYS"
TOLERANCE = "2 hours"  # how far rows may land out of order


def _instant(c: str) -> Column:
    """A timestamp without zone as an instant, whatever zone the session has."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col(c)))


def _with_status(rows: DataFrame, status: str) -> DataFrame:
    return rows.where((F.col("status") == status) & F.col("transaction_id").isNotNull()).select("transaction_id", "landed_at")


def _successful(transactions: DataFrame) -> DataFrame:
    return _with_status(transactions, DEFAULT_RULES.success_status)


def _payouts(settlements: DataFrame) -> DataFrame:
    return _with_status(settlements, DEFAULT_RULES.settled_status)


def raise_alerts(transactions: DataFrame, settlements: DataFrame, path: str, checkpoint: str) -> None:
    """Drains both streams; stores each successful transaction whose deadline passed without a payout."""
    t = _successful(transactions).withColumn("at", _instant("landed_at")).withWatermark("at", TOLERANCE)
    p = _payouts(settlements).select(F.col("transaction_id").alias("paid_id"), _instant("landed_at").alias("paid_at")
                                     ).withWatermark("paid_at", TOLERANCE)
    in_time = F.expr(f"transaction_id = paid_id AND paid_at < at + {DEADLINE} AND paid_at >= at - {LOOKBACK}")
    drain(t.join(p, in_time, "left_outer").where("paid_id IS NULL").select("transaction_id", "landed_at"), path, checkpoint)


def current_alerts(spark: SparkSession, path: str, transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row per alert as of the newest landed row: ``transaction_id``, ``due_at`` and ``cleared_at``.

    ``transactions`` and ``settlements`` are the landed rows so far, as tables. A payout
    clears an alert when it lands; an open alert has no ``cleared_at``.
    """
    newest = [rows.agg(F.max("landed_at")).first()[0]
              for rows in (transactions, settlements, _successful(transactions), _payouts(settlements))]
    now = max((at for at in newest if at is not None), default=None)
    if now is None:
        return spark.createDataFrame([], "transaction_id string, due_at timestamp_ntz, cleared_at timestamp_ntz")
    due = F.col("landed_at") + F.expr(DEADLINE)
    candidates = _successful(transactions)
    raised = read_if_stored(spark, path)
    if raised is not None and None not in newest:
        # The watermark follows the slower stream, in milliseconds; what was due before it is stored.
        passed = ntz(min(newest[2:])) - F.expr(f"INTERVAL {TOLERANCE}") - F.expr("INTERVAL 1 SECOND")
        candidates = candidates.where(due >= passed).unionByName(raised)
    alerts = candidates.where(due <= ntz(now)).groupBy("transaction_id").agg(F.min(due).alias("due_at"))
    paid = (_payouts(settlements).join(alerts.select("transaction_id"), "transaction_id", "left_semi")
            .groupBy("transaction_id").agg(F.min("landed_at").alias("cleared_at")))
    return alerts.join(paid, "transaction_id", "left").where("cleared_at IS NULL OR cleared_at >= due_at")
