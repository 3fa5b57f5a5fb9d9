"""Settlements whose transaction has not landed within three days.

The settlement and transaction landings are read as one stream (both
projected to ``kind, settlement_id, transaction_id, landed_at``). Per
micro-batch, the first landing of each settlement key and of each transaction
id is stored, and readers merge the batches with ``min``. ``min`` is
associative and idempotent, so a replayed batch changes nothing and rows
landing out of order are absorbed. A batch writes its own rows only, and from
time to time all batches so far are merged into one base. The event-time watermark is the latest landing seen;
a settlement key whose first landing plus the deadline has passed it, with
no transaction landed by then, is emitted once to the alerts table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.sources.tables import read_if_stored
from settlekit.streaming.versions import COMPACT_EVERY, MergedLog, write_version

# How long a transaction may land after its settlement before the settlement is flagged.
DEADLINE = dt.timedelta(hours=72)


def _events(settlements: DataFrame, transactions: DataFrame) -> DataFrame:
    s = settlements.where(F.col("transaction_id").isNotNull()).select(
        F.lit("S").alias("kind"), "settlement_id", "transaction_id", "landed_at")
    t = transactions.select(F.lit("T").alias("kind"), F.lit(None).cast("string")
                            .alias("settlement_id"), "transaction_id", "landed_at")
    return s.unionByName(t)


def _deadline(c):
    return c + F.expr(f"INTERVAL {int(DEADLINE.total_seconds())} SECONDS")


def overdue(settlement_first: DataFrame, txn_first: DataFrame) -> DataFrame:
    """Settlement keys with no transaction landed within the deadline."""
    j = settlement_first.join(txn_first, "transaction_id", "left")
    late = F.col("txn_first_landed_at").isNull() | (
        F.col("txn_first_landed_at") > _deadline(F.col("first_landed_at")))
    return j.where(late).select("settlement_id", "transaction_id", "first_landed_at",
                                "txn_first_landed_at")


def _first_settlements(rows: DataFrame) -> DataFrame:
    return rows.groupBy("settlement_id", "transaction_id").agg(F.min("first_landed_at").alias("first_landed_at"))


def _first_transactions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transaction_id").agg(F.min("txn_first_landed_at").alias("txn_first_landed_at"))


class OrphanWatch:
    """Keyed first-landing state and emitted alerts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.settlements = MergedLog(spark, f"{self.root}/settlements", _first_settlements)
        self.transactions = MergedLog(spark, f"{self.root}/transactions", _first_transactions)

    def _stored(self, name: str, before: int | None = None) -> DataFrame | None:
        rows = read_if_stored(self.spark, f"{self.root}/{name}")
        if rows is None:
            return None
        return (rows if before is None else rows.where(F.col("v") < before)).drop("v")

    def _overdue(self) -> DataFrame | None:
        settlements, transactions = self.settlements.read(), self.transactions.read()
        if settlements is None:
            return None
        return overdue(_first_settlements(settlements), _first_transactions(transactions))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch and the alerts that fall due with it."""
        self.settlements.add(batch.where(F.col("kind") == "S").withColumnRenamed("landed_at", "first_landed_at"), batch_id)
        self.transactions.add(batch.where(F.col("kind") == "T").withColumnRenamed("landed_at", "txn_first_landed_at"), batch_id)
        write_version(batch.agg(F.max("landed_at").alias("watermark")), f"{self.root}/watermark", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.settlements.compact(batch_id)
            self.transactions.compact(batch_id)
        mark = self._stored("watermark").select(F.max("watermark")).scalar()
        new = self._overdue().where(_deadline(F.col("first_landed_at")) < mark)
        emitted = self._stored("alerts", before=batch_id)
        if emitted is not None:
            new = new.join(emitted, ["settlement_id", "transaction_id"], "left_anti")
        write_version(new, f"{self.root}/alerts", batch_id)

    def alerts(self) -> DataFrame | None:
        """Keys emitted so far, each once, as their deadline passed."""
        return self._stored("alerts")

    def final(self) -> DataFrame | None:
        """After all input: every key with no transaction landed within its deadline."""
        return self._overdue()


def watch(spark: SparkSession, settlement_stream: DataFrame, txn_stream: DataFrame,
          root: str, checkpoint: str) -> OrphanWatch:
    """Drains both landings through the watch; returns its state."""
    state = OrphanWatch(spark, root)
    q = (_events(settlement_stream, txn_stream).writeStream
         .foreachBatch(lambda df, bid: state.apply(df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return state


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

STREAMING_ORPHAN_WATCH_SQL = """
WITH s AS (SELECT settlement_id, transaction_id, min(landed_at) AS first_landed_at
           FROM settlement_feed WHERE transaction_id IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT transaction_id, min(landed_at) AS txn_first_landed_at
           FROM txn_feed GROUP BY 1)
SELECT s.settlement_id, s.transaction_id, s.first_landed_at, t.txn_first_landed_at
FROM s LEFT JOIN t USING (transaction_id)
WHERE t.txn_first_landed_at IS NULL
   OR t.txn_first_landed_at > s.first_landed_at + INTERVAL 72 HOUR"""
