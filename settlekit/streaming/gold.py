"""Change-capture flows applied per micro-batch (``foreachBatch``).

One flow per entity reads that entity's silver table as a stream and keeps
one change log, which gives two targets:

- the type 1 side table with every column and the landing stamps (the
  latest row per key), and
- the gold table: type 2 history for dimensions, or the type 1 fact without
  the stamps.

A micro-batch adds only its own rows to the log, as they are: readers merge
the log by key in change order anyway. What a batch writes does not depend on
the size of the target. That merge is a
maximum, which is associative and idempotent, so late rows land in order, and
a replayed batch replaces its own folder and changes nothing. The logs of the
facts are stored in buckets of the transaction, so that merging them moves no
rows between tasks. Those of the dimensions are not, since one merchant or user
may have very many rows.

Every ``COMPACT_EVERY`` batches the log so far is merged into one base, and
readers take the newest base and the changes after it. Older folders are left
to whoever manages the storage. Once a drain is over, both targets are merged
from the log and written as tables of their own, which readers take until the
next batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.functions.temporal import with_processing_time
from settlekit.operators.cdc import latest_state, history
from settlekit.plans.gold import MERCHANT_TRACKED, STAMPS, USER_TRACKED, landing_day
from settlekit.sources.tables import read_if_stored
from settlekit.streaming.silver import register_table
from settlekit.streaming.versions import (COMPACT_EVERY, MergedLog, committed_versions, read_version, read_versions_after,
                                          version_path, write_version)

PROCESSED = "processed_timestamp"


@dataclass(frozen=True)
class EntityFlow:
    """Keys, sequencing and targets of one entity's change capture."""

    entity: str
    keys: tuple[str, ...]
    sequence_by: tuple[str, ...]
    side_table: str
    gold_table: str
    tracked: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()
    dealt_by: str | None = None

    @property
    def is_history(self) -> bool:
        return bool(self.tracked)


FLOWS = {
    "users": EntityFlow("users", ("user_id",), ("landed_at", "created_date"),
                        "silver_users", "dim_users", USER_TRACKED, ("user_key",)),
    "merchants": EntityFlow("merchants", ("merchant_id",), ("landed_at", "created_date"),
                            "silver_merchants", "dim_merchants", MERCHANT_TRACKED,
                            ("merchant_key",)),
    "transactions": EntityFlow("transactions", ("transaction_id",), ("landed_at", "created_at"),
                               "silver_transactions", "fact_transactions",
                               dealt_by="transaction_id"),
    "settlements": EntityFlow("settlements", ("settlement_id", "transaction_id"),
                              ("landed_at", "created_at"), "silver_settlements",
                              "fact_settlements", dealt_by="transaction_id"),
}


class FlowState:
    """Change log, bases and set-aside rows of one flow under ``root``."""

    def __init__(self, spark: SparkSession, flow: EntityFlow, root: str):
        self.spark, self.flow, self.root = spark, flow, root.rstrip("/")
        self.log = MergedLog(spark, self.root, self.merged, flow.dealt_by)

    def merged(self, rows: DataFrame) -> DataFrame:
        """The changes that still matter: the latest per key, or every distinct one for a history."""
        if self.flow.is_history:
            return rows.distinct()
        return latest_state(rows, list(self.flow.keys), list(self.flow.sequence_by))

    def read(self, target: str) -> DataFrame | None:
        """The side table or the gold table as of now; None before the first change.

        A table that is stored as of the newest batch is read as it is; only
        otherwise is the log merged.
        """
        f, batches = self.flow, committed_versions(self.spark, f"{self.root}/changes")
        if not batches:
            return None
        if batches[-1] in committed_versions(self.spark, f"{self.root}/{target}"):
            return self.spark.read.parquet(version_path(f"{self.root}/{target}", batches[-1]))
        if target == f.gold_table and not f.is_history:
            return self.read(f.side_table).drop(*STAMPS)
        keys, order, changes = list(f.keys), list(f.sequence_by), self.log.read()
        if target == f.gold_table:
            return history(changes, keys, order, list(f.tracked), list(f.extra), chunk=landing_day())
        return latest_state(changes, keys, order)

    def set_aside(self) -> DataFrame | None:
        """Rows never applied because a part of their key is NULL; None if there are none."""
        rows = read_if_stored(self.spark, f"{self.root}/set_aside")
        return None if rows is None else rows.drop("v")

    def store(self) -> None:
        """Writes both targets as they are after the newest batch, and names them.

        A target that is already stored as of that batch stays as it is, and older
        ones are left to their readers. The side table comes first, so that the gold
        table of a type 1 flow is copied from it and the log is merged once.
        """
        batches = committed_versions(self.spark, f"{self.root}/changes")
        for target in (self.flow.side_table, self.flow.gold_table) if batches else ():
            path = f"{self.root}/{target}"
            if batches[-1] not in committed_versions(self.spark, path):
                write_version(self.read(target), path, batches[-1])
            register_table(self.spark, f"gold_{target}", version_path(path, batches[-1]))
            self.stored(target).createOrReplaceTempView(target)

    def store_if_grown(self) -> None:
        """Stores both targets if the log has gained half as many rows as the side table holds, or more.

        So a reader of every batch seldom merges a long log, and small batches do not rewrite large tables.
        """
        last = max(committed_versions(self.spark, f"{self.root}/{self.flow.side_table}"), default=None)
        added = read_versions_after(self.spark, f"{self.root}/changes", last)
        if added is not None and (last is None or 2 * added.count() >= self.stored(self.flow.side_table).count()):
            self.store()

    def stored_path(self, target: str) -> str | None:
        """Where the newest stored copy of a target is; None if there is none."""
        versions = committed_versions(self.spark, f"{self.root}/{target}")
        return version_path(f"{self.root}/{target}", versions[-1]) if versions else None

    def stored(self, target: str) -> DataFrame | None:
        """The side table or the gold table as of the last refresh; None before the first one."""
        path = self.stored_path(target)
        return None if path is None else self.spark.read.parquet(path)


def apply_batch(state: FlowState, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Adds one micro-batch to the flow; returns the keys it touches.

    Rows with a NULL key part are stored apart and not applied. Returns None
    when the batch has nothing to apply.
    """
    keys = list(state.flow.keys)
    incomplete = reduce(or_, [F.col(k).isNull() for k in keys])
    batch = batch.persist()
    try:
        apart, rows = batch.where(incomplete), batch.where(~incomplete)
        if not apart.isEmpty():
            write_version(apart, f"{state.root}/set_aside", batch_id)
        if rows.isEmpty():
            return None
        state.log.append(rows, batch_id)
    finally:
        batch.unpersist()
    if (batch_id + 1) % COMPACT_EVERY == 0:
        state.log.compact(batch_id)
    return read_version(state.spark, f"{state.root}/changes", batch_id).select(*keys).distinct()


def staged_changes(spark: SparkSession, flow: EntityFlow, silver_path: str) -> DataFrame:
    """The entity's silver table as a stream, each row stamped when it is processed.

    It is published as the view ``staged_<entity>``.
    """
    schema = spark.read.option("mergeSchema", "true").parquet(silver_path).schema
    stream = spark.readStream.schema(schema).option("mergeSchema", "true").parquet(silver_path)
    with_processing_time(stream, column=PROCESSED).createOrReplaceTempView(f"staged_{flow.entity}")
    return spark.table(f"staged_{flow.entity}")


def run_flow(spark: SparkSession, flow: EntityFlow, silver_path: str, state_root: str,
             checkpoint: str, on_batch=None, state: FlowState | None = None) -> FlowState:
    """Drains the entity's silver table through the flow; ``on_batch(batch, id, touched)``
    runs after each applied batch."""
    state = state or FlowState(spark, flow, state_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = apply_batch(state, batch, batch_id)
        if touched is not None and on_batch is not None:
            on_batch(batch, batch_id, touched)

    q = (staged_changes(spark, flow, silver_path).drop(PROCESSED).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return state
