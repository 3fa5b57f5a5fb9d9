"""Reconciliation results kept current by recomputing touched transactions only.

A change touches the transactions it can alter: a transaction row its own
id, a settlement row the id it pays, a user or merchant change every
transaction of that user or merchant. A refresh takes in the changes of all
four flows since the last one, so a transaction that several of them touch is
reconciled once. It recomputes the analysis for the touched ids alone (the facts are semi-joined to them before the
tolerance join) and writes only their rows, with the ids. A transaction's
current rows are those of the last refresh that touched it; from time to time the
current rows of all transactions are stored as one base, and older refreshes are
not read any more. The daily trend and the headline figures are kept as
additive state: the touched ids' old rows are subtracted and their new rows
added, so only the affected days change and nothing is counted twice. The headline
figures are the sums of the days, so old rows are looked up once per refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from settlekit.functions.arithmetic import percentage
from settlekit.functions.temporal import calendar_date
from settlekit.operators import matching as m
from settlekit.plans.reconciliation import GoldInputs, analysis_of
from settlekit.rules import DEFAULT_RULES, MatchRules
from settlekit.sources.tables import read_if_stored
from settlekit.streaming.versions import (COMPACT_EVERY, committed_versions, newest_base, read_version, read_versions_after,
                                          version_path, write_base, write_version)


def touched_transactions(entity: str, touched: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transaction ids whose reconciliation a change to ``entity`` keys can alter."""
    if entity == "transactions":
        return touched.select("transaction_id")
    if entity == "settlements":
        return touched.select("transaction_id").distinct()
    key = "user_id" if entity == "users" else "merchant_id"
    return transactions.join(touched.select(key).distinct(), key, "left_semi").select(
        "transaction_id")


def analysis_for(g: GoldInputs, ids: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """The analysis rows of the transactions in ``ids`` only."""
    scoped = GoldInputs(g.transactions.join(ids, "transaction_id", "left_semi"),
                        g.settlements.join(ids, "transaction_id", "left_semi"),
                        g.users, g.merchants)
    return analysis_of(scoped, rules)


# -- additive report state ----------------------------------------------------------------

def _parts(rows: DataFrame, sign: int) -> DataFrame:
    """What each row adds to (or, with ``sign`` -1, takes from) the counters of its day."""
    def flag(cond: Column) -> Column:
        return F.when(cond, sign).otherwise(0).cast("long")

    status, amount = F.col("reconciliation_status"), F.coalesce(F.col("Transaction_Amount"), F.lit(0))
    paired_delay = F.col("settlement_id").isNotNull() & F.col("settle_delay_days").isNotNull()
    return rows.select(
        calendar_date("txn_time").alias("transaction_date"),
        F.lit(sign).cast("long").alias("n"), flag(status == m.MATCHED).alias("matched"),
        (amount * sign).cast("decimal(38,2)").alias("amount"),
        flag(F.col("Transaction_Amount").isNotNull()).alias("amount_rows"),
        flag(status == m.DELAYED).alias("delayed"), flag(status == m.MISMATCH).alias("mismatched"),
        (F.when(status == m.NO_MATCH, amount).otherwise(F.lit(0)) * sign).cast("decimal(38,2)").alias("unmatched_amount"),
        (F.when(paired_delay, F.col("settle_delay_days")).otherwise(0) * sign).cast("long").alias("delay_sum"),
        flag(paired_delay).alias("delay_rows"))


def _sums(parts: DataFrame) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in parts.dtypes if c != "transaction_date"]


def update_daily(state: DataFrame | None, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Daily counters after taking ``removed`` rows out and putting ``added`` in."""
    parts = _parts(removed, -1).unionByName(_parts(added, 1))
    if state is not None:
        parts = state.unionByName(parts)
    return parts.groupBy("transaction_date").agg(*_sums(parts)).where(F.col("n") != 0)


def kpis_of_days(daily: DataFrame) -> DataFrame:
    """The one-row counter state: the sums of all days."""
    return daily.agg(*_sums(daily))


def daily_trend_from(state: DataFrame) -> DataFrame:
    return state.select(
        "transaction_date", F.col("n").alias("daily_transactions"),
        F.col("matched").alias("daily_matched"),
        percentage("matched", "n").alias("daily_match_rate"),
        F.when(F.col("amount_rows") > 0, F.col("amount")).alias("daily_total_amount"),
    ).orderBy(F.col("transaction_date").desc_nulls_last())


def kpis_from(state: DataFrame) -> DataFrame:
    nonempty = F.col("n") > 0
    return state.select(
        F.col("n").alias("total_transactions"),
        F.when(nonempty, F.col("matched")).alias("matched_count"),
        percentage("matched", "n").alias("match_rate_percentage"),
        F.when(nonempty, F.col("unmatched_amount")).alias("unmatched_amount"),
        F.when(nonempty, F.col("delayed")).alias("delayed_count"),
        F.when(nonempty, F.col("mismatched")).alias("mismatch_count"),
        F.when(F.col("delay_rows") > 0, F.col("delay_sum") / F.col("delay_rows"))
        .alias("avg_settlement_delay"))


class ResultsState:
    """Results per refresh, and the daily and headline state, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._last: int | None = None

    def last(self) -> int | None:
        """The last complete refresh: its headline row, one small file, is written last."""
        if self._last is None:
            self._last = max(committed_versions(self.spark, f"{self.root}/kpis"), default=None)
        return self._last

    def results(self, ids: DataFrame | None = None) -> DataFrame | None:
        """The current results, of the transactions in ``ids`` only if given."""
        last = self.last()
        if last is None:
            return None
        base = newest_base(self.spark, self.root)
        stored = None if base is None else read_version(self.spark, f"{self.root}/base", base)
        if ids is not None and stored is not None:
            stored = stored.join(ids, F.col("txn_id") == ids["transaction_id"], "left_semi")
        if base == last:
            return stored
        touched, rows = (read_versions_after(self.spark, f"{self.root}/{name}", base).where(F.col("v") <= last)
                         for name in ("touched", "results"))
        if ids is not None:
            touched = touched.join(ids, "transaction_id", "left_semi")
        newest = touched.groupBy(F.col("transaction_id").alias("txn_id")).agg(F.max("v").alias("v"))
        current = rows.join(newest, ["txn_id", "v"]).select(*[c for c in rows.columns if c != "v"])
        return current if stored is None else current.unionByName(stored.join(newest, "txn_id", "left_anti"))

    def compact(self) -> None:
        """Stores the current results as one base; refreshes up to now are not read any more."""
        write_base(self.results(), self.root, self.last())

    def taken(self) -> dict[str, int]:
        """The last batch of each flow that the current results take into account."""
        last = self.last()
        stored = None if last is None else read_if_stored(self.spark, version_path(f"{self.root}/taken", last))
        return {} if stored is None else {r.entity: r.batch for r in stored.collect()}

    def refresh(self, g: GoldInputs, ids: DataFrame, taken: dict[str, int] | None = None) -> None:
        """Recomputes the transactions in ``ids`` and takes their changes into the reports.

        ``taken`` is kept with the refresh: the last batch of each flow that it covers.
        """
        last = self.last()
        version = 0 if last is None else last + 1
        write_version(ids.distinct(), f"{self.root}/touched", version)
        ids = read_version(self.spark, f"{self.root}/touched", version)
        if ids.isEmpty():
            return
        write_version(analysis_for(g, ids), f"{self.root}/results", version)
        fresh = read_version(self.spark, f"{self.root}/results", version)
        removed = fresh.limit(0) if last is None else self.results(ids)
        state = None if last is None else read_version(self.spark, f"{self.root}/daily", last)
        write_version(update_daily(state, removed, fresh), f"{self.root}/daily", version)
        if taken:
            rows = self.spark.createDataFrame(list(taken.items()), "entity string, batch long")
            write_version(rows.coalesce(1), f"{self.root}/taken", version)
        write_version(kpis_of_days(read_version(self.spark, f"{self.root}/daily", version)), f"{self.root}/kpis", version)
        self._last = version
        if (version + 1) % COMPACT_EVERY == 0:
            self.compact()

    def current(self, target: str) -> DataFrame | None:
        """``results``, ``daily`` or ``kpis`` after the last refresh."""
        if target == "results" or self.last() is None:
            return self.results()
        return read_version(self.spark, f"{self.root}/{target}", self.last())
