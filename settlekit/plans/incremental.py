"""Incremental reconciliation by landing runs.

The feeds are taken in daily landing runs. A run touches the transactions
whose own rows or settlement rows it adds, and those of users and merchants
that gain a version in it; for
each run only its touched transactions are recomputed, from everything
landed up to the end of the run, and written as that run's slice, together
with one marker row per touched transaction (so a transaction that no
longer reconciles is removed too). The results after run ``k`` are, per
transaction, the rows of the latest slice up to ``k`` that touched it: a log
of small rewrites, read back with one shuffle by transaction.

A slice depends only on what had landed by its run, never on earlier
slices, so the pending runs are computed together in one distributed job
with the run as an extra key: each touched (run, transaction) pair is joined
with that transaction's own feed rows landed before the run ended, so the
work grows with the touched rows, not with runs times history. Dimensions
are folded once: runs follow landing order, so a dimension's history as of a
run is a prefix of its whole history, and its version count as of a run is
the number of versions opened by then.

A run is recorded with the number of rows it had. The next call starts at the
first run that is new or has gained rows since, so a day processed while it was
still open is taken up again, with the runs after it, and their slices replace
the old ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import dropwhile

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from settlekit.operators import matching as m
from settlekit.operators.cdc import history, latest_state
from settlekit.plans.gold import MERCHANT_TRACKED, STAMPS, USER_TRACKED, landing_day
from settlekit.plans.results_table import save_results
from settlekit.sources.tables import FEED_TABLES, nothing_stored, read_table
from settlekit.workspace import new_workdir

RUN = "run"
_RUNS_SCHEMA = "run int, rows long"


def landing_run() -> Column:
    """The run that landed a row: the number of its landing day."""
    return F.unix_date(F.to_date("landed_at"))


def landing_runs(feeds: dict[str, DataFrame]) -> list[tuple[int, int]]:
    """Each run and its rows in all feeds, in order (a calendar-sized list)."""
    landed = reduce(DataFrame.unionByName, [f.select(landing_run().alias(RUN)) for f in feeds.values()])
    return sorted(map(tuple, landed.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows")).collect()))


def _as_of(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """For each wanted (run, key), that key's rows landed no later than the run.

    ``rows`` carry the run that landed them (``_landed_run``).
    """
    return rows.join(wanted, key).where(F.col("_landed_run") <= F.col(RUN)).drop("_landed_run")


def slices(feeds: dict[str, DataFrame], first_run: int) -> DataFrame:
    """The slices of every run from ``first_run`` on, as one DataFrame."""
    tagged = {n: f.withColumn("_landed_run", landing_run()) for n, f in feeds.items()}
    txn, stl = tagged["txn_feed"], tagged["settlement_feed"]
    users, merchants = tagged["user_feed"], tagged["merchant_feed"]

    # Touched (run, transaction) pairs.
    own = txn.select(F.col("_landed_run").alias(RUN), "transaction_id")
    paid = stl.where(F.col("transaction_id").isNotNull()).select(
        F.col("_landed_run").alias(RUN), "transaction_id")
    # A transaction's rows depend on its dimensions only through their version
    # counts. Runs follow landing order, so the history as of a run is a prefix
    # of the whole history: a dimension change can alter results only in the
    # run where a new version starts. Re-landed copies that open no version
    # touch nothing, so a hot merchant landing daily does not multiply work.
    by_dim, histories = [], {}
    for rows, key, tracked in ((users, "user_id", USER_TRACKED),
                               (merchants, "merchant_id", MERCHANT_TRACKED)):
        versions = history(rows, [key], ["landed_at", "created_date"], tracked,
                           extra=["_landed_run"], chunk=landing_day())
        opened = versions.groupBy(key, F.col("_landed_run").alias(RUN)).agg(
            F.count(F.lit(1)).alias("_opened"))
        histories[key] = opened
        refs = txn.where(F.col(key).isNotNull()).select(key, "transaction_id",
                                                        "_landed_run").distinct()
        by_dim.append(opened.join(refs, key).where(F.col("_landed_run") <= F.col(RUN))
                      .select(RUN, "transaction_id"))
    touched = (own.unionByName(paid).unionByName(by_dim[0]).unionByName(by_dim[1])
               .where(F.col(RUN) >= first_run).distinct())

    # Gold state of the touched transactions as of each run.
    facts = latest_state(_as_of(txn, touched, "transaction_id"),
                         [RUN, "transaction_id"], ["landed_at", "created_at"]).drop(*STAMPS)
    payouts = latest_state(
        _as_of(stl.where(F.col("settlement_id").isNotNull()), touched, "transaction_id"),
        [RUN, "settlement_id", "transaction_id"], ["landed_at", "created_at"]).drop(*STAMPS)
    # Version counts as of each run: the versions of the whole history opened
    # by then (the history as of a run is a prefix of the whole history).
    counts = {}
    for key, alias in (("user_id", "_uv"), ("merchant_id", "_mv")):
        wanted = facts.select(RUN, key).where(F.col(key).isNotNull()).distinct()
        opened = histories[key].withColumnRenamed(RUN, "_opened_run")
        counts[key] = (wanted.join(opened, key).where(F.col("_opened_run") <= F.col(RUN))
                       .groupBy(RUN, key).agg(F.sum("_opened").alias(alias)))
    ok = m.with_status(facts, m.DEFAULT_RULES.success_status).select(RUN, *m.CONFIRMED_COLUMNS)
    cw = m.weight_by_counts(ok, counts["user_id"], counts["merchant_id"],
                            [RUN, *m.CONFIRMED_COLUMNS], scope=(RUN,))
    fresh = m.expand_copies(m.reconcile_weighted(cw, payouts, scope=(RUN,)))
    markers = touched.select(RUN, F.col("transaction_id").alias("txn_id"))
    return (fresh.withColumn("_marker", F.lit(False))
            .unionByName(markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True))


class RunLog:
    """Slices and the record of processed runs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def processed(self) -> set[tuple[int, int]]:
        """The runs done so far, each with the rows that it had then."""
        try:
            df = (self.spark.read.schema(_RUNS_SCHEMA).option("recursiveFileLookup", "true")
                  .json(f"{self.root}/_processed"))
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return set()
        return {(r["run"], r["rows"]) for r in df.collect()}

    def write(self, runs: list[tuple[int, int]], run_slices: DataFrame) -> None:
        """Writes the slices (replacing those runs' partitions), then records the runs."""
        done = self.spark.createDataFrame(runs, _RUNS_SCHEMA)
        # One marker without a transaction per run, so that even an empty slice replaces an old one.
        run_slices = run_slices.unionByName(done.select(RUN, F.lit(True).alias("_marker")), allowMissingColumns=True)
        # Range partitioning by (run, transaction) keeps files per run few and
        # splits a large run over several tasks.
        (run_slices.repartitionByRange(RUN, "txn_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(RUN)
         .parquet(f"{self.root}/slices"))
        done.coalesce(1).write.mode("append").json(f"{self.root}/_processed")

    def results(self, upto_run: int | None = None) -> DataFrame:
        """Results after run ``upto_run`` (default: the last): each transaction's
        rows from the latest slice that touched it."""
        log = self.spark.read.parquet(f"{self.root}/slices")
        if upto_run is not None:
            log = log.where(F.col(RUN) <= upto_run)
        latest = F.max(F.when(F.col("_marker"), F.col(RUN))).over(Window.partitionBy("txn_id"))
        keep = log.withColumn("_latest", latest).where(
            ~F.col("_marker") & (F.col(RUN) == F.col("_latest")))
        return keep.select(*m.ANALYSIS_COLUMNS)


def reconcile_runs(feeds: dict[str, DataFrame], log: RunLog) -> RunLog:
    """Processes the runs not yet recorded with all the rows they have now, and those after them."""
    done = log.processed()
    pending = list(dropwhile(done.__contains__, landing_runs(feeds)))
    if pending:
        log.write(pending, slices(feeds, pending[0][0]))
    return log


def incremental_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Results table after processing every daily landing run incrementally."""
    feeds = {n: read_table(spark, root, n) for n in FEED_TABLES}
    work = new_workdir(spark, "incremental")
    log = reconcile_runs(feeds, RunLog(spark, f"{work}/runs"))
    return save_results(spark, log.results(), location=f"{work}/table")
