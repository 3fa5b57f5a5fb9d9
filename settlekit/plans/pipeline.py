"""The whole flow: incremental extract, file streaming, change capture,
matching, reports and the results table.

Every stage keeps its progress in storage (marks, stream checkpoints,
committed versions), so a run that stops anywhere resumes from where it
stopped, and running the flow again after the sources grew processes only
what is new. All folders live under one ``PipelineLayout`` root, which must
be shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from settlekit.plans import gold, reports
from settlekit.plans.gold import GOLD_TABLES_SQL
from settlekit.plans.reconciliation import (ANALYSIS_TABLES_SQL, ANALYSIS_VIEW, GoldInputs,
                                           publish_views)
from settlekit.plans.results_table import save_results
from settlekit.sources import landing
from settlekit.sources.tables import CODEC
from settlekit.streaming import silver
from settlekit.streaming.gold import FLOWS, FlowState, run_flow
from settlekit.streaming.results import ResultsState, touched_transactions
from settlekit.streaming.versions import committed_versions, read_versions_after

# Feed table of each entity, in the order the flows are drained.
ENTITY_TABLES = (("users", "user_feed"), ("merchants", "merchant_feed"),
                 ("transactions", "txn_feed"), ("settlements", "settlement_feed"))

# Columns added on the way to silver, per feed.
SILVER_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user_feed": gold.with_user_key,
    "merchant_feed": gold.with_merchant_key,
}

# Landed files appended per silver micro-batch: a large backlog drains in
# several checkpointed batches instead of one.
SILVER_FILES_PER_BATCH = 10_000

COUNTS_SCHEMA = StructType([StructField("target_table", StringType()),
                            StructField("row_count", LongType())])


@dataclass(frozen=True)
class PipelineLayout:
    """Folders of one pipeline under ``root``."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"

    def landed(self, table: str) -> str:
        return f"{self.landing}/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def silver_checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/silver/{table}"

    def gold(self, entity: str) -> str:
        return f"{self.root}/gold/{entity}"

    def gold_checkpoint(self, entity: str) -> str:
        return f"{self.root}/checkpoints/gold/{entity}"

    @property
    def results(self) -> str:
        return f"{self.root}/results"


def stream_to_silver(spark: SparkSession, layout: PipelineLayout, table: str) -> DataFrame:
    """Drains newly landed files of ``table`` into its silver table."""
    return silver.to_silver(spark, layout.landed(table), layout.silver(table),
                            layout.silver_checkpoint(table), SILVER_TRANSFORMS.get(table),
                            table=f"silver_{table}",
                            max_files_per_trigger=SILVER_FILES_PER_BATCH)


def _empty_gold(spark: SparkSession, layout: PipelineLayout, entity: str) -> DataFrame:
    table = dict(ENTITY_TABLES)[entity]
    rows = silver.read_table_files(spark, layout.silver(table)).limit(0)
    build = {"users": gold.build_dim_users, "merchants": gold.build_dim_merchants,
             "transactions": gold.build_fact_transactions,
             "settlements": gold.build_fact_settlements}[entity]
    return build(rows)


def flow_states(spark: SparkSession, layout: PipelineLayout) -> dict[str, FlowState]:
    return {e: FlowState(spark, FLOWS[e], layout.gold(e)) for e, _ in ENTITY_TABLES}


def gold_table(spark: SparkSession, layout: PipelineLayout, entity: str,
               states: dict[str, FlowState] | None = None, stored: bool = False) -> DataFrame:
    """The current gold table of ``entity`` (empty with its schema if none yet).

    With ``stored``, it is read as the last refresh wrote it, not merged from the log.
    """
    state = (states or flow_states(spark, layout))[entity]
    df = state.stored(FLOWS[entity].gold_table) if stored else state.read(FLOWS[entity].gold_table)
    return df if df is not None else _empty_gold(spark, layout, entity)


def gold_inputs(spark: SparkSession, layout: PipelineLayout,
                states: dict[str, FlowState] | None = None, stored: bool = False) -> GoldInputs:
    states = states or flow_states(spark, layout)
    return GoldInputs(*[gold_table(spark, layout, e, states, stored)
                        for e in ("transactions", "settlements", "users", "merchants")])


def refresh_gold(spark: SparkSession, layout: PipelineLayout,
                 results: ResultsState | None = None) -> dict[str, FlowState]:
    """Runs the four change-capture flows from the silver tables.

    The flows are independent of each other. The two targets of a flow are
    written once it is drained, so that readers need not merge its log, and can
    be read by name, such as ``dim_users``. With ``results``, the reconciliation
    results are refreshed once all four are written.
    """
    states = flow_states(spark, layout)

    def run(entity: str) -> None:
        run_flow(spark, FLOWS[entity], layout.silver(dict(ENTITY_TABLES)[entity]), layout.gold(entity),
                 layout.gold_checkpoint(entity), state=states[entity])
        states[entity].store()

    with ThreadPoolExecutor(len(states)) as pool:
        list(pool.map(run, states))
    if results is not None:
        refresh_results(spark, layout, states, results)
    return states


def refresh_results(spark: SparkSession, layout: PipelineLayout, states: dict[str, FlowState],
                    results: ResultsState) -> None:
    """Takes every change that the results do not cover yet into them.

    Which batches they cover is stored with them, so changes that were captured
    before a stop are taken in by the next refresh. The first one covers all
    transactions.
    """
    g, taken, ids = gold_inputs(spark, layout, states, stored=True), results.taken(), []
    for entity, state in states.items():
        changes = read_versions_after(spark, f"{state.root}/changes", taken.get(entity))
        if changes is not None:
            ids.append(touched_transactions(entity, changes, g.transactions))
            taken[entity] = committed_versions(spark, f"{state.root}/changes")[-1]
    if ids:
        first = results.last() is None
        results.refresh(g, g.transactions.select("transaction_id") if first else reduce(DataFrame.union, ids), taken)


def gold_row_counts(spark: SparkSession, states: dict[str, FlowState]) -> DataFrame:
    """Rows that each of the eight target tables holds after the last refresh."""
    rows = []
    for entity, _ in ENTITY_TABLES:
        st = states[entity]
        for target in (st.flow.side_table, st.flow.gold_table):
            df = st.stored(target)
            rows.append((target, 0 if df is None else df.count()))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def extract_all(spark: SparkSession, sources: dict[str, DataFrame],
                specs: list[landing.LoadSpec], layout: PipelineLayout,
                at: dt.datetime | None = None) -> list[landing.LoadResult]:
    return landing.load_tables(spark, sources, specs, layout.landing, layout.marks, at)


def run_pipeline(spark: SparkSession, sources: dict[str, DataFrame],
                 specs: list[landing.LoadSpec], layout: PipelineLayout,
                 at: dt.datetime | None = None) -> DataFrame:
    """One run of the whole flow; returns the results table.

    The analysis is computed once per run and written to the pipeline folder;
    the three views and the four reports (written as well) all read that copy
    instead of recomputing the joins. The results table takes its rows from the
    detail report, which has them in order, so that they are stored in less space.
    """
    extract_all(spark, sources, specs, layout, at)
    for _, table in ENTITY_TABLES:
        if _has_landed(spark, layout, table):
            stream_to_silver(spark, layout, table)
    stamp = _stamp(at)
    g = gold_inputs(spark, layout, refresh_gold(spark, layout), stored=True)
    publish_views(g).write.mode("overwrite").option("compression", CODEC).parquet(f"{layout.root}/analysis/{stamp}")
    analysis = spark.read.parquet(f"{layout.root}/analysis/{stamp}")
    analysis.createOrReplaceTempView(ANALYSIS_VIEW)
    for name, report in reports_of(analysis).items():
        report.write.mode("overwrite").option("compression", CODEC).parquet(f"{layout.root}/reports/{name}/{stamp}")
    ordered = spark.read.parquet(f"{layout.root}/reports/detail_report/{stamp}")
    return save_results(spark, ordered, location=f"{layout.root}/results_table/{stamp}")


def reports_of(analysis: DataFrame) -> dict[str, DataFrame]:
    """The four reports over an analysis DataFrame."""
    return {"detail_report": reports.detail_report_of(analysis),
            "status_summary": reports.status_summary_of(analysis),
            "reconciliation_kpis": reports.kpis_of(analysis),
            "daily_match_trend": reports.daily_trend_of(analysis)}


def _has_landed(spark: SparkSession, layout: PipelineLayout, table: str) -> bool:
    try:
        spark.read.option("recursiveFileLookup", "true").parquet(layout.landed(table)).schema
        return True
    except AnalysisException:
        return False


def _stamp(at: dt.datetime | None) -> str:
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return at.strftime("%Y%m%d%H%M%S%f")


def end_to_end_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow over the source tables under ``root``, starting with no marks."""
    from settlekit.plans.ingest import control_list
    from settlekit.sources.tables import read_table
    from settlekit.workspace import new_workdir

    specs = [landing.LoadSpec(s["table_name"], s["cursor_column"], s["schema_name"])
             for s in control_list(spark, root)]
    sources = {s.table_name: read_table(spark, root, s.table_name) for s in specs}
    layout = PipelineLayout(new_workdir(spark, "pipeline"))
    return run_pipeline(spark, sources, specs, layout)


def stream_reconciliation(spark: SparkSession, layout: PipelineLayout) -> ResultsState:
    """Change capture, then results, daily trend and KPIs refreshed for what it changed."""
    results = ResultsState(spark, layout.results)
    refresh_gold(spark, layout, results)
    return results


# -- reference SQL (DuckDB dialect) over the raw tables, used by the tests --------------

# The feeds as the flow sees them: rows with a NULL cursor never load.
_LOADABLE_FEEDS_SQL = """
txn_feed AS (SELECT * FROM main.txn_feed WHERE created_at IS NOT NULL),
settlement_feed AS (SELECT * FROM main.settlement_feed WHERE created_at IS NOT NULL),
user_feed AS (SELECT * FROM main.user_feed WHERE created_date IS NOT NULL),
merchant_feed AS (SELECT * FROM main.merchant_feed WHERE created_date IS NOT NULL)"""

END_TO_END_RECONCILIATION_SQL = f"""WITH {_LOADABLE_FEEDS_SQL}, {ANALYSIS_TABLES_SQL}
SELECT txn_id AS transaction_id, settlement_id, Transaction_Amount, Settlement_Amount,
       CAST(settle_delay_days AS INTEGER) AS settlement_delay_days, reconciliation_status,
       CAST(amount_variance AS DECIMAL(28,2)) AS amount_variance
FROM analysis"""

GOLD_REFRESH_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT 'silver_users' AS target_table, count(*) AS row_count FROM silver_users
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'silver_merchants', count(*) FROM silver_merchants
UNION ALL SELECT 'dim_merchants', count(*) FROM dim_merchants
UNION ALL SELECT 'silver_transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'silver_settlements', count(*) FROM silver_settlements
UNION ALL SELECT 'fact_settlements', count(*) FROM fact_settlements"""
