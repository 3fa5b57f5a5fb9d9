"""Publishes the tables and views of a pipeline under fixed names.

Readers select from ``silver.*``, ``gold.*`` and the three reporting views and
never see folders. Publishing again after new input shows the new rows under
the same names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from settlekit.plans import gold
from settlekit.plans.pipeline import COUNTS_SCHEMA, ENTITY_TABLES, GOLD_REFRESH_SQL, PipelineLayout
from settlekit.plans.reconciliation import (ANALYSIS_TABLES_SQL, ANALYSIS_VIEW, CONFIRMED_VIEW, SETTLED_VIEW,
                                           GoldInputs, publish_views)
from settlekit.plans.results_table import save_results
from settlekit.streaming import silver
from settlekit.streaming.gold import FLOWS, FlowState, staged_changes

# Published name of each entity's rows, under ``silver.`` and, with ``_stg``, as a stream.
SILVER_NAMES = {"users": "dim_users", "merchants": "dim_merchants", "transactions": "transactions",
                "settlements": "settlements"}
RESULTS_NAME = "gold.reconciliation_results"
_BUILDERS = {
    "silver_users": gold.build_silver_users, "dim_users": gold.build_dim_users,
    "silver_merchants": gold.build_silver_merchants, "dim_merchants": gold.build_dim_merchants,
    "silver_transactions": gold.build_silver_transactions, "fact_transactions": gold.build_fact_transactions,
    "silver_settlements": gold.build_silver_settlements, "fact_settlements": gold.build_fact_settlements,
}


def publish(spark: SparkSession, layout: PipelineLayout, states: dict[str, FlowState]) -> list[str]:
    """Names all tables and views of the pipeline; returns the names that hold rows at rest.

    Gold tables are those that the last refresh wrote. The staging views
    (``dim_users_stg`` and so on) are streams and not among the returned names.
    """
    names, folder = [], f"{layout.root}/published/{uuid.uuid4().hex}"
    for entity, table in ENTITY_TABLES:
        path, name = layout.silver(table), SILVER_NAMES[entity]
        silver.register_table(spark, f"silver.{name}", path)
        names.append(f"silver.{name}")
        staged_changes(spark, FLOWS[entity], path).createOrReplaceTempView(f"{name}_stg")
        for target in (FLOWS[entity].side_table, FLOWS[entity].gold_table):
            stored = states[entity].stored_path(target)
            if stored is None:  # nothing captured yet: an empty table with the right columns
                stored = f"{folder}/{target}"
                _BUILDERS[target](silver.read_table_files(spark, path).limit(0)).write.parquet(stored)
            silver.register_table(spark, f"gold.{target}", stored)
            names.append(f"gold.{target}")
    analysis = publish_views(GoldInputs(*[spark.table(f"gold.{t}") for t in (
        "fact_transactions", "fact_settlements", "dim_users", "dim_merchants")]))
    save_results(spark, analysis, RESULTS_NAME, f"{folder}/reconciliation_results")
    return [*names, RESULTS_NAME, CONFIRMED_VIEW, SETTLED_VIEW, ANALYSIS_VIEW]


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """How many rows a reader gets from each name."""
    return spark.createDataFrame([(name, spark.table(name).count()) for name in names], COUNTS_SCHEMA).toDF(
        "object_name", "row_count")


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

CATALOG_PUBLISH_SQL = f"""WITH {ANALYSIS_TABLES_SQL}
SELECT 'silver.dim_users' AS object_name, count(*) AS row_count FROM user_feed
UNION ALL SELECT 'silver.dim_merchants', count(*) FROM merchant_feed
UNION ALL SELECT 'silver.transactions', count(*) FROM txn_feed
UNION ALL SELECT 'silver.settlements', count(*) FROM settlement_feed
UNION ALL SELECT 'gold.reconciliation_results', count(*) FROM analysis
UNION ALL SELECT 'vw_confirmed_transactions', count(*) FROM confirmed
UNION ALL SELECT 'vw_settled_transactions', count(*) FROM settled
UNION ALL SELECT 'vw_reconciliation_analysis', count(*) FROM analysis
UNION ALL SELECT 'gold.' || target_table, row_count FROM ({GOLD_REFRESH_SQL})"""
