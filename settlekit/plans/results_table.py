"""The typed reconciliation results table.

Each run replaces the table: it is dropped and created again with the
declared column types, then the analysis rows are inserted, columns bound by
name. The table's files live in a fresh folder per run, so readers of a
previous run are never disturbed and only the latest run's rows are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from settlekit.plans.reconciliation import ANALYSIS_TABLES_SQL as _T
from settlekit.plans.reconciliation import GoldInputs, publish_views
from settlekit.sources.tables import CODEC
from settlekit.workspace import new_workdir

RESULTS_TABLE = "reconciliation_results"

# Declared columns of the results table, in table order.
RESULTS_COLUMNS = (
    ("transaction_id", "STRING"),
    ("settlement_id", "STRING"),
    ("Transaction_Amount", "DECIMAL(28,2)"),
    ("Settlement_Amount", "DECIMAL(28,2)"),
    ("settlement_delay_days", "INT"),
    ("reconciliation_status", "VARCHAR(255)"),
    ("amount_variance", "DECIMAL(28,2)"),
)


def as_results_rows(analysis: DataFrame) -> DataFrame:
    """Analysis rows renamed and narrowed to the declared results columns."""
    return analysis.select(
        F.col("txn_id").alias("transaction_id"), "settlement_id", "Transaction_Amount",
        "Settlement_Amount", F.col("settle_delay_days").cast("int").alias("settlement_delay_days"),
        "reconciliation_status",
        F.col("amount_variance").cast("decimal(28,2)").alias("amount_variance"))


def create_results_table(spark: SparkSession, name: str, location: str) -> None:
    """Replaces ``name`` by a table with the declared types over the files at ``location``."""
    cols = ", ".join(f"{c} {t}" for c, t in RESULTS_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")


def save_results(spark: SparkSession, analysis: DataFrame, name: str = RESULTS_TABLE,
                 location: str | None = None) -> DataFrame:
    """Replaces the results table with ``analysis``; returns the table.

    The rows are written before the old table goes, so readers never find it
    empty, also if the job fails.
    """
    location = location or new_workdir(spark, "results") + "/" + name
    rows = as_results_rows(analysis)
    typed = rows.select(*[F.col(c).cast(t).alias(c) for c, t in RESULTS_COLUMNS])
    typed.write.option("compression", CODEC).parquet(location)
    create_results_table(spark, name, location)
    return spark.table(name)


def reconciliation_results_table(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the views and replaces the results table with the current analysis."""
    g = GoldInputs.from_feeds(spark, root)
    return save_results(spark, publish_views(g))



# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

RECONCILIATION_RESULTS_TABLE_SQL = f"""WITH {_T}
SELECT txn_id AS transaction_id, settlement_id, Transaction_Amount, Settlement_Amount,
       CAST(settle_delay_days AS INTEGER) AS settlement_delay_days, reconciliation_status,
       CAST(amount_variance AS DECIMAL(28,2)) AS amount_variance
FROM analysis"""
