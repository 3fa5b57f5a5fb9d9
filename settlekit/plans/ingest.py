"""Incremental loads from the source tables and from files.

The control list (``load_specs``) names each table, its cursor column and
its stored mark. These jobs are the only ones that write landed folders and
marks; they write under a fresh folder below the session's checkpoint root
and return what was landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from settlekit.operators.quality import count_if
from settlekit.sources import landing
from settlekit.sources.files import read_files
from settlekit.sources.tables import CONTROL_TABLE, read_table
from settlekit.workspace import new_workdir

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_loaded", LongType()),
    StructField("old_mark", StringType()), StructField("new_mark", StringType())])


def control_list(spark: SparkSession, root: str) -> list[dict]:
    """The load control list: a handful of configuration rows, read to the driver."""
    rows = read_table(spark, root, CONTROL_TABLE).select(
        "table_name", "schema_name", "cursor_column", "cdc_timestamp").collect()
    return [r.asDict() for r in rows]


def seed_marks(spark: SparkSession, specs: list[dict], marks_root: str,
               at: dt.datetime) -> None:
    """Stores each control row's ``cdc_timestamp`` as its table's current mark."""
    for s in specs:
        if s["cdc_timestamp"] is not None:
            landing.write_mark(spark, marks_root, s["table_name"],
                               landing.run_label_for_seed(s["table_name"], at),
                               s["cdc_timestamp"])


def load_spec(row: dict) -> landing.LoadSpec:
    return landing.LoadSpec(row["table_name"], row["cursor_column"], row["schema_name"])


def incremental_table_extract(spark: SparkSession, root: str,
                              table: str = "txn_feed") -> DataFrame:
    """Lands the rows of ``table`` past its stored mark and advances the mark.

    Returns the landed increment read back from its Parquet folder.
    """
    specs = [s for s in control_list(spark, root) if s["table_name"] == table]
    work = new_workdir(spark, "extract")
    marks, landed = f"{work}/marks", f"{work}/landing"
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    seed_marks(spark, specs, marks, at - dt.timedelta(seconds=1))
    result = landing.load_increment(spark, read_table(spark, root, table), load_spec(specs[0]),
                                    landed, marks, at)
    source = read_table(spark, root, table)
    if result.landed_path is None:
        return source.limit(0)
    return spark.read.parquet(result.landed_path).select(*source.columns)


def multi_table_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads every table of the control list; one report row per table."""
    specs = control_list(spark, root)
    work = new_workdir(spark, "multi-load")
    marks, landed = f"{work}/marks", f"{work}/landing"
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    seed_marks(spark, specs, marks, at - dt.timedelta(seconds=1))
    sources = {s["table_name"]: read_table(spark, root, s["table_name"]) for s in specs}
    results = landing.load_tables(spark, sources, [load_spec(s) for s in specs], landed, marks, at)
    rows = [(r.table_name, r.rows_loaded, r.old_mark, r.new_mark) for r in results]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def null_cursor_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per control-list table: rows, rows with a NULL cursor, and their distinct keys."""
    parts = []
    for s in control_list(spark, root):
        df = read_table(spark, root, s["table_name"])
        key = df.columns[0]
        null_cursor = F.col(s["cursor_column"]).isNull()
        parts.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            count_if(null_cursor).alias("null_cursor_rows"),
            F.count_distinct(F.when(null_cursor, F.col(key))).alias("null_cursor_keys"),
        ).select(F.lit(s["table_name"]).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_files(spark: SparkSession, files_path: str, fmt: str, schema: StructType,
                 spec: landing.LoadSpec, mark: str | None, work: str,
                 at: dt.datetime | None = None) -> DataFrame:
    """Loads a file source incrementally: read with ``schema``, keep rows past
    the stored mark (``mark`` if none is stored yet), land them as Parquet and store the new mark. Returns the
    landed rows."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marks, landed = f"{work}/marks", f"{work}/landing"
    if mark is not None and landing.read_mark(spark, marks, spec.table_name) is None:
        landing.write_mark(spark, marks, spec.table_name,
                           landing.run_label_for_seed(spec.table_name, at), mark)
    source = read_files(spark, files_path, fmt, schema)
    result = landing.load_increment(spark, source, spec, landed, marks, at)
    if result.landed_path is None:
        return source.limit(0)
    return spark.read.parquet(result.landed_path).select(*schema.fieldNames())


# -- reference SQL (DuckDB dialect) over the raw tables, used by the tests --------------

INCREMENTAL_TABLE_EXTRACT_SQL = """
SELECT * FROM txn_feed
WHERE created_at > (SELECT CAST(cdc_timestamp AS TIMESTAMP) FROM load_specs
                    WHERE table_name = 'txn_feed')"""

NULL_CURSOR_AUDIT_SQL = """
SELECT 'user_feed' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE created_date IS NULL) AS null_cursor_rows,
       count(DISTINCT user_id) FILTER (WHERE created_date IS NULL) AS null_cursor_keys
FROM user_feed
UNION ALL SELECT 'merchant_feed', count(*), count(*) FILTER (WHERE created_date IS NULL),
       count(DISTINCT merchant_id) FILTER (WHERE created_date IS NULL) FROM merchant_feed
UNION ALL SELECT 'settlement_feed', count(*), count(*) FILTER (WHERE created_at IS NULL),
       count(DISTINCT settlement_id) FILTER (WHERE created_at IS NULL) FROM settlement_feed
UNION ALL SELECT 'txn_feed', count(*), count(*) FILTER (WHERE created_at IS NULL),
       count(DISTINCT transaction_id) FILTER (WHERE created_at IS NULL) FROM txn_feed"""
