"""Keeps bad rows out and fetches missed rows in.

- ``quality_quarantine``: landed rows that fail a quality rule are set aside
  with their reasons; the others pass on unchanged.
- ``missed_rows_backfill``: source rows that no incremental load ever takes,
  because their cursor is NULL or behind the mark, are landed after all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from settlekit.functions.email import is_valid_email
from settlekit.plans.audits import TXN_CONTENT, VALIDATE_EMAILS_SQL
from settlekit.sources.tables import FEED_TABLES, read_if_stored, read_table
from settlekit.workspace import new_workdir

TXN_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REVERSED")
SETTLEMENT_STATUSES = ("SETTLED", "PENDING", "FAILED", "RETURNED")


def _unknown(status: str, known: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(status).isin(*known), F.lit(False))


def failing_rules(table: str) -> dict[str, Column]:
    """The quality rules of a feed by name, each true where a row fails it."""
    missing = lambda **columns: {rule: F.col(c).isNull() for rule, c in columns.items()}
    return {
        "user_feed": lambda: {"email": ~is_valid_email("email")},
        "merchant_feed": lambda: missing(name="merchant_name"),
        "txn_feed": lambda: missing(amount="amount", time="txn_time", user="user_id", merchant="merchant_id")
        | {"status": _unknown("status", TXN_STATUSES)},
        "settlement_feed": lambda: missing(amount="amount", transaction="transaction_id")
        | {"status": _unknown("status", SETTLEMENT_STATUSES)},
    }[table]()


def quarantine(rows: DataFrame, rules: dict[str, Column], clean_path: str, failed_path: str) -> DataFrame:
    """Writes clean rows as they are, and failing rows with a ``reasons`` column; returns the latter."""
    reasons = F.concat_ws(",", *[F.when(rules[name], F.lit(name)) for name in sorted(rules)])
    rows.where(reasons == "").write.parquet(clean_path)
    rows.withColumn("reasons", reasons).where(F.col("reasons") != "").write.parquet(failed_path)
    return rows.sparkSession.read.parquet(failed_path)


def quality_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row that fails a quality rule of its feed, with the rules it fails."""
    work, failed = new_workdir(spark, "quarantine"), []
    for table in FEED_TABLES:
        rows = read_table(spark, root, table)
        aside = quarantine(rows, failing_rules(table), f"{work}/clean/{table}", f"{work}/quarantine/{table}")
        failed.append(aside.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("record_id"),
                                   "landed_at", "run_label", "reasons"))
    return reduce(DataFrame.unionByName, failed)


def with_taken(rows: DataFrame, cursor: str) -> DataFrame:
    """Adds ``_taken``: whether a load after each landing day, which reads past the mark, takes the row.

    The mark is the greatest cursor of all earlier landing days: one small row
    per day, so it is joined to the rows without a shuffle of them.
    """
    day = F.to_date("landed_at")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = (rows.groupBy(day.alias("_day")).agg(F.max(cursor).alias("_top"))
             .select("_day", F.max("_top").over(earlier).alias("_mark")))
    taken = F.col(cursor).isNotNull() & (F.col("_mark").isNull() | (F.col(cursor) > F.col("_mark")))
    return rows.withColumn("_day", day).join(F.broadcast(marks), "_day").withColumn("_taken", taken).drop("_day", "_mark")


def missed_rows(rows: DataFrame, cursor: str, content: tuple[str, ...]) -> DataFrame:
    """Contents of which no copy is taken by any daily load, with the reason."""
    reason = F.when(F.col(cursor).isNull(), "NULL_CURSOR").otherwise("BEHIND_MARK")
    return (with_taken(rows, cursor).groupBy(*content).agg(F.bool_or("_taken").alias("_taken")).where(~F.col("_taken"))
            .select(*content, reason.alias("reason")))


def backfill(rows: DataFrame, cursor: str, content: tuple[str, ...], path: str) -> DataFrame:
    """Lands missed contents in a folder of their own, each only once over all runs; returns the folder's rows.

    The stored mark plays no part, so the daily loads go on as before.
    """
    missed, landed = missed_rows(rows, cursor, content), read_if_stored(rows.sparkSession, path)
    if landed is not None:
        same = reduce(Column.__and__, [missed[c].eqNullSafe(landed[c]) for c in content])
        missed = missed.join(landed, same, "left_anti")
        if missed.isEmpty():
            return landed
    missed.write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def missed_rows_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows that daily loads never pick up, landed after all, with the reason."""
    return backfill(read_table(spark, root, "txn_feed"), "created_at", TXN_CONTENT,
                    f"{new_workdir(spark, 'backfill')}/txn_feed")


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

_REASONS = {
    "user_feed": ("user_id", {"email": "NOT is_valid_email"}),
    "merchant_feed": ("merchant_id", {"name": "merchant_name IS NULL"}),
    "txn_feed": ("transaction_id", {
        "amount": "amount IS NULL", "merchant": "merchant_id IS NULL",
        "status": "coalesce(status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED'), true)",
        "time": "txn_time IS NULL", "user": "user_id IS NULL"}),
    "settlement_feed": ("settlement_id", {
        "amount": "amount IS NULL",
        "status": "coalesce(status NOT IN ('SETTLED', 'PENDING', 'FAILED', 'RETURNED'), true)",
        "transaction": "transaction_id IS NULL"}),
}


def _screened_sql(table: str) -> str:
    key, rules = _REASONS[table]
    source = VALIDATE_EMAILS_SQL.replace("SELECT ", "SELECT landed_at, run_label, ", 1) if table == "user_feed" else (
        f"SELECT * FROM {table}")
    reasons = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in rules.items())
    return (f"SELECT '{table}' AS table_name, {key} AS record_id, landed_at, run_label, "
            f"concat_ws(',', {reasons}) AS reasons FROM ({source})")


QUALITY_QUARANTINE_SQL = f"SELECT * FROM ({' UNION ALL '.join(map(_screened_sql, _REASONS))}) WHERE reasons <> ''"

MISSED_ROWS_BACKFILL_SQL = f"""WITH days AS (
  SELECT CAST(landed_at AS DATE) AS day, max(created_at) AS top FROM txn_feed GROUP BY 1
), marks AS (
  SELECT day, max(top) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM days)
SELECT {', '.join(TXN_CONTENT)},
       CASE WHEN created_at IS NULL THEN 'NULL_CURSOR' ELSE 'BEHIND_MARK' END AS reason
FROM txn_feed JOIN marks ON CAST(landed_at AS DATE) = day
GROUP BY {', '.join(TXN_CONTENT)}
HAVING NOT bool_or(created_at IS NOT NULL AND (mark IS NULL OR created_at > mark))"""
