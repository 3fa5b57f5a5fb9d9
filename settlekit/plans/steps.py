"""Single steps of the flow as jobs over the feed tables.

Each job runs one building block over the tables in ``root`` so the step
can be run and inspected on its own: cursor extraction, landing, marks,
catalog registration, views, type conversion, hash keys, dimension joins,
the tolerance join and duplicate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from settlekit.functions.temporal import run_label, with_processing_time
from settlekit.operators import matching as m
from settlekit.operators.quality import convert_types, duplicates
from settlekit.plans import gold
from settlekit.plans.gold import GOLD_TABLES_SQL
from settlekit.plans.ingest import control_list, load_spec, seed_marks
from settlekit.plans.reconciliation import ANALYSIS_VIEW, GoldInputs, publish_views
from settlekit.sources import landing
from settlekit.sources.tables import FEED_TABLES, read_table, table_path
from settlekit.streaming.silver import register_table
from settlekit.workspace import new_workdir

MARKS_SCHEMA = StructType([StructField("table_name", StringType()),
                           StructField("cdc_timestamp", StringType())])
REPEAT_SCHEMA = StructType([StructField("table_name", StringType()),
                            StructField("first_rows", LongType()),
                            StructField("second_rows", LongType()),
                            StructField("second_landed", BooleanType())])

# Column types of a ledger that keeps whole currency units, days and short status codes.
LEDGER_TYPES = {"amount": "decimal(20,0)", "txn_time": "date", "created_at": "date", "status": "varchar(4)"}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _txn_spec(spark: SparkSession, root: str) -> dict:
    return [s for s in control_list(spark, root) if s["table_name"] == "txn_feed"][0]


def rows_past_mark(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows whose cursor lies past the stored mark (nothing landed)."""
    spec = _txn_spec(spark, root)
    return landing.extract_since(read_table(spark, root, "txn_feed"), spec["cursor_column"],
                                 spec["cdc_timestamp"])


def landed_increment(spark: SparkSession, root: str) -> DataFrame:
    """Lands the rows past the mark as one Snappy Parquet run folder; returns them."""
    work = new_workdir(spark, "land")
    run = run_label("txn_feed", _now())
    path = landing.land(rows_past_mark(spark, root), f"{work}/landing", "txn_feed", run)
    return spark.read.parquet(path)


def stored_marks(spark: SparkSession, root: str) -> DataFrame:
    """Each control table's mark, stored and read back from the mark store."""
    specs = control_list(spark, root)
    work = new_workdir(spark, "marks")
    seed_marks(spark, specs, work, _now())
    rows = [(s["table_name"], landing.read_mark(spark, work, s["table_name"])) for s in specs]
    return spark.createDataFrame(rows, MARKS_SCHEMA)


def cursor_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Per control table, the greatest cursor past its mark, as mark text."""
    rows = []
    for s in control_list(spark, root):
        src = read_table(spark, root, s["table_name"])
        top = landing.extract_since(src, s["cursor_column"], s["cdc_timestamp"]).agg(
            F.max(s["cursor_column"])).first()[0]
        rows.append((s["table_name"], landing.mark_text(top) or s["cdc_timestamp"]))
    return spark.createDataFrame(rows, MARKS_SCHEMA)


def advanced_marks(spark: SparkSession, root: str) -> DataFrame:
    """Loads every control table once and returns the marks now stored."""
    specs = control_list(spark, root)
    work = new_workdir(spark, "advance")
    at = _now()
    seed_marks(spark, specs, f"{work}/marks", at - dt.timedelta(seconds=1))
    sources = {s["table_name"]: read_table(spark, root, s["table_name"]) for s in specs}
    landing.load_tables(spark, sources, [load_spec(s) for s in specs], f"{work}/landing",
                        f"{work}/marks", at)
    rows = [(s["table_name"], landing.read_mark(spark, f"{work}/marks", s["table_name"]))
            for s in specs]
    return spark.createDataFrame(rows, MARKS_SCHEMA)


def repeated_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads every control table twice: the second load finds nothing new,
    lands no folder and keeps the mark."""
    specs = control_list(spark, root)
    work = new_workdir(spark, "repeat")
    at = _now()
    seed_marks(spark, specs, f"{work}/marks", at - dt.timedelta(seconds=1))
    rows = []
    for s in specs:
        src = read_table(spark, root, s["table_name"])
        first = landing.load_increment(spark, src, load_spec(s), f"{work}/landing",
                                       f"{work}/marks", at)
        second = landing.load_increment(spark, src, load_spec(s), f"{work}/landing",
                                        f"{work}/marks", at + dt.timedelta(seconds=1))
        rows.append((s["table_name"], first.rows_loaded, second.rows_loaded,
                     second.landed_path is not None))
    return spark.createDataFrame(rows, REPEAT_SCHEMA)


def registered_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Registers each feed folder as a catalog table and scans the transactions."""
    for name in FEED_TABLES:
        register_table(spark, name, table_path(root, name))
    return spark.table("txn_feed")


def published_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the three views and reads the analysis back through its view."""
    publish_views(GoldInputs.from_feeds(spark, root))
    return spark.table(ANALYSIS_VIEW)


def converted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction feed in the types of the ledger that takes it."""
    return convert_types(read_table(spark, root, "txn_feed"), LEDGER_TYPES)


def keyed_users(spark: SparkSession, root: str) -> DataFrame:
    """Every landed user row with its hash key."""
    return gold.with_user_key(read_table(spark, root, "user_feed"))


def keyed_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Every landed merchant row with its hash key."""
    return gold.with_merchant_key(read_table(spark, root, "merchant_feed"))


def stamped_users(spark: SparkSession, root: str) -> DataFrame:
    """The staging view of users: hash key plus the processing time stamp."""
    return with_processing_time(keyed_users(spark, root))


def successful_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions whose status is exactly SUCCESS."""
    return m.with_status(gold.fact_transactions_latest(spark, root), "SUCCESS")


def transactions_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions joined to every version of their user."""
    users = gold.dim_users_history(spark, root).select("user_id", "user_name", "valid_from",
                                                       "valid_to")
    return successful_transactions(spark, root).join(users, "user_id")


def transactions_with_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Successful transactions joined to every version of their merchant."""
    merchants = gold.dim_merchants_history(spark, root).select(
        "merchant_id", "merchant_name", "valid_from", "valid_to")
    return successful_transactions(spark, root).join(merchants, "merchant_id")


def tolerance_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed transactions left-joined to settled payouts within the tolerance."""
    g = GoldInputs.from_feeds(spark, root)
    t = m.confirmed(g.transactions, g.users, g.merchants).alias("t")
    s = m.settled(g.settlements).alias("s")
    pairs = m.match_within(t, s, ["transaction_id"], "amount", "amount",
                           m.DEFAULT_RULES.tolerance)
    return pairs.select(F.col("t.transaction_id").alias("transaction_id"),
                        F.col("t.amount").alias("txn_amount"), "s.settlement_id",
                        F.col("s.amount").alias("settlement_amount"))


def duplicate_settlement_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by more than one current settlement, with counts."""
    return duplicates(gold.fact_settlements_latest(spark, root), ["transaction_id"])


# -- reference SQL (DuckDB dialect) over the raw tables, used by the tests --------------

ROWS_PAST_MARK_SQL = """
SELECT * FROM txn_feed
WHERE created_at > (SELECT CAST(cdc_timestamp AS TIMESTAMP) FROM load_specs
                    WHERE table_name = 'txn_feed')"""

CONVERTED_TRANSACTIONS_SQL = """
SELECT * REPLACE (CAST(trunc(amount) AS DECIMAL(20,0)) AS amount, CAST(txn_time AS DATE) AS txn_time,
                  CAST(created_at AS DATE) AS created_at, left(status, 4) AS status)
FROM txn_feed"""
TRANSACTIONS_SQL = "SELECT * FROM txn_feed"

SUCCESSFUL_TRANSACTIONS_SQL = (f"WITH {GOLD_TABLES_SQL} "
                               "SELECT * FROM fact_transactions WHERE status = 'SUCCESS'")

TRANSACTIONS_WITH_USERS_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT t.user_id, t.transaction_id, t.merchant_id, t.amount, t.txn_time, t.status,
       t.created_at, t.channel, u.user_name, u.valid_from, u.valid_to
FROM fact_transactions t JOIN dim_users u ON t.user_id = u.user_id
WHERE t.status = 'SUCCESS'"""

TRANSACTIONS_WITH_MERCHANTS_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT t.merchant_id, t.transaction_id, t.user_id, t.amount, t.txn_time, t.status,
       t.created_at, t.channel, m.merchant_name, m.valid_from, m.valid_to
FROM fact_transactions t JOIN dim_merchants m ON t.merchant_id = m.merchant_id
WHERE t.status = 'SUCCESS'"""

DUPLICATE_SETTLEMENT_KEYS_SQL = f"""WITH {GOLD_TABLES_SQL}
SELECT transaction_id, count(*) AS count FROM fact_settlements
GROUP BY transaction_id HAVING count(*) > 1"""

CURSOR_MAXIMA_SQL = """
SELECT 'user_feed' AS table_name, CAST(max(created_date) AS VARCHAR) AS cdc_timestamp
FROM user_feed WHERE created_date IS NOT NULL
UNION ALL SELECT 'merchant_feed', '2099-01-01'
UNION ALL SELECT 'settlement_feed', strftime(max(created_at), '%Y-%m-%d %H:%M:%S.%f')
FROM settlement_feed WHERE created_at > TIMESTAMP '2024-06-29 18:00:00'
UNION ALL SELECT 'txn_feed', strftime(max(created_at), '%Y-%m-%d %H:%M:%S.%f')
FROM txn_feed WHERE created_at > TIMESTAMP '2024-06-28 06:30:00.25'"""
