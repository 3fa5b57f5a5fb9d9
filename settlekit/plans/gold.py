"""Latest-state facts, side tables and dimension histories from the feeds.

These are the batch forms of the change-capture flows; the streaming forms
in :mod:`settlekit.streaming.gold` apply the same builders per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from settlekit.functions.keys import merchant_key, user_key
from settlekit.operators.cdc import latest_state, history
from settlekit.sources.tables import read_table

STAMPS = ("landed_at", "run_label")

USER_TRACKED = ("user_name", "email", "created_date", "country")
MERCHANT_TRACKED = ("merchant_name", "category", "created_date")


def landing_day() -> Column:
    """Chunk of a type 2 history: the landing day. Copies of a row are dropped per
    key and landing day first, so a key with very many rows is spread over many tasks."""
    return F.to_date("landed_at")


def with_user_key(users: DataFrame) -> DataFrame:
    return users.withColumn("user_key", user_key())


def with_merchant_key(merchants: DataFrame) -> DataFrame:
    return merchants.withColumn("merchant_key", merchant_key())


# -- builders over DataFrames ---------------------------------------------------------

def build_silver_transactions(txn: DataFrame) -> DataFrame:
    """Type 1 per transaction_id, sequenced by landing then created_at; stamps kept."""
    return latest_state(txn, ["transaction_id"], ["landed_at", "created_at"])


def build_fact_transactions(txn: DataFrame) -> DataFrame:
    """Type 1 transactions fact: the eight source columns of each current row."""
    return build_silver_transactions(txn).drop(*STAMPS)


def build_silver_settlements(stl: DataFrame) -> DataFrame:
    """Type 1 per (settlement_id, transaction_id); rows with a NULL key part are set aside."""
    keyed = stl.where(F.col("settlement_id").isNotNull() & F.col("transaction_id").isNotNull())
    return latest_state(keyed, ["settlement_id", "transaction_id"], ["landed_at", "created_at"])


def build_fact_settlements(stl: DataFrame) -> DataFrame:
    """Type 1 settlements fact: the seven source columns of each current row."""
    return build_silver_settlements(stl).drop(*STAMPS)


def build_silver_users(users: DataFrame) -> DataFrame:
    """Type 1 users with every column and the user hash key.

    The key is a function of the key and name, so it is added after the fold
    and never travels through the shuffle or the ordering.
    """
    raw = users.drop("user_key") if "user_key" in users.columns else users
    return with_user_key(latest_state(raw, ["user_id"], ["landed_at", "created_date"]))


def build_silver_merchants(merchants: DataFrame) -> DataFrame:
    raw = merchants.drop("merchant_key") if "merchant_key" in merchants.columns else merchants
    return with_merchant_key(latest_state(raw, ["merchant_id"], ["landed_at", "created_date"]))


def build_dim_users(users: DataFrame) -> DataFrame:
    """Type 2 users: a version per change of name, email, created_date or country."""
    raw = users.drop("user_key") if "user_key" in users.columns else users
    h = history(raw, ["user_id"], ["landed_at", "created_date"], USER_TRACKED,
                chunk=landing_day())
    return h.select("user_id", *USER_TRACKED, user_key().alias("user_key"), "valid_from",
                    "valid_to")


def build_dim_merchants(merchants: DataFrame) -> DataFrame:
    raw = merchants.drop("merchant_key") if "merchant_key" in merchants.columns else merchants
    h = history(raw, ["merchant_id"], ["landed_at", "created_date"], MERCHANT_TRACKED,
                chunk=landing_day())
    return h.select("merchant_id", *MERCHANT_TRACKED, merchant_key().alias("merchant_key"),
                    "valid_from", "valid_to")


# -- jobs over a root folder ------------------------------------------------------------

def fact_transactions_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per transaction, sequenced by landing time."""
    return build_fact_transactions(read_table(spark, root, "txn_feed"))


def fact_settlements_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (settlement_id, transaction_id)."""
    return build_fact_settlements(read_table(spark, root, "settlement_feed"))


def silver_users_latest(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_users(read_table(spark, root, "user_feed"))


def silver_merchants_latest(spark: SparkSession, root: str) -> DataFrame:
    return build_silver_merchants(read_table(spark, root, "merchant_feed"))


def dim_users_history(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_users(read_table(spark, root, "user_feed"))


def dim_merchants_history(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_merchants(read_table(spark, root, "merchant_feed"))


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------
# Each gold table as a common table expression; the jobs' reference queries
# below select from them.

GOLD_TABLES_SQL = """
silver_transactions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      landed_at DESC, created_at DESC NULLS LAST, user_id DESC NULLS LAST,
      merchant_id DESC NULLS LAST, amount DESC NULLS LAST, txn_time DESC NULLS LAST,
      status DESC NULLS LAST, channel DESC NULLS LAST, run_label DESC NULLS LAST) AS rn
    FROM txn_feed) WHERE rn = 1
), fact_transactions AS (
  SELECT transaction_id, user_id, merchant_id, amount, txn_time, status, created_at, channel
  FROM silver_transactions
), silver_settlements AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_id, transaction_id ORDER BY
      landed_at DESC, created_at DESC NULLS LAST, amount DESC NULLS LAST,
      settled_time DESC NULLS LAST, status DESC NULLS LAST, bank_reference DESC NULLS LAST,
      run_label DESC NULLS LAST) AS rn
    FROM settlement_feed WHERE transaction_id IS NOT NULL) WHERE rn = 1
), fact_settlements AS (
  SELECT settlement_id, transaction_id, amount, settled_time, status, created_at, bank_reference
  FROM silver_settlements
), keyed_users AS (
  SELECT *, sha256(concat_ws('||', user_id, user_name)) AS user_key FROM user_feed
), silver_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      landed_at DESC, created_date DESC NULLS LAST, user_name DESC NULLS LAST,
      email DESC NULLS LAST, country DESC NULLS LAST, run_label DESC NULLS LAST) AS rn
    FROM keyed_users) WHERE rn = 1
), user_changes AS (
  SELECT *,
    lag(1) OVER w IS NULL OR NOT (
      user_name IS NOT DISTINCT FROM lag(user_name) OVER w
      AND email IS NOT DISTINCT FROM lag(email) OVER w
      AND created_date IS NOT DISTINCT FROM lag(created_date) OVER w
      AND country IS NOT DISTINCT FROM lag(country) OVER w) AS is_new
  FROM keyed_users
  WINDOW w AS (PARTITION BY user_id ORDER BY landed_at, created_date NULLS FIRST,
               user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
               run_label NULLS FIRST)
), dim_users AS (
  SELECT user_id, user_name, email, created_date, country, user_key, landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at, created_date NULLS FIRST,
      user_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
      run_label NULLS FIRST) AS valid_to
  FROM user_changes WHERE is_new
), keyed_merchants AS (
  SELECT *, sha256(concat_ws(':', merchant_id)) AS merchant_key FROM merchant_feed
), silver_merchants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY
      landed_at DESC, created_date DESC NULLS LAST, merchant_name DESC NULLS LAST,
      category DESC NULLS LAST, run_label DESC NULLS LAST) AS rn
    FROM keyed_merchants) WHERE rn = 1
), merchant_changes AS (
  SELECT *,
    lag(1) OVER w IS NULL OR NOT (
      merchant_name IS NOT DISTINCT FROM lag(merchant_name) OVER w
      AND category IS NOT DISTINCT FROM lag(category) OVER w
      AND created_date IS NOT DISTINCT FROM lag(created_date) OVER w) AS is_new
  FROM keyed_merchants
  WINDOW w AS (PARTITION BY merchant_id ORDER BY landed_at, created_date NULLS FIRST,
               merchant_name NULLS FIRST, category NULLS FIRST, run_label NULLS FIRST)
), dim_merchants AS (
  SELECT merchant_id, merchant_name, category, created_date, merchant_key,
    landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY merchant_id ORDER BY landed_at,
      created_date NULLS FIRST, merchant_name NULLS FIRST, category NULLS FIRST,
      run_label NULLS FIRST) AS valid_to
  FROM merchant_changes WHERE is_new
)"""

FACT_TRANSACTIONS_LATEST_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM fact_transactions"
FACT_SETTLEMENTS_LATEST_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM fact_settlements"
SILVER_USERS_LATEST_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM silver_users"
SILVER_MERCHANTS_LATEST_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM silver_merchants"
DIM_USERS_HISTORY_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM dim_users"
DIM_MERCHANTS_HISTORY_SQL = f"WITH {GOLD_TABLES_SQL} SELECT * FROM dim_merchants"
