"""Data-quality audits of the feeds and the gold tables.

Orphans, duplicate and replayed rows, status disagreements, malformed
emails, hash-key collisions, dimension fan-out and landing-run statistics.
Each is one or two joins or aggregations keyed on the natural keys; no job
gathers a key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.functions.email import is_valid_email
from settlekit.functions.keys import user_key
from settlekit.functions.temporal import calendar_date, exact_hours_between
from settlekit.operators.cdc import change_order
from settlekit.operators.quality import count_if, drop_columns as _drop, normalised_text, orphans
from settlekit.plans import gold
from settlekit.plans.gold import GOLD_TABLES_SQL as _G
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_table

SETTLED = DEFAULT_RULES.settled_status
SUCCESS = DEFAULT_RULES.success_status


def _txn_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_feed").select("transaction_id")


def orphan_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Current settlements, any status, whose transaction_id is in no transaction row."""
    return orphans(gold.fact_settlements_latest(spark, root), _txn_ids(spark, root),
                   "transaction_id")


def duplicate_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with more than one current settlement record."""
    s = gold.fact_settlements_latest(spark, root)
    is_settled = F.col("status") == F.lit(SETTLED)
    return (s.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("settlement_count"),
        count_if(is_settled).alias("settled_count"),
        F.sum(F.when(is_settled, F.col("amount"))).alias("total_settled_amount"),
        F.count_distinct("amount").alias("distinct_amounts"))
        .where(F.col("settlement_count") > 1))


TXN_CONTENT = ("transaction_id", "user_id", "merchant_id", "amount", "txn_time", "status",
               "created_at", "channel")


def replayed_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transaction row contents that landed more than once."""
    t = read_table(spark, root, "txn_feed")
    return (t.groupBy(*TXN_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("run_label").alias("runs"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
        .where(F.col("copies") > 1))


def status_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Transaction status against settlement status over a full outer join.

    ``conflict`` is true for a pair of statuses when some joined row with
    both sides present has exactly one side reporting success.
    """
    t = gold.fact_transactions_latest(spark, root).select(
        "transaction_id", F.col("status").alias("txn_status"), F.lit(True).alias("_t"))
    s = gold.fact_settlements_latest(spark, root).select(
        F.col("transaction_id").alias("_stid"), F.col("status").alias("settlement_status"),
        F.lit(True).alias("_s"))
    j = t.join(s, t["transaction_id"] == s["_stid"], "full")
    ok_t = F.coalesce(F.col("txn_status") == F.lit(SUCCESS), F.lit(False))
    ok_s = F.coalesce(F.col("settlement_status") == F.lit(SETTLED), F.lit(False))
    both = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    conflict = both & (ok_t != ok_s)
    return j.groupBy("txn_status", "settlement_status").agg(
        F.count(F.lit(1)).alias("row_count"), F.bool_or(conflict).alias("conflict"))


def status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Joined transaction and settlement pairs where exactly one side reports success."""
    t = gold.fact_transactions_latest(spark, root).select(
        "transaction_id", F.col("status").alias("txn_status"), F.col("amount").alias("txn_amount"))
    s = gold.fact_settlements_latest(spark, root).select(
        "transaction_id", "settlement_id", F.col("status").alias("settlement_status"),
        F.col("amount").alias("settlement_amount"))
    ok_t = F.coalesce(F.col("txn_status") == F.lit(SUCCESS), F.lit(False))
    ok_s = F.coalesce(F.col("settlement_status") == F.lit(SETTLED), F.lit(False))
    j = t.join(s, "transaction_id").where(ok_t != ok_s)
    kind = F.when(ok_s, F.lit("SETTLED_NOT_SUCCESS")).otherwise(F.lit("SUCCESS_NOT_SETTLED"))
    return j.select("transaction_id", "settlement_id", "txn_status", "settlement_status",
                    "txn_amount", "settlement_amount", kind.alias("conflict_type"))


def validate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Every landed user row with a flag for a well-formed email."""
    u = read_table(spark, root, "user_feed")
    return u.select("user_id", "email", is_valid_email("email").alias("is_valid_email"))


def invalid_email_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Current users per country by missing, malformed and valid email."""
    u = gold.silver_users_latest(spark, root)
    valid = is_valid_email("email")
    return u.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        count_if(F.col("email").isNull()).alias("missing_email"),
        count_if(F.col("email").isNotNull() & ~valid).alias("invalid_email"),
        count_if(valid).alias("valid_email"))


# Columns the drop_columns job removes from the settlement feed.
DROPPED_SETTLEMENT_COLUMNS = ("bank_reference", "run_label", "no_such_column")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The settlement feed without its bank memo and run label."""
    return _drop(read_table(spark, root, "settlement_feed"), DROPPED_SETTLEMENT_COLUMNS)


def user_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """User hash keys shared by different (user_id, user_name) combinations."""
    u = read_table(spark, root, "user_feed")
    combos = u.select(user_key().alias("user_key"), "user_id", "user_name").distinct()
    return (combos.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("combinations"),
        F.count_distinct("user_id").alias("user_ids"))
        .where(F.col("combinations") > 1))


def fanout_inflation_report(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed transactions the all-versions dimension join repeats, and how often."""
    t = gold.fact_transactions_latest(spark, root).where(F.col("status") == F.lit(SUCCESS))
    uv = gold.dim_users_history(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_versions"))
    mv = gold.dim_merchants_history(spark, root).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("merchant_versions"))
    j = t.select("transaction_id", "user_id", "merchant_id").join(uv, "user_id").join(
        mv, "merchant_id")
    copies = F.col("user_versions") * F.col("merchant_versions")
    return j.select("transaction_id", "user_versions", "merchant_versions",
                    copies.alias("copies")).where(F.col("copies") > 1)


def daily_settled_amount(spark: SparkSession, root: str) -> DataFrame:
    """Settled cash per settlement day, and the part paying unknown transactions."""
    s = gold.fact_settlements_latest(spark, root).where(
        (F.col("status") == F.lit(SETTLED)) & F.col("settled_time").isNotNull())
    known = _txn_ids(spark, root).distinct().withColumn("_known", F.lit(True))
    j = s.join(known, "transaction_id", "left")
    orphan = F.col("_known").isNull()
    return j.groupBy(calendar_date("settled_time").alias("settled_date")).agg(
        F.count(F.lit(1)).alias("settlements"),
        F.sum("amount").alias("settled_amount"),
        count_if(orphan).alias("orphan_count"),
        F.sum(F.when(orphan, F.coalesce("amount", F.lit(0))).otherwise(F.lit(0)))
        .cast("decimal(38,2)").alias("orphan_amount"),
        F.count_distinct("transaction_id").alias("distinct_transactions"))


def _transitions(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    order = change_order(df, keys, ["landed_at", "created_at"])
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev_status = F.lag("status").over(w)
    prev_landed = F.lag("landed_at").over(w)
    steps = df.select(
        F.struct(*keys).alias("_key"), F.col("status").alias("to_status"),
        prev_status.alias("from_status"), prev_landed.alias("_prev_landed"), "landed_at",
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"))
    changed = steps.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("_key").alias("keys"),
        F.avg(exact_hours_between("_prev_landed", "landed_at")).alias("avg_hours"),
    ).select(F.lit(table).alias("table_name"), "from_status", "to_status", "transitions",
             "keys", "avg_hours")


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive landed versions of each key."""
    t = read_table(spark, root, "txn_feed")
    s = read_table(spark, root, "settlement_feed").where(F.col("transaction_id").isNotNull())
    return _transitions(t, "txn_feed", ["transaction_id"]).unionByName(
        _transitions(s, "settlement_feed", ["settlement_id", "transaction_id"]))


def orphan_reference_repair(spark: SparkSession, root: str) -> DataFrame:
    """Orphan settlements whose reference matches a transaction id after trimming
    and lower-casing, with the id it should carry."""
    o = orphan_settlements(spark, root).select("settlement_id", "transaction_id")
    ids = _txn_ids(spark, root).distinct().select(
        F.col("transaction_id").alias("repaired_transaction_id"))
    j = o.join(ids, normalised_text(o["transaction_id"]) == ids["repaired_transaction_id"])
    return j.select("settlement_id", "transaction_id", "repaired_transaction_id")


def _run_audit(df: DataFrame, table: str, key: str) -> DataFrame:
    return df.groupBy("run_label").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct(key).alias("distinct_keys"),
        count_if(F.col("created_at").isNull()).alias("null_cursor_rows"),
        F.min("created_at").alias("min_cursor"),
        F.max("created_at").alias("max_cursor"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).select(F.lit(table).alias("table_name"), "run_label", "landed_rows", "distinct_keys",
             "null_cursor_rows", "min_cursor", "max_cursor", "first_landed_at",
             "last_landed_at")


def landing_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run of the fact feeds: rows, keys, cursor range, landing window."""
    return _run_audit(read_table(spark, root, "txn_feed"), "txn_feed", "transaction_id"
                      ).unionByName(_run_audit(read_table(spark, root, "settlement_feed"),
                                               "settlement_feed", "settlement_id"))


def stale_current_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose current row (by landing) is older than their newest written row.

    Both the current and the newest row come out of one aggregation per
    transaction, each a ``max`` over a differently ordered struct.
    """
    t = read_table(spark, root, "txn_feed")
    rest = change_order(t, ["transaction_id"], ["landed_at", "created_at"])[2:]
    current = F.max(F.struct("landed_at", "created_at", *rest))
    newest = F.max(F.when(F.col("created_at").isNotNull(),
                          F.struct("created_at", "landed_at", *rest)))
    g = t.groupBy("transaction_id").agg(current.alias("c"), newest.alias("n"))
    stale = g.where(F.col("n").isNotNull() & (
        F.col("c.created_at").isNull() | (F.col("c.created_at") < F.col("n.created_at"))))
    return stale.select("transaction_id",
                        F.col("c.status").alias("current_status"),
                        F.col("c.created_at").alias("current_created_at"),
                        F.col("c.landed_at").alias("current_landed_at"),
                        F.col("n.status").alias("newest_status"),
                        F.col("n.created_at").alias("newest_created_at"),
                        F.col("n.landed_at").alias("newest_landed_at"))


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

ORPHAN_SETTLEMENTS_SQL = f"""WITH {_G}
SELECT * FROM fact_settlements s
WHERE NOT EXISTS (SELECT 1 FROM txn_feed t WHERE t.transaction_id = s.transaction_id)"""

DUPLICATE_SETTLEMENTS_SQL = f"""WITH {_G}
SELECT transaction_id, count(*) AS settlement_count,
       count(*) FILTER (WHERE status = 'SETTLED') AS settled_count,
       sum(amount) FILTER (WHERE status = 'SETTLED') AS total_settled_amount,
       count(DISTINCT amount) AS distinct_amounts
FROM fact_settlements GROUP BY transaction_id HAVING count(*) > 1"""

REPLAYED_LANDING_ROWS_SQL = """
SELECT transaction_id, user_id, merchant_id, amount, txn_time, status, created_at, channel,
       count(*) AS copies, count(DISTINCT run_label) AS runs,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM txn_feed GROUP BY ALL HAVING count(*) > 1"""

STATUS_RECONCILIATION_SQL = f"""WITH {_G}
SELECT t.status AS txn_status, s.status AS settlement_status, count(*) AS row_count,
       bool_or(t.transaction_id IS NOT NULL AND s.transaction_id IS NOT NULL AND
               coalesce(t.status = 'SUCCESS', false) <> coalesce(s.status = 'SETTLED', false))
         AS conflict
FROM fact_transactions t FULL OUTER JOIN fact_settlements s
  ON t.transaction_id = s.transaction_id
GROUP BY 1, 2"""

STATUS_CONFLICTS_SQL = f"""WITH {_G}
SELECT t.transaction_id, s.settlement_id, t.status AS txn_status,
       s.status AS settlement_status, t.amount AS txn_amount, s.amount AS settlement_amount,
       CASE WHEN s.status = 'SETTLED' THEN 'SETTLED_NOT_SUCCESS'
            ELSE 'SUCCESS_NOT_SETTLED' END AS conflict_type
FROM fact_transactions t JOIN fact_settlements s ON t.transaction_id = s.transaction_id
WHERE coalesce(t.status = 'SUCCESS', false) <> coalesce(s.status = 'SETTLED', false)"""

# The email rule in DuckDB's dialect: an optional single trailing line feed.
_EMAIL_SQL = ("coalesce(regexp_full_match(email, "
              "'[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}\\n?'), false)")

VALIDATE_EMAILS_SQL = f"SELECT user_id, email, {_EMAIL_SQL} AS is_valid_email FROM user_feed"

INVALID_EMAIL_USERS_BY_COUNTRY_SQL = f"""WITH {_G}
SELECT country, count(*) AS users,
       count(*) FILTER (WHERE email IS NULL) AS missing_email,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT {_EMAIL_SQL}) AS invalid_email,
       count(*) FILTER (WHERE {_EMAIL_SQL}) AS valid_email
FROM silver_users GROUP BY country"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (bank_reference, run_label) FROM settlement_feed"

USER_KEY_COLLISIONS_SQL = """
WITH c AS (SELECT DISTINCT sha256(concat_ws('||', user_id, user_name)) AS user_key, user_id,
                           user_name FROM user_feed)
SELECT user_key, count(*) AS combinations, count(DISTINCT user_id) AS user_ids
FROM c GROUP BY user_key HAVING count(*) > 1"""

FANOUT_INFLATION_REPORT_SQL = f"""WITH {_G},
uv AS (SELECT user_id, count(*) AS user_versions FROM dim_users GROUP BY 1),
mv AS (SELECT merchant_id, count(*) AS merchant_versions FROM dim_merchants GROUP BY 1)
SELECT t.transaction_id, user_versions, merchant_versions,
       user_versions * merchant_versions AS copies
FROM fact_transactions t JOIN uv USING (user_id) JOIN mv USING (merchant_id)
WHERE t.status = 'SUCCESS' AND user_versions * merchant_versions > 1"""

DAILY_SETTLED_AMOUNT_SQL = f"""WITH {_G},
s AS (SELECT *, transaction_id NOT IN (SELECT transaction_id FROM txn_feed) AS orphan
      FROM fact_settlements WHERE status = 'SETTLED' AND settled_time IS NOT NULL)
SELECT CAST(settled_time AS DATE) AS settled_date, count(*) AS settlements,
       sum(amount) AS settled_amount, count(*) FILTER (WHERE orphan) AS orphan_count,
       coalesce(sum(amount) FILTER (WHERE orphan), 0)::DECIMAL(38,2) AS orphan_amount,
       count(DISTINCT transaction_id) AS distinct_transactions
FROM s GROUP BY 1"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH t AS (
  SELECT transaction_id AS k1, NULL AS k2, status, landed_at,
    lag(status) OVER w AS prev_status, lag(landed_at) OVER w AS prev_landed,
    lag(1) OVER w IS NOT NULL AS has_prev
  FROM txn_feed
  WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at, created_at NULLS FIRST,
    user_id NULLS FIRST, merchant_id NULLS FIRST, amount NULLS FIRST, txn_time NULLS FIRST,
    status NULLS FIRST, channel NULLS FIRST, run_label NULLS FIRST)
), s AS (
  SELECT settlement_id AS k1, transaction_id AS k2, status, landed_at,
    lag(status) OVER w AS prev_status, lag(landed_at) OVER w AS prev_landed,
    lag(1) OVER w IS NOT NULL AS has_prev
  FROM settlement_feed WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY settlement_id, transaction_id ORDER BY landed_at,
    created_at NULLS FIRST, amount NULLS FIRST, settled_time NULLS FIRST,
    status NULLS FIRST, bank_reference NULLS FIRST, run_label NULLS FIRST)
), steps AS (
  SELECT 'txn_feed' AS table_name, * FROM t UNION ALL
  SELECT 'settlement_feed', * FROM s
)
SELECT table_name, prev_status AS from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT (k1, k2)) AS keys,
       avg(epoch_us(landed_at) - epoch_us(prev_landed)) / 3600000000.0 AS avg_hours
FROM steps WHERE has_prev AND prev_status IS DISTINCT FROM status
GROUP BY 1, 2, 3"""

ORPHAN_REFERENCE_REPAIR_SQL = f"""WITH {_G},
o AS (SELECT * FROM fact_settlements s
      WHERE NOT EXISTS (SELECT 1 FROM txn_feed t WHERE t.transaction_id = s.transaction_id)),
ids AS (SELECT DISTINCT transaction_id FROM txn_feed)
SELECT o.settlement_id, o.transaction_id, ids.transaction_id AS repaired_transaction_id
FROM o JOIN ids ON lower(trim(o.transaction_id, E' \\t\\r\\n')) = ids.transaction_id"""

LANDING_RUN_AUDIT_SQL = """
SELECT 'txn_feed' AS table_name, run_label, count(*) AS landed_rows,
       count(DISTINCT transaction_id) AS distinct_keys,
       count(*) FILTER (WHERE created_at IS NULL) AS null_cursor_rows,
       min(created_at) AS min_cursor, max(created_at) AS max_cursor,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM txn_feed GROUP BY run_label
UNION ALL
SELECT 'settlement_feed', run_label, count(*), count(DISTINCT settlement_id),
       count(*) FILTER (WHERE created_at IS NULL), min(created_at), max(created_at),
       min(landed_at), max(landed_at)
FROM settlement_feed GROUP BY run_label"""

STALE_CURRENT_TRANSACTIONS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      landed_at DESC, created_at DESC NULLS LAST, user_id DESC NULLS LAST,
      merchant_id DESC NULLS LAST, amount DESC NULLS LAST, txn_time DESC NULLS LAST,
      status DESC NULLS LAST, channel DESC NULLS LAST, run_label DESC NULLS LAST) AS rn
    FROM txn_feed) WHERE rn = 1
), n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      created_at DESC, landed_at DESC, user_id DESC NULLS LAST,
      merchant_id DESC NULLS LAST, amount DESC NULLS LAST, txn_time DESC NULLS LAST,
      status DESC NULLS LAST, channel DESC NULLS LAST, run_label DESC NULLS LAST) AS rn
    FROM txn_feed WHERE created_at IS NOT NULL) WHERE rn = 1
)
SELECT c.transaction_id, c.status AS current_status, c.created_at AS current_created_at,
       c.landed_at AS current_landed_at, n.status AS newest_status,
       n.created_at AS newest_created_at, n.landed_at AS newest_landed_at
FROM c JOIN n USING (transaction_id)
WHERE c.created_at IS NULL OR c.created_at < n.created_at"""
