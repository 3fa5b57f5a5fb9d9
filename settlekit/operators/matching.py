"""Pairing transactions with settlements and classifying each pair.

The confirmed-transactions side is carried with a ``_copies`` weight (the
number of dimension versions it would be repeated for) instead of being
repeated before the join; rows are multiplied only at the very end. The
tolerance join then shuffles one row per transaction, whatever the
dimension history, and its equality on ``transaction_id`` stays a top-level
conjunct so Spark plans a sort-merge (or broadcast) hash-keyed join with the
amount bound as a residual filter, never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from settlekit.functions.arithmetic import amount_variance, dec
from settlekit.functions.temporal import whole_days_between
from settlekit.rules import DEFAULT_RULES, MatchRules

COPIES = "_copies"

CONFIRMED_COLUMNS = ("transaction_id", "user_id", "merchant_id", "amount", "txn_time",
                     "status", "created_at")

ANALYSIS_COLUMNS = ("txn_id", "Transaction_Amount", "txn_time", "settlement_id",
                    "Settlement_Amount", "settled_time", "settle_delay_days",
                    "amount_variance", "reconciliation_status")

MATCHED = "MATCHED"
NO_MATCH = "NO_MATCH_FOUND"
DELAYED = "DELAYED_SETTLEMENT"
MISMATCH = "AMOUNT_MISMATCH"


def with_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces count; NULL drops)."""
    return df.where(F.col(column) == F.lit(status))


def settled(settlements: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Settlements whose status is exactly the settled status, all columns kept."""
    return with_status(settlements, rules.settled_status)


def version_counts(hist: DataFrame, key: str, alias: str, scope: tuple[str, ...] = ()
                   ) -> DataFrame:
    """Versions per key of a type 2 history: one small row per key."""
    return hist.groupBy(*scope, key).agg(F.count(F.lit(1)).alias(alias))


def confirmed_weighted(transactions: DataFrame, users: DataFrame, merchants: DataFrame,
                       rules: MatchRules = DEFAULT_RULES,
                       extra: tuple[str, ...] = (), scope: tuple[str, ...] = ()) -> DataFrame:
    """Successful transactions with a known user and merchant, one row each.

    ``_copies`` is how often the star join with every dimension version would
    repeat the row (user versions times merchant versions); with
    ``dim_versions="current"`` it is 1. The dimensions are reduced to one row
    per key before joining, so the joins are many-to-one; Spark broadcasts a
    side at run time only when its measured size is under the adaptive
    threshold, and otherwise sort-merge joins with skewed partitions split.

    ``scope`` names columns that partition the whole computation (such as a
    run number): every join also matches on them.
    """
    cols = [*scope, *CONFIRMED_COLUMNS, *[c for c in extra if c not in CONFIRMED_COLUMNS]]
    ok = with_status(transactions, rules.success_status).select(*cols)
    ukey, mkey = [*scope, "user_id"], [*scope, "merchant_id"]
    if rules.dim_versions == "current":
        uk = users.where(F.col("valid_to").isNull()).select(*ukey).distinct()
        mk = merchants.where(F.col("valid_to").isNull()).select(*mkey).distinct()
        joined = ok.join(uk, ukey, "left_semi").join(mk, mkey, "left_semi")
        return joined.select(*cols, F.lit(1).cast("long").alias(COPIES))
    uv = version_counts(users, "user_id", "_uv", scope)
    mv = version_counts(merchants, "merchant_id", "_mv", scope)
    return weight_by_counts(ok, uv, mv, cols, scope)


def weight_by_counts(ok: DataFrame, uv: DataFrame, mv: DataFrame, cols: list[str],
                     scope: tuple[str, ...] = ()) -> DataFrame:
    """Joins transactions to per-key version counts (``_uv``, ``_mv``) and weights
    each row by their product; transactions without both counts drop."""
    joined = ok.join(uv, [*scope, "user_id"]).join(mv, [*scope, "merchant_id"])
    return joined.select(*cols, (F.col("_uv") * F.col("_mv")).alias(COPIES))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeats each row ``_copies`` times and drops the weight column."""
    rep = F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int")))
    return df.select("*", rep.alias("_copy")).drop(COPIES, "_copy")


def confirmed(transactions: DataFrame, users: DataFrame, merchants: DataFrame,
              rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """The confirmed-transactions view: seven transaction columns, one row per
    transaction and dimension-version combination."""
    return expand_copies(confirmed_weighted(transactions, users, merchants, rules))


def match_within(left: DataFrame, right: DataFrame, keys: list[str], left_amount: str,
                 right_amount: str, tolerance) -> DataFrame:
    """Left outer join on ``keys`` equality and ``|left - right| <= tolerance``.

    A NULL amount never satisfies the bound, so its row stays unpaired.
    """
    cond = amount_variance(left[left_amount], right[right_amount]) <= dec(tolerance)
    for k in keys:
        cond = (left[k] == right[k]) & cond
    return left.join(right, cond, "left")


def classify(settlement_id: Column, delay: Column, variance: Column,
             rules: MatchRules = DEFAULT_RULES) -> Column:
    """First rule wins: no settlement, delay above the limit, variance above the
    threshold, else matched. A NULL or negative delay falls through."""
    return (F.when(settlement_id.isNull(), F.lit(NO_MATCH))
            .when(delay > F.lit(rules.delay_limit_days), F.lit(DELAYED))
            .when(variance > dec(rules.mismatch_threshold), F.lit(MISMATCH))
            .otherwise(F.lit(MATCHED)))


def reconcile_weighted(confirmed_w: DataFrame, settlements: DataFrame,
                       rules: MatchRules = DEFAULT_RULES,
                       extra: tuple[str, ...] = (), scope: tuple[str, ...] = ()) -> DataFrame:
    """Pairs weighted confirmed rows with settled payouts and classifies them.

    Output: the nine analysis columns, any ``extra`` columns of the
    confirmed side, and ``_copies``. ``scope`` columns (on both sides) are
    matched too and kept in the output.
    """
    t = confirmed_w.alias("t")
    s = settled(settlements, rules).select(*scope, "settlement_id", "transaction_id", "amount",
                                           "settled_time").alias("s")
    pairs = match_within(t, s, [*scope, "transaction_id"], "amount", "amount", rules.tolerance)
    delay = whole_days_between(F.col("t.txn_time"), F.col("s.settled_time"))
    variance = amount_variance(F.col("t.amount"), F.col("s.amount"))
    out = pairs.select(
        F.col("t.transaction_id").alias("txn_id"),
        F.col("t.amount").alias("Transaction_Amount"),
        F.col("t.txn_time").alias("txn_time"),
        F.col("s.settlement_id").alias("settlement_id"),
        F.col("s.amount").alias("Settlement_Amount"),
        F.col("s.settled_time").alias("settled_time"),
        delay.alias("settle_delay_days"),
        variance.alias("amount_variance"),
        *[F.col(f"t.{c}").alias(c) for c in (*extra, *scope)],
        F.col(f"t.{COPIES}").alias(COPIES),
    )
    status = classify(F.col("settlement_id"), F.col("settle_delay_days"),
                      F.col("amount_variance"), rules)
    return out.select(*ANALYSIS_COLUMNS[:-1], status.alias("reconciliation_status"),
                      *extra, *scope, COPIES)


def reconcile(transactions: DataFrame, settlements: DataFrame, users: DataFrame,
              merchants: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """The reconciliation analysis over latest facts and dimension histories."""
    cw = confirmed_weighted(transactions, users, merchants, rules)
    return expand_copies(reconcile_weighted(cw, settlements, rules))
