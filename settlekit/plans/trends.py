"""Distinct active users over any recent period, from one stored summary per day.

A day's summary holds its number of successful transactions and a sketch of the
users behind them. Sketches of several days merge into one that counts each user
once, so a period costs as many small rows as it has days. When transactions
change or land late, only the days they lie on are summarised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.functions.temporal import ntz
from settlekit.operators import matching as m
from settlekit.plans import gold
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_table
from settlekit.streaming.versions import committed_versions, write_version
from settlekit.workspace import new_workdir

WINDOWS = (7, 28, 91)
SKETCH_SIZE = 14  # 2^14 registers: a standard error below 1 %


def _active(facts: DataFrame) -> DataFrame:
    """Successful transactions with their day."""
    return (m.with_status(facts, DEFAULT_RULES.success_status).where(F.col("txn_time").isNotNull())
            .select("transaction_id", "user_id", F.to_date("txn_time").alias("activity_date")))


def changed_days(before: DataFrame, after: DataFrame, landed: DataFrame) -> DataFrame:
    """Days of the transactions in newly landed rows, as they were before and as they are now."""
    return (_active(before).unionByName(_active(after)).join(landed.select("transaction_id"), "transaction_id", "left_semi")
            .select("activity_date").distinct())


def store_summaries(facts: DataFrame, path: str, run: int, days: DataFrame | None = None) -> None:
    """Stores a summary of each day of ``facts``, or only of ``days``; a day without transactions gets an empty one."""
    active = _active(facts)
    if days is not None:
        active = days.join(active, "activity_date", "left")
    write_version(active.groupBy("activity_date").agg(
        F.count("transaction_id").alias("transactions"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users")), path, run)


def summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each day that has transactions."""
    versions = committed_versions(spark, path)
    stored = spark.read.parquet(path) if versions else spark.createDataFrame(
        [], "activity_date date, transactions long, users binary, v int")
    newest = F.max_by(F.struct("transactions", "users"), "v").alias("day")
    return stored.groupBy("activity_date").agg(newest).select("activity_date", "day.*").where("transactions > 0")


def trends(days: DataFrame) -> DataFrame:
    """For each day and window length: transactions and distinct users of the days up to it."""
    at = F.unix_date("activity_date")
    figures = []
    for length in WINDOWS:
        # One small row per day, so a single task holds them all.
        window = Window.orderBy(at).rangeBetween(1 - length, 0)
        users = F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).cast("double")
        figures.append(F.struct(F.lit(length).alias("window_days"), F.sum("transactions").over(window).alias("transactions"),
                                users.alias("active_users")))
    return days.select("activity_date", F.array(*figures).alias("figures")).select("activity_date", F.inline("figures"))


def active_user_trends(spark: SparkSession, root: str) -> DataFrame:
    """The trends after two runs: all landing days but the last, then that one, which renews the days it touches."""
    feed, path = read_table(spark, root, "txn_feed"), f"{new_workdir(spark, 'daily-users')}/days"
    last = F.to_date(ntz(feed.agg(F.max("landed_at")).first()[0]))
    earlier, landed = feed.where(F.to_date("landed_at") < last), feed.where(F.to_date("landed_at") == last)
    before, after = gold.build_fact_transactions(earlier), gold.build_fact_transactions(feed)
    store_summaries(before, path, 0)
    store_summaries(after, path, 1, changed_days(before, after, landed))
    return trends(summaries(spark, path))
