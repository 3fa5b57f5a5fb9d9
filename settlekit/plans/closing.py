"""Books settled money by the month in which it became known.

A closed month's books never change. When a payout lands late, or a record of an
earlier month is corrected, the difference is booked in the month it lands. So the
bookings of a payout month always add up to what is known about it now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from settlekit.operators.cdc import change_order
from settlekit.rules import DEFAULT_RULES
from settlekit.sources.tables import read_if_stored, read_table
from settlekit.workspace import new_workdir

KEYS = ["settlement_id", "transaction_id"]


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def month_changes(settlements: DataFrame, since: dt.date | None = None) -> DataFrame:
    """What each landing month changed in the settled payouts of each payout month.

    ``settlements`` holds all landed rows. Each record counts as its latest row of a
    month says, less what it counted before. Changes may be zero. With ``since``, only that month and later
    ones are worked out, and only from records that landed in them.
    """
    rows = settlements.where(F.col("settlement_id").isNotNull() & F.col("transaction_id").isNotNull()).withColumn(
        "booked_month", _month("landed_at"))
    if since is not None:
        rows = rows.join(rows.where(F.col("booked_month") >= F.lit(since)).select(*KEYS).distinct(), KEYS, "left_semi")
    order = change_order(settlements, KEYS, ["landed_at", "created_at"])
    latest = rows.groupBy(*KEYS, "booked_month").agg(F.max(F.struct(*order)).alias("row"))
    settled = F.coalesce(F.col("row.status") == DEFAULT_RULES.settled_status, F.lit(False))
    state = F.struct(F.when(settled, _month("row.settled_time")).alias("payout_month"), settled.cast("int").alias("n"),
                     F.when(settled & F.col("row.amount").isNotNull(), F.col("row.amount")).otherwise(0).alias("amount"))
    by_month = Window.partitionBy(*KEYS).orderBy("booked_month")
    steps = latest.select(*KEYS, "booked_month", state.alias("now")).withColumn("before", F.lag("now").over(by_month))
    signed = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("state")),
                               F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")))).alias("part")
    if since is not None:
        steps = steps.where(F.col("booked_month") >= F.lit(since))
    return steps.select("booked_month", signed).where("part.state IS NOT NULL").groupBy(
        "booked_month", F.col("part.state.payout_month").alias("payout_month")).agg(
        F.sum(F.col("part.sign") * F.col("part.state.n")).alias("payouts_change"),
        F.sum(F.col("part.sign") * F.col("part.state.amount")).cast("decimal(38,2)").alias("amount_change"))


def book(settlements: DataFrame, path: str) -> DataFrame:
    """Books the months that are not closed yet; returns all bookings.

    The newest month with bookings is still open: it is booked again, in place of what
    was booked for it. Earlier ones are closed and stay as they are.
    """
    spark = settlements.sparkSession
    booked = read_if_stored(spark, path)
    newest = None if booked is None else booked.agg(F.max("month")).first()[0]
    (month_changes(settlements, newest).withColumn("month", F.col("booked_month"))
     .repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    stored = read_if_stored(spark, path)
    bookings = month_changes(settlements.limit(0)) if stored is None else stored.drop("month")
    return bookings.where("payouts_change <> 0 OR amount_change <> 0")


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """The bookings after two runs, one in the middle of the newest month and one after the last landing."""
    feed, path = read_table(spark, root, "settlement_feed"), f"{new_workdir(spark, 'month-end')}/bookings"
    last = F.to_date(F.lit(str(feed.agg(F.to_date(F.max("landed_at"))).first()[0])))
    book(feed.where(F.to_date("landed_at") < last), path)
    return book(feed, path)


# -- reference SQL (DuckDB dialect) over the raw feeds, used by the tests ---------------

MONTH_END_CLOSE_SQL = """WITH months AS (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS m FROM settlement_feed),
states AS (
  SELECT m, s.*, row_number() OVER (PARTITION BY m, settlement_id, transaction_id ORDER BY landed_at DESC,
    created_at DESC NULLS LAST, amount DESC NULLS LAST, settled_time DESC NULLS LAST, status DESC NULLS LAST,
    bank_reference DESC NULLS LAST) AS rn
  FROM months JOIN settlement_feed s ON date_trunc('month', s.landed_at) <= m WHERE transaction_id IS NOT NULL
), known AS (
  SELECT m, date_trunc('month', settled_time)::DATE AS payout_month, count(*) AS n, sum(coalesce(amount, 0)) AS amount
  FROM states WHERE rn = 1 AND status = 'SETTLED' GROUP BY 1, 2
), grid AS (SELECT m, payout_month FROM months, (SELECT DISTINCT payout_month FROM known)
), figures AS (
  SELECT g.m, g.payout_month, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
  FROM grid g LEFT JOIN known k ON k.m = g.m AND k.payout_month IS NOT DISTINCT FROM g.payout_month
), changes AS (
  SELECT m AS booked_month, payout_month, n - coalesce(lag(n) OVER w, 0) AS payouts_change,
         amount - coalesce(lag(amount) OVER w, 0) AS amount_change
  FROM figures WINDOW w AS (PARTITION BY payout_month ORDER BY m))
SELECT * FROM changes WHERE payouts_change <> 0 OR amount_change <> 0"""
