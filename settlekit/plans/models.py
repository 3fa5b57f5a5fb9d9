"""Learned views over the reconciliation: risk scores, anomalies, forecasts.

- ``late_settlement_risk_model``: a logistic regression (Spark ML, trained
  with distributed gradient aggregation) on paired outcomes, scoring every
  still-unmatched confirmed transaction with the probability that its payout
  turns out delayed or mismatched.
- ``variance_anomaly_detection``: merchant-days whose average variance or
  delay departs from the merchant's own trailing history (robust z-score).
- ``settlement_volume_forecast``: each merchant's settled amount for the next
  fourteen days from the weekday profile of its recent history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from settlekit.functions.temporal import calendar_date, exact_hours_between
from settlekit.operators import matching as m
from settlekit.plans.reconciliation import GoldInputs
from settlekit.plans.reports import current_with_merchant
from settlekit.rules import DEFAULT_RULES
from settlekit.workspace import checkpoint_root

# Smoothing weight (in pseudo-rows) of a merchant's outcome rate toward the overall rate.
RATE_PRIOR_ROWS = 20.0
# Trailing window, in days, that a merchant-day is compared with.
ANOMALY_WINDOW_DAYS = 28
# Days of history a merchant needs before its days can be flagged.
ANOMALY_MIN_DAYS = 7
# Robust z-score above which a merchant-day is flagged.
ANOMALY_Z = 3.5
# Smallest spread a z-score divides by: one cent of variance, a quarter day of delay.
ANOMALY_MIN_SCALE = {"avg_variance": 0.01, "avg_delay_days": 0.25}
# Days forecast, and weeks of history the weekday profile averages.
FORECAST_DAYS = 14
FORECAST_WEEKS = 8
# Share of the median day's volume that a day needs to count as normal.
NORMAL_SHARE = 0.25


# -- risk model ---------------------------------------------------------------------------

def risk_features(rows: DataFrame, outcomes: DataFrame, prior: float, counted: bool = False) -> DataFrame:
    """Model inputs of analysis rows extended with merchant_id and channel.

    With ``counted``, the rows themselves are among ``outcomes``. Each is then
    left out of its merchant's rate, so training never sees the answer among
    the inputs.
    """
    own, seen = (F.col("label"), F.lit(1)) if counted else (F.lit(0.0), F.lit(0))
    bad, n = F.coalesce("_bad", F.lit(0.0)) - own, F.coalesce("_n", F.lit(0)) - seen
    return (rows.join(outcomes, "merchant_id", "left").select(
        "*",
        F.log1p(F.abs(F.coalesce("Transaction_Amount", F.lit(0)).cast("double")))
        .alias("log_amount"),
        F.coalesce(F.col("Transaction_Amount") < 0, F.lit(False)).cast("double").alias("is_refund"),
        F.col("Transaction_Amount").isNull().cast("double").alias("no_amount"),
        F.coalesce(F.hour("txn_time"), F.lit(12)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("txn_time"), F.lit(4)).cast("double").alias("weekday"),
        F.greatest(F.lit(0.0), (bad + prior * RATE_PRIOR_ROWS) / (F.greatest(n, F.lit(0)) + RATE_PRIOR_ROWS))
        .alias("merchant_rate"),
        F.log1p(F.greatest(n, F.lit(0)).cast("double")).alias("merchant_volume"),
        F.coalesce("channel", F.lit("unknown")).alias("channel_key")))


def merchant_outcomes(labelled: DataFrame) -> DataFrame:
    """Bad outcomes and all outcomes per merchant (one row each)."""
    return labelled.groupBy("merchant_id").agg(F.sum("label").alias("_bad"), F.count(F.lit(1)).alias("_n"))


def risk_pipeline() -> Pipeline:
    idx = StringIndexer(inputCol="channel_key", outputCol="channel_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["channel_idx"], outputCols=["channel_vec"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["log_amount", "is_refund", "no_amount", "hour", "weekday",
                                     "merchant_rate", "merchant_volume", "channel_vec"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def labelled_outcomes(rows: DataFrame) -> DataFrame:
    """Paired rows with label 1 for a delayed or mismatched outcome, else 0."""
    bad = F.col("reconciliation_status").isin(m.DELAYED, m.MISMATCH)
    return rows.where(F.col("settlement_id").isNotNull()).withColumn(
        "label", bad.cast("double"))


def fit_risk_model(train: DataFrame):
    """Fits the risk pipeline; returns (model, merchant outcomes, prior rate)."""
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rates = merchant_outcomes(train)
    model = risk_pipeline().fit(risk_features(train, rates, prior, counted=True))
    return model, rates, prior


def score(model, rates: DataFrame, prior: float, rows: DataFrame) -> DataFrame:
    scored = model.transform(risk_features(rows, rates, prior))
    return scored.withColumn("risk_probability", vector_to_array("probability")[1])


def late_settlement_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Each unmatched confirmed transaction with its probability of a bad payout."""
    checkpoint_root(spark)
    rows = current_with_merchant(GoldInputs.from_feeds(spark, root)).checkpoint()  # read once a training step
    model, rates, prior = fit_risk_model(labelled_outcomes(rows))
    open_rows = rows.where(F.col("reconciliation_status") == m.NO_MATCH)
    out = score(model, rates, prior, open_rows).select(
        "txn_id", "merchant_id", "channel", "Transaction_Amount", "txn_time",
        "risk_probability")
    return out


# -- anomalies ----------------------------------------------------------------------------

def merchant_days(rows: DataFrame) -> DataFrame:
    """Per merchant and transaction day: paired rows, mean variance and mean delay."""
    paired = rows.where(F.col("settlement_id").isNotNull() & F.col("txn_time").isNotNull())
    return paired.groupBy("merchant_id", calendar_date("txn_time").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("amount_variance").cast("double")).alias("avg_variance"),
        F.avg(exact_hours_between("txn_time", "settled_time") / 24.0).alias("avg_delay_days"))


def flag_anomalies(days: DataFrame) -> DataFrame:
    """Merchant-days far from the merchant's trailing median (median absolute deviation).

    The window is a merchant's previous days only, so each day is judged
    against its own past; a merchant has one row per day, so even the
    marketplace merchant's window holds a few weeks of rows.
    """
    d = days.withColumn("_n", F.datediff("day", F.lit("1970-01-01")))
    w = (Window.partitionBy("merchant_id").orderBy("_n")
         .rangeBetween(-ANOMALY_WINDOW_DAYS, -1))
    out = d
    for c in ("avg_variance", "avg_delay_days"):
        out = out.withColumn(f"_med_{c}", F.percentile(c, 0.5).over(w))
        out = out.withColumn(f"_dev_{c}", F.abs(F.col(c) - F.col(f"_med_{c}")))
    hist = F.count(F.lit(1)).over(w)
    out = out.withColumn("history_days", hist)
    for c in ("avg_variance", "avg_delay_days"):
        # Trailing median of past deviations from their own medians.
        out = out.withColumn(f"_mad_{c}", F.percentile(f"_dev_{c}", 0.5).over(w))
        scale = F.greatest(F.col(f"_mad_{c}") * 1.4826, F.lit(ANOMALY_MIN_SCALE[c]))
        out = out.withColumn(f"z_{c}", (F.col(c) - F.col(f"_med_{c}")) / scale)
    flagged = (F.col("history_days") >= ANOMALY_MIN_DAYS) & (
        (F.abs("z_avg_variance") > ANOMALY_Z) | (F.abs("z_avg_delay_days") > ANOMALY_Z))
    reason = F.concat_ws(",", F.when(F.abs("z_avg_variance") > ANOMALY_Z, F.lit("variance")),
                         F.when(F.abs("z_avg_delay_days") > ANOMALY_Z, F.lit("delay")))
    return out.where(flagged).select(
        "merchant_id", "day", "pairs", "avg_variance", "avg_delay_days", "history_days",
        F.col("z_avg_variance").alias("variance_z"), F.col("z_avg_delay_days").alias("delay_z"),
        reason.alias("reason"))


def variance_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Merchant-days whose settlement variance or delay departs from their own history."""
    return flag_anomalies(merchant_days(current_with_merchant(GoldInputs.from_feeds(spark, root))))


# -- forecast -----------------------------------------------------------------------------

def daily_settled_by_merchant(g: GoldInputs) -> DataFrame:
    """Settled amount per merchant and settlement day (payouts of known transactions)."""
    s = m.with_status(g.settlements, DEFAULT_RULES.settled_status).where(
        F.col("settled_time").isNotNull())
    t = g.transactions.select("transaction_id", "merchant_id").where(
        F.col("merchant_id").isNotNull())
    return s.join(t, "transaction_id").groupBy(
        "merchant_id", calendar_date("settled_time").alias("day")).agg(
        F.sum("amount").alias("settled_amount"))


def forecast_from(daily: DataFrame, last_day: dt.date | F.Column,
                  horizon: int = FORECAST_DAYS, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Weekday-profile forecast: for each of the next ``horizon`` days, the mean
    settled amount on the same weekday over the last ``weeks`` weeks, or over
    the merchant's history if that is shorter (days without settlements count
    as zero)."""
    end = last_day if isinstance(last_day, F.Column) else F.lit(last_day)
    start = F.date_sub(end, 7 * weeks - 1)
    recent = daily.where((F.col("day") >= start) & (F.col("day") <= end))
    per_weekday = recent.groupBy("merchant_id", F.dayofweek("day").alias("weekday")).agg(
        F.sum("settled_amount").alias("_total"))
    history = F.ceil((F.date_diff(end, F.min("day")) + 1) / 7)
    merchants = daily.where(F.col("day") <= end).groupBy("merchant_id").agg(
        F.greatest(F.lit(1), F.least(F.lit(weeks), history)).alias("_weeks"))
    days = merchants.select("merchant_id", "_weeks", F.explode(F.sequence(
        F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date"))
    days = days.withColumn("weekday", F.dayofweek("forecast_date"))
    f = days.join(per_weekday, ["merchant_id", "weekday"], "left")
    amount = (F.coalesce("_total", F.lit(0)) / F.col("_weeks")).cast("decimal(38,2)")
    return f.select("merchant_id", "forecast_date", amount.alias("forecast_amount"))


def last_busy_day(daily: DataFrame) -> dt.date | None:
    """The last day with a normal volume: a few late payouts after it do not move it."""
    totals = daily.groupBy("day").agg(F.sum("settled_amount").alias("total"))
    usual = totals.agg(F.percentile("total", 0.5)).scalar()
    return totals.where(F.col("total") >= NORMAL_SHARE * usual).agg(F.max("day")).first()[0]


def settlement_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's settled amount for the fourteen days after normal volume ends."""
    checkpoint_root(spark)
    daily = daily_settled_by_merchant(GoldInputs.from_feeds(spark, root)).checkpoint()
    return forecast_from(daily, last_busy_day(daily))
