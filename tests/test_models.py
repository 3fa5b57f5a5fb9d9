"""Learned jobs judged on held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from settlekit.plans import models
from settlekit.plans.reconciliation import GoldInputs
from settlekit.plans.reports import current_with_merchant


def _log_loss(pairs):
    eps = 1e-12
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps))
                for p, y in pairs) / len(pairs)


def test_risk_model_is_calibrated_on_held_out_rows(spark, sf001):
    # The outcomes in these tables carry little signal, so the model is held
    # to calibration: on held-out rows its mean score tracks the observed rate
    # and its log loss is no worse than predicting the training base rate.
    rows = models.labelled_outcomes(current_with_merchant(GoldInputs.from_feeds(spark, sf001)))
    bucket = F.abs(F.hash("txn_id")) % 5
    train, test = rows.where(bucket != 0), rows.where(bucket == 0)
    model, rates, prior = models.fit_risk_model(train)
    scored = models.score(model, rates, prior, test).select("risk_probability", "label")
    pairs = [(r.risk_probability, int(r.label)) for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    observed = sum(y for _, y in pairs) / len(pairs)
    assert abs(sum(p for p, _ in pairs) / len(pairs) - observed) < 0.03
    assert _log_loss(pairs) <= _log_loss([(prior, y) for _, y in pairs]) + 0.01


def test_forecast_beats_zero_on_held_out_fortnight(spark, sf001):
    daily = models.daily_settled_by_merchant(GoldInputs.from_feeds(spark, sf001))
    cut = dt.date(2024, 6, 16)
    fc = models.forecast_from(daily.where(F.col("day") <= F.lit(cut)), cut)
    actual = daily.where((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(cut + dt.timedelta(14))))
    # Judged on each merchant's fortnight total, the volume the forecast is for.
    f_tot = fc.groupBy("merchant_id").agg(F.sum("forecast_amount").alias("f"))
    a_tot = actual.groupBy("merchant_id").agg(F.sum("settled_amount").alias("a"))
    rows = f_tot.join(a_tot, "merchant_id", "left").collect()
    err = sum(abs(float(r.f) - float(r.a or 0)) for r in rows)
    zero = sum(abs(float(r.a or 0)) for r in rows)
    assert rows and err < 0.9 * zero


def test_risk_job_scores_every_open_transaction(spark, sf001):
    open_rows = current_with_merchant(GoldInputs.from_feeds(spark, sf001)).where(
        "reconciliation_status = 'NO_MATCH_FOUND'")
    scored = models.late_settlement_risk_model(spark, sf001).collect()
    assert len(scored) == open_rows.count()
    assert any(r.Transaction_Amount is None for r in scored)
    assert all(0.0 <= r.risk_probability <= 1.0 for r in scored)


def test_training_leaves_a_row_out_of_its_merchants_rate(spark):
    rows = spark.createDataFrame(
        [("m", 1.0, None, None, None), ("m", 0.0, None, None, None)],
        "merchant_id string, label double, Transaction_Amount decimal(28,2), txn_time timestamp_ntz, channel string")
    got = models.risk_features(rows, models.merchant_outcomes(rows), 0.5, counted=True).collect()
    rate = {r.label: r.merchant_rate for r in got}
    assert rate[1.0] == 10 / 21 and rate[0.0] == 11 / 21


def test_forecast_starts_where_normal_volume_ends(spark):
    start = dt.date(2024, 1, 1)
    days = [("m", start + dt.timedelta(i), 700) for i in range(21)] + [("m", start + dt.timedelta(60), 5)]
    daily = spark.createDataFrame(days, "merchant_id string, day date, settled_amount int")
    last = models.last_busy_day(daily)
    assert last == start + dt.timedelta(20)
    forecast = models.forecast_from(daily, last).collect()
    assert min(r.forecast_date for r in forecast) == last + dt.timedelta(1)
    assert {int(r.forecast_amount) for r in forecast} == {700}  # three weeks of history, not eight


def test_a_planted_anomaly_is_found(spark):
    start = dt.date(2024, 1, 1)
    days = [("m", start + dt.timedelta(i), 9, 0.01 * (i % 3), 5.0 if i == 25 else 1.0 + 0.1 * (i % 2))
            for i in range(30)]
    found = models.flag_anomalies(spark.createDataFrame(
        days, "merchant_id string, day date, pairs long, avg_variance double, avg_delay_days double")).collect()
    assert [(r.day, r.reason) for r in found] == [(start + dt.timedelta(25), "delay")]
