"""Scalar rules: hash keys, the email check, column dropping, exact rates, day counts.

Inputs are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import io

import pytest
from settlekit.functions import (is_valid_email, merchant_key, percentage, user_key,
                                 whole_days_between)
from settlekit.operators.quality import drop_columns


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_hash_keys(spark):
    df = spark.createDataFrame([("usr1", "Ann"), ("usr1", None), (None, None), (None, "usr1")],
                               "user_id string, user_name string")
    got = [r.k for r in df.select(user_key().alias("k")).collect()]
    assert got == [_sha("usr1||Ann"), _sha("usr1"), _sha(""), _sha("usr1")]
    m = spark.createDataFrame([("mer1",), (None,)], "merchant_id string")
    assert [r.k for r in m.select(merchant_key().alias("k")).collect()] == [_sha("mer1"), _sha("")]


VALID = ["a@b.co", "a.b+c_d%e@x-y.example.com", "a..b@..co", "a@b.co\n", "A@B.CO"]
INVALID = [None, "", "a@b", "a@b.c", "a b@c.de", "a@@b.co", "é@b.co", "a@b.co\r\n",
           " a@b.co", "a@b.co\n\n"]


@pytest.mark.parametrize("email,expected", [(e, True) for e in VALID] +
                         [(e, False) for e in INVALID])
def test_email_rule(spark, email, expected):
    df = spark.createDataFrame([(email,)], "email string")
    assert df.select(is_valid_email("email").alias("v")).first().v is expected


def test_drop_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, B int, c int")
    assert drop_columns(df, []).columns == ["a", "B", "c"]
    assert drop_columns(df, ["zz"]).columns == ["a", "B", "c"]
    assert drop_columns(df, ["b", "zz"]).columns == ["a", "c"]


@pytest.mark.parametrize("part,whole,expected", [
    (23, 4000, 0.58), (7, 16, 43.75), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0),
    (5, 5, 100.0), (1, 8, 12.5), (1, 200, 0.5), (1, 0, None)])
def test_percentage_rounds_half_up_exactly(spark, part, whole, expected):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percentage("p", "w").alias("r")).first().r == expected


@pytest.mark.parametrize("hours,days", [(2, 0), (24, 1), (71, 2), (72, 3), (-30, -1), (-24, -1)])
def test_whole_days_truncate_toward_zero(spark, hours, days):
    t0 = dt.datetime(2024, 1, 1, 23, 0)
    df = spark.createDataFrame([(t0, t0 + dt.timedelta(hours=hours))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_days_between("a", "b").alias("d")).first().d == days


def test_email_check_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a@b.co",)], "email string").select(
        is_valid_email("email").alias("v"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "RLIKE" in plan
