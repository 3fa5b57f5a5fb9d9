"""Incremental extraction by high-water mark over four runs of a made-up source."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from settlekit.sources import landing
from settlekit.sources.files import read_files, write_json_lines
from settlekit.sources.tables import read_table

SCHEMA = "id int, cursor timestamp_ntz"
T = dt.datetime(2024, 1, 1)


def _src(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_four_runs(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    spec = landing.LoadSpec("src", "cursor")
    land, marks = f"{root}/landing", f"{root}/marks"
    r1 = [(1, T.replace(hour=10)), (2, T.replace(hour=11))]
    res = landing.load_increment(spark, _src(spark, r1), spec, land, marks, T.replace(hour=1))
    assert (res.rows_loaded, res.old_mark, res.new_mark) == (2, None, "2024-01-01 11:00:00")
    res = landing.load_increment(spark, _src(spark, r1), spec, land, marks, T.replace(hour=2))
    assert (res.rows_loaded, res.new_mark, res.landed_path) == (0, "2024-01-01 11:00:00", None)
    assert sorted(os.listdir(f"{land}/src")) == ["src_20240101010000"]
    r3 = r1 + [(3, T.replace(hour=11)), (4, T.replace(hour=12)), (5, None)]
    res = landing.load_increment(spark, _src(spark, r3), spec, land, marks, T.replace(hour=3))
    assert res.rows_loaded == 1 and res.new_mark == "2024-01-01 12:00:00"
    r4 = [(i, c, None) for i, c in r3] + [(6, T.replace(hour=13), "web")]
    res = landing.load_increment(spark, _src(spark, r4, SCHEMA + ", channel string"), spec,
                                 land, marks, T.replace(hour=4))
    assert res.rows_loaded == 1
    landed = (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
              .parquet(f"{land}/src"))
    got = sorted((r.id, r.channel) for r in landed.collect())
    assert got == [(1, None), (2, None), (4, None), (6, "web")]


def test_marks_read_back_exactly(spark):
    root = tempfile.mkdtemp(prefix="marks-")
    for mark in ("2024-06-28 06:30:00.25", "2024-06-29 18:00:00", "2099-01-01"):
        landing.write_mark(spark, root, "t", f"t_{abs(hash(mark))}", mark)
    assert landing.read_mark(spark, tempfile.mkdtemp(), "t") is None
    ts = dt.datetime(2024, 6, 28, 6, 30, 0, 250000)
    text = landing.mark_text(ts)
    df = spark.createDataFrame([(text,)], "m string").selectExpr("CAST(m AS timestamp_ntz) AS v")
    assert df.first().v == ts


def test_json_round_trip_keeps_values(spark):
    from decimal import Decimal
    root = tempfile.mkdtemp(prefix="json-")
    rows = [("t1", Decimal("12.30"), dt.datetime(2024, 1, 1, 1, 2, 3, 456789), "SUCCESS "),
            ("t2", None, None, None)]
    schema = "id string, amount decimal(28,2), at timestamp_ntz, status string"
    df = spark.createDataFrame(rows, schema)
    write_json_lines(df.withColumn("amount", df["amount"].cast("string")), f"{root}/j")
    back = read_files(spark, f"{root}/j", "json", df.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


@pytest.mark.parametrize("mark,rows", [(None, 2), ("2024-01-01 10:30:00", 1)])
def test_extract_since(spark, mark, rows):
    src = _src(spark, [(1, T.replace(hour=10)), (2, T.replace(hour=11)), (3, None)])
    assert landing.extract_since(src, "cursor", mark).count() == rows


def test_a_second_file_load_lands_nothing(spark, sf0001, tmp_path):
    from settlekit.plans.ingest import ingest_files
    from settlekit.sources.landing import LoadSpec
    rows = read_table(spark, sf0001, "txn_feed").select("transaction_id", "created_at")
    rows.write.parquet(f"{tmp_path}/source")
    spec = LoadSpec("txn_feed", "created_at")
    args = (f"{tmp_path}/source", "parquet", rows.schema, spec, "2024-02-01", f"{tmp_path}/work")
    at = dt.datetime(2024, 8, 1)
    first = ingest_files(spark, *args, at=at).count()
    assert first == rows.where("created_at > '2024-02-01'").count()
    assert ingest_files(spark, *args, at=at + dt.timedelta(hours=1)).count() == 0
